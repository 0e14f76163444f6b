"""Product price history as SCD3: current price, previous price, change date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators.scd import scd3_from_feed, scd3_update
from tierwright.operators.transform import lit_ts
from tierwright.session import ensure_utc, out_dir
from tierwright.sources.files import persisted, publish, read_published
from tierwright.sources.tables import read_table

PRICE_COLUMNS = {"current_col": "current_price", "previous_col": "previous_price",
                 "changed_col": "price_changed_date"}


def product_price_scd3(spark: SparkSession, source_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Each product's current and previous price and the date of the last
    real change, from the whole price feed, written as the silver products
    table and read back."""
    ensure_utc(spark)
    feed = read_table(spark, source_dir, "price_updates")
    out = scd3_from_feed(feed, "product_id", "price", "price_date", ["price_date", "_loaded_at"],
                         **PRICE_COLUMNS)
    path = out_path or f"{out_dir(spark, None, 'silver-products')}/products"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def product_price_scd3_update(spark: SparkSession, source_dir: str, loaded_from: str = "2025-06-01 00:00:00",
                              target_root: str | None = None) -> DataFrame:
    """Update the stored products table from the price rows loaded since ``loaded_from``.

    The table that earlier rows gave is stored first; the update reads only that
    table and the new rows, and publishes the whole table anew.
    """
    ensure_utc(spark)
    root = f"{out_dir(spark, target_root, 'silver-products-update')}/products"
    feed, since = read_table(spark, source_dir, "price_updates"), lit_ts(loaded_from)
    publish(scd3_from_feed(feed.filter(F.col("_loaded_at") < since), "product_id", "price", "price_date",
                           ["price_date", "_loaded_at"], **PRICE_COLUMNS), root)
    batch = persisted(feed.filter((F.col("_loaded_at") >= since) & F.col("price").isNotNull()), "price-batch")
    publish(scd3_update(read_published(spark, root), batch, "product_id", "price", "price_date",
                        ["price_date", "_loaded_at"], **PRICE_COLUMNS), root)
    return read_published(spark, root)


# DuckDB statement of the first job's result, walking each product's rows in order.
PRODUCT_PRICE_SCD3_SQL = """
WITH r AS (SELECT DISTINCT product_id, price, price_date, _loaded_at FROM price_updates
           WHERE price IS NOT NULL),
o AS (SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS k,
             row_number() OVER (PARTITION BY product_id ORDER BY price_date DESC, _loaded_at DESC,
                                price DESC) AS back
      FROM r WINDOW w AS (PARTITION BY product_id ORDER BY price_date, _loaded_at, price)),
ch AS (SELECT * FROM o WHERE k = 1 OR price <> prev),
last_ch AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY product_id
            ORDER BY price_date DESC, _loaded_at DESC, price DESC) = 1)
SELECT product_id, price AS current_price, CASE WHEN k = 1 THEN NULL ELSE prev END AS previous_price,
       price_date AS price_changed_date
FROM last_ch
"""
