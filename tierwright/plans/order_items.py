"""Silver order items: order lines that are sound and belong to a known order and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators.as_of import join_latest_version
from tierwright.plans.orders import CURRENT_ORDERS_SQL, current_orders
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import persisted
from tierwright.sources.tables import read_table

ITEM_KEY = ["order_id", "line_no"]


def judge_items(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``lines`` with the ``reasons`` to reject them, none for a good one.

    ``orders`` and ``products`` list known ids. Good lines that share a key but
    differ are all rejected, since nothing tells which is right.
    """
    # written first, so that a join can split a product that very many lines name
    known_products = persisted(products.select("product_id", F.lit(True).alias("_product")).distinct(), "products")
    known_orders = persisted(orders.select("order_id", F.lit(True).alias("_order")).distinct(), "orders")
    reasons = F.array_compact(F.array(
        F.when(F.col("product_id").isNull(), "missing_product").when(F.col("_product").isNull(), "unknown_product"),
        F.when(F.col("quantity") <= 0, "quantity_not_positive"),
        F.when(F.col("unit_price") <= 0, "price_not_positive"),
        F.when(F.col("_order").isNull(), "unknown_order")))
    judged = persisted(lines.distinct().join(known_products, "product_id", "left")
                       .join(known_orders, "order_id", "left")
                       .select(*lines.columns, reasons.alias("reasons")), "judged-items")
    rivals = (judged.filter(F.size("reasons") == 0).groupBy(*ITEM_KEY).count()
              .filter("count > 1").select(*ITEM_KEY, F.lit(True).alias("_rivals")))
    clash = F.col("_rivals").isNotNull() & (F.size("reasons") == 0)
    return (judged.join(rivals, ITEM_KEY, "left")
            .select(*lines.columns,
                    F.when(clash, F.array(F.lit("conflicting_lines"))).otherwise(F.col("reasons")).alias("reasons")))


def order_items_load(spark: SparkSession, source_dir: str, target: str | None = None,
                     orders: DataFrame | None = None) -> DataFrame:
    """Write accepted order lines to silver order_items and the others, with all reasons, to quarantine.

    ``orders`` are the current silver orders, which are built from the feed when not given.
    """
    ensure_utc(spark)
    base = target or new_run_dir(spark, "order-items")
    lines = read_table(spark, source_dir, "order_lines") \
        .select("order_id", "line_no", "product_id", "quantity", "unit_price")
    judged = persisted(judge_items(lines, current_orders(spark, source_dir) if orders is None else orders,
                                   read_table(spark, source_dir, "price_updates")), "order-items")
    judged.filter(F.size("reasons") > 0).write.parquet(f"{base}/quarantine/order_items")
    judged.filter(F.size("reasons") == 0).drop("reasons").write.parquet(f"{base}/silver/order_items")
    return spark.read.parquet(f"{base}/silver/order_items")


def fact_order_items_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the gold fact of order items, each with its product's list price on the order's date.

    A price counts from its own date, however late it was loaded.
    """
    ensure_utc(spark)
    base = target or new_run_dir(spark, "order-item-facts")
    orders = persisted(current_orders(spark, source_dir).select("order_id", "customer_id", "order_date"), "current-orders")
    items = order_items_load(spark, source_dir, base, orders).join(orders, "order_id")
    prices = (read_table(spark, source_dir, "price_updates").where(F.col("price").isNotNull())
              .withColumnsRenamed({"price": "list_price", "price_date": "list_price_date"}))
    priced = join_latest_version(items, prices, "product_id", "order_date", "list_price_date", ["list_price"], ["_loaded_at"])
    (priced.select("order_id", "line_no", "product_id", "customer_id", "order_date", "quantity", "unit_price",
                   (F.col("quantity") * F.col("unit_price")).alias("item_amount"), "list_price", "list_price_date")
     .write.parquet(f"{base}/gold/fact_order_items"))
    return spark.read.parquet(f"{base}/gold/fact_order_items")


# DuckDB statement of the accepted lines, used as an independent check.
ORDER_ITEMS_SQL = f"""
WITH good AS (
  SELECT DISTINCT order_id, line_no, product_id, quantity, unit_price FROM order_lines
  WHERE product_id IN (SELECT product_id FROM price_updates) AND quantity > 0 AND unit_price > 0
    AND order_id IN (SELECT order_id FROM ({CURRENT_ORDERS_SQL})))
SELECT * FROM good QUALIFY count(*) OVER (PARTITION BY order_id, line_no) = 1
"""

# DuckDB statement of the fact: each item looks up the last price up to its order's date.
FACT_ORDER_ITEMS_SQL = f"""
WITH items AS ({ORDER_ITEMS_SQL}), current_rows AS ({CURRENT_ORDERS_SQL}),
i AS (SELECT items.*, c.customer_id, c.order_date FROM items JOIN current_rows c USING (order_id))
SELECT i.order_id, i.line_no, i.product_id, i.customer_id, i.order_date, i.quantity, i.unit_price,
       i.quantity * i.unit_price, p.price, p.price_date
FROM i LEFT JOIN price_updates p ON p.product_id = i.product_id AND p.price IS NOT NULL AND p.price_date <= i.order_date
QUALIFY row_number() OVER (PARTITION BY i.order_id, i.line_no
                           ORDER BY p.price_date DESC NULLS LAST, p._loaded_at DESC, p.price DESC) = 1
"""
