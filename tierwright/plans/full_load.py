"""One run that loads orders, customers and products through all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators import gold
from tierwright.operators.scd import scd2_current, scd3_from_feed
from tierwright.operators.silver_customers import merge_snapshots
from tierwright.operators.silver_orders import SILVER_COLUMNS, merge_loads
from tierwright.plans.products import PRICE_COLUMNS
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import exists, persisted, publish, read_published, release, stage
from tierwright.sources.tables import read_table

SOURCES = ("order_feed", "customer_snapshots", "price_updates", "discount_rates")
#: Tables of a run and the amount that sums up each.
TABLE_AMOUNTS = {
    "silver.orders": "order_amount", "silver.customers": None, "silver.products": "current_price",
    "gold.fact_orders": "net_amount", "gold.dim_customers": "lifetime_value",
    "gold.agg_monthly_sales": "total_amount",
}


def append_source(source: DataFrame, name: str, path: str) -> DataFrame:
    """Append the rows of ``source`` that bronze lacks, copies counted, and return all its rows.

    Each row is stamped with its source table and the time it was taken in.
    """
    spark = source.sparkSession
    fresh = source.exceptAll(spark.read.parquet(path).select(*source.columns)) if exists(spark, path) else source
    fresh.withColumns({"_source_table": F.lit(name), "_taken_in_at": F.current_timestamp()}) \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*source.columns)


def run_full_load(sources: dict[str, DataFrame], warehouse: str) -> dict[str, DataFrame]:
    """Load every source into bronze, then all silver tables, then all gold tables.

    Silver starts only after every source is in bronze. Gold comes from that one
    silver state; readers see the new gold tables only after all three are written.
    """
    bronze = {name: append_source(df, name, f"{warehouse}/bronze/{name}") for name, df in sources.items()}
    spark = bronze["order_feed"].sparkSession
    silver = {
        "silver.orders": merge_loads(bronze["order_feed"]).select(*SILVER_COLUMNS),
        "silver.customers": merge_snapshots(bronze["customer_snapshots"]),
        "silver.products": scd3_from_feed(bronze["price_updates"], "product_id", "price", "price_date",
                                          ["price_date", "_loaded_at"], **PRICE_COLUMNS),
    }
    roots = {name: f"{warehouse}/{name.replace('.', '/')}" for name in TABLE_AMOUNTS}
    for name, df in silver.items():
        publish(df, roots[name])
    orders = scd2_current(read_published(spark, roots["silver.orders"]))
    customers = scd2_current(read_published(spark, roots["silver.customers"]))
    rates = persisted(gold.customer_rates(bronze["discount_rates"]), "rates")
    built = {"gold.fact_orders": gold.fact_orders(orders, rates),
             "gold.dim_customers": gold.dim_customers(customers, orders),
             "gold.agg_monthly_sales": gold.monthly_sales(orders)}
    staged = {name: stage(df, roots[name]) for name, df in built.items()}
    for name, version in staged.items():
        release(spark, roots[name], version)
    return {name: read_published(spark, root) for name, root in roots.items()}


def warehouse_full_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the whole warehouse and return each written table's row count and total amount."""
    ensure_utc(spark)
    tables = run_full_load({name: read_table(spark, source_dir, name) for name in SOURCES},
                           warehouse or new_run_dir(spark, "full-load"))
    out = None
    for name, df in tables.items():
        amount = F.lit(None) if TABLE_AMOUNTS[name] is None else F.col(TABLE_AMOUNTS[name])
        if name == "silver.orders":
            amount = F.when(F.col("is_current"), amount)
        row = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                     F.sum(amount.cast("decimal(15,2)")).cast("decimal(25,2)").alias("amount"))
        out = row if out is None else out.unionByName(row)
    return out
