"""Reading the warehouse's stored tables.

Every table is stored as Parquet, one folder or file per table, named after
the table. Reads are lazy so that filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the order warehouse, as its load jobs receive them.
ORDER_WAREHOUSE_TABLES = (
    "order_feed", "order_changes", "order_lines", "customer_snapshots",
    "discount_rates", "price_updates", "quality_log", "legacy_orders",
    "migrated_orders", "table_mappings",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table of ``base_dir`` by name."""
    return spark.read.parquet(table_path(base_dir, name))
