"""Retention of stored tables: expired partitions are dropped, and all other files stay as they are."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.plans import orders
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import persisted

#: Tables with their layer, the date that says how old a row is, and the column that they are partitioned by.
TABLES = {
    "bronze.orders_raw": ("bronze", "load_date", "load_date"),
    "silver.orders": ("silver", "end_date", "end_month"),
    "silver.customers": ("silver", "end_date", "end_month"),
    "gold.fact_orders": ("gold", "month_year", "month_year"),
    "gold.agg_monthly_sales": ("gold", "month_year", "month_year"),
}
RUN_DATES = (dt.date(2027, 4, 1), dt.date(2030, 4, 1), dt.date(2035, 4, 1))


def store_partitioned(df: DataFrame, table: str, date_col: str, partition_col: str) -> None:
    """Save ``df`` as a catalog table; a partition column that it lacks is the month of ``date_col``.

    Rows without a date, such as current versions, share a partition that never expires.
    """
    if partition_col not in df.columns:
        df = df.withColumn(partition_col, F.trunc(date_col, "month"))
    df.repartition(partition_col, F.pmod(F.xxhash64(*df.columns), F.lit(4))) \
        .write.partitionBy(partition_col).format("parquet").saveAsTable(table)


def drop_expired(spark: SparkSession, table: str, date_col: str, partition_col: str, cutoff: dt.date) -> int:
    """Drop all rows dated before ``cutoff`` from a catalog table and return how many they were.

    Partitions that hold only such rows go whole. Only the partition of the cutoff's own month can hold
    both kinds; it alone is written anew, and only if something in it expired.
    """
    rows = spark.table(table)
    expired = rows.where(F.col(date_col) < F.lit(cutoff))
    # bounded: one row for each expired day or month
    dropped = {r[0]: r[1] for r in expired.groupBy(partition_col).count().collect()}
    mixed = cutoff.replace(day=1) if partition_col != date_col and cutoff.day > 1 else None
    whole = [day for day in dropped if day != mixed]
    if whole:
        named = ", ".join(f"PARTITION (`{partition_col}` = '{day.isoformat()}')" for day in whole)
        spark.sql(f"ALTER TABLE {table} DROP {named}")
    if mixed in dropped:
        kept = persisted(rows.where((F.col(partition_col) == F.lit(mixed)) & (F.col(date_col) >= F.lit(cutoff))), "kept-rows")
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (`{partition_col}` = '{mixed.isoformat()}')")
        kept.write.mode("append").partitionBy(partition_col).format("parquet").saveAsTable(table)
    return sum(dropped.values())


def warehouse_retention(spark: SparkSession, source_dir: str, run_dates: tuple[dt.date, ...] = RUN_DATES) -> DataFrame:
    """Store all layers as catalog tables, apply each layer's retention on ``run_dates`` and report it."""
    ensure_utc(spark)
    database = f"retention_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_run_dir(spark, database)}'")
    stored = {"bronze.orders_raw": orders.order_feed(spark, source_dir),
              "silver.orders": orders.silver_orders(spark, source_dir),
              "silver.customers": orders.silver_customers(spark, source_dir),
              "gold.fact_orders": orders.fact_orders_build(spark, source_dir),
              "gold.agg_monthly_sales": orders.monthly_sales(spark, source_dir)}
    names = {name: f"{database}.{name.replace('.', '_')}" for name in stored}
    for name, df in stored.items():
        store_partitioned(df, names[name], *TABLES[name][1:])
    report = []
    for day in run_dates:
        for name, (layer, date_col, partition_col) in TABLES.items():
            cutoff = orders.retention_cutoff(layer, day)
            dropped = drop_expired(spark, names[name], date_col, partition_col, cutoff)
            report.append((day, name, cutoff, dropped, spark.table(names[name]).count()))
    return spark.createDataFrame(report, "run_date date, table_name string, cutoff date, rows_dropped bigint, rows_kept bigint")


def _retention_sql() -> str:
    """DuckDB statement of the report: rows left by earlier runs, split at each cutoff."""
    from tierwright.plans.customers import SILVER_CUSTOMERS_SQL
    sources = {"bronze.orders_raw": "order_feed", "silver.orders": f"({orders.SILVER_ORDERS_SQL})",
               "silver.customers": f"({SILVER_CUSTOMERS_SQL})", "gold.fact_orders": f"({orders.FACT_ORDERS_SQL})",
               "gold.agg_monthly_sales": f"({orders.MONTHLY_SALES_SQL})"}
    parts = []
    for name, (layer, date_col, _) in TABLES.items():
        before = "DATE '0001-01-01'"
        for day in RUN_DATES:
            cutoff = f"DATE '{orders.retention_cutoff(layer, day)}'"
            parts.append(f"SELECT DATE '{day}', '{name}', {cutoff}, count(*) FILTER ({date_col} < {cutoff} AND {date_col} >= {before}), "
                         f"count(*) FILTER ({date_col} >= {cutoff} OR {date_col} IS NULL) FROM {sources[name]}")
            before = cutoff
    return " UNION ALL ".join(parts)


WAREHOUSE_RETENTION_SQL = _retention_sql()
