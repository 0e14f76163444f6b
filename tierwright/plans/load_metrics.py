"""Bronze loads that measure themselves: the audit metrics come from the rows as they are written."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import exists
from tierwright.sources.tables import read_table

#: Source table, its bronze table and the date or time by which its rows form daily loads.
FEEDS = (("order_feed", "bronze.orders_raw", "load_date"),
         ("customer_snapshots", "bronze.customers_raw", "_loaded_at"),
         ("price_updates", "bronze.prices_raw", "_loaded_at"))
#: Largest share of NULLs that a bronze column may have.
NULL_LIMIT = 0.02
#: Loads that are written at the same time.
AT_ONCE = 8

METRICS = ("table_name string, load_day date, total_rows bigint, null_pct double, null_pct_by_column map<string,double>, "
           "validation_passed boolean, load_duration_minutes double")


def write_observed(df: DataFrame, path: str, null_limit: float = NULL_LIMIT) -> tuple:
    """Write ``df`` to the new folder ``path`` and return the metrics of its rows, from ``total_rows`` on.

    The counts travel with the write's own tasks, so the rows are read once. A load without rows
    has no NULL shares and does not pass.
    """
    seen = Observation()
    counts = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    started = time.monotonic()
    df.observe(seen, F.count(F.lit(1)).alias("n"), *counts).write.parquet(path)
    minutes = (time.monotonic() - started) / 60
    found = seen.get
    n = found["n"]
    if not n:
        return 0, None, dict.fromkeys(df.columns), False, minutes
    shares = {c: (n - found[f"c{i}"]) / n for i, c in enumerate(df.columns)}
    return n, sum(shares.values()) / len(shares), shares, max(shares.values()) <= null_limit, minutes


def _of_day(df: DataFrame, column: str, day: dt.date) -> Column:
    """Condition for the rows of one UTC day that a scan can use to skip files."""
    start = F.lit(day).cast(df.schema[column].dataType)
    return (F.col(column) >= start) & (F.col(column) < F.lit(day + dt.timedelta(days=1)).cast(df.schema[column].dataType))


def load_feed(df: DataFrame, table_name: str, day_col: str, root: str) -> None:
    """Append every daily load of ``df`` that the audit table doesn't list yet to its bronze table.

    Each load goes to a folder of its own, which its audit row names. The rows of a load that
    stopped before it was audited are in no listed folder, so the load is simply done again.
    """
    spark, audit = df.sparkSession, f"{root}/audit"
    days = df.select(F.to_date(day_col).alias("load_day")).where("load_day is not null").distinct()
    if exists(spark, audit):
        done = spark.read.parquet(audit).where(F.col("table_name") == table_name).select("load_day")
        days = days.join(done, "load_day", "left_anti")

    def load(day: dt.date) -> tuple:
        path = f"{root}/{table_name}/{day}-{uuid.uuid4().hex[:12]}"
        return table_name, day, *write_observed(df.where(_of_day(df, day_col, day)), path), path

    with ThreadPoolExecutor(AT_ONCE) as pool:
        # bounded: one row for each day
        rows = list(pool.map(inheritable_thread_target(spark)(load), [r[0] for r in days.collect()]))
    spark.createDataFrame(rows, METRICS + ", path string").coalesce(1).write.mode("append").parquet(audit)


def read_loaded(spark: SparkSession, table_name: str, root: str) -> DataFrame:
    """All audited loads of a bronze table that :func:`load_feed` wrote."""
    paths = spark.read.parquet(f"{root}/audit").where(F.col("table_name") == table_name).select("path").collect()
    return spark.read.parquet(*[r[0] for r in paths])


def bronze_load_metrics(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load orders, customers and prices into bronze day by day, and return the audit metrics of all loads."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "observed-bronze")
    for source, table_name, day_col in FEEDS:
        load_feed(read_table(spark, source_dir, source), table_name, day_col, root)
    return spark.read.parquet(f"{root}/audit").drop("path")


# DuckDB statement of the metrics of the order loads, without their duration.
ORDER_LOAD_METRICS_SQL = """
WITH long AS (UNPIVOT (SELECT load_date, count(*) AS total_rows, (count(*) - count(COLUMNS(*))) / count(*)::DOUBLE
                       FROM order_feed GROUP BY ALL) ON COLUMNS(* EXCLUDE (load_date, total_rows)) INTO NAME c VALUE share)
SELECT load_date, total_rows, avg(share), max(share) <= 0.02 FROM long GROUP BY ALL
"""
