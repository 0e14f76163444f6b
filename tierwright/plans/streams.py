"""Streaming jobs over the order change records, run until caught up.

Each job reads the change records as a stream, stops when it has caught up,
then runs again from its checkpoint to show that a restart neither loses nor
repeats records, and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.tables import table_path
from tierwright.streaming import changes as sc
from tierwright.streaming import history, totals


def _records(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    ensure_utc(spark)
    opts = {"maxFilesPerTrigger": str(max_files)} if max_files else None
    # a pattern, since a stream takes a plain path for a folder, and the table may be one file
    return sc.read_change_stream(spark, table_path(source_dir, "{order_changes}"), options=opts)


def order_change_capture_stream(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Capture change records into the bronze change table, rejects into
    quarantine and each route into its own output."""
    base = out_dir or new_run_dir(spark, "change-capture")
    for _ in range(2):
        bronze = sc.run_change_capture(_records(spark, source_dir), f"{base}/tables",
                                       f"{base}/checkpoint")
    return spark.read.parquet(bronze).select(*sc.BRONZE_CHANGE_COLUMNS)


def order_state_from_stream(spark: SparkSession, source_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Current order state maintained from the change stream."""
    base = out_dir or new_run_dir(spark, "order-state")
    for _ in range(2):
        sc.run_state_stream(_records(spark, source_dir), f"{base}/state", f"{base}/checkpoint")
    return sc.current_state(spark, f"{base}/state")


def change_stream_dedup(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        grace: str = "48 hours") -> DataFrame:
    """Deduplicated change events within a grace period. Every valid event,
    late ones included, is also landed in the bronze change table so that
    history can be repaired from it."""
    base = out_dir or new_run_dir(spark, "change-dedup")
    sc.run_change_capture(_records(spark, source_dir), f"{base}/tables",
                          f"{base}/capture-checkpoint")
    sc.run_dedup_stream(_records(spark, source_dir), f"{base}/dedup", f"{base}/checkpoint", grace)
    return sc.deduplicated(spark, f"{base}/dedup")


def order_scd2_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """SCD2 history of orders maintained from the change stream."""
    base = out_dir or new_run_dir(spark, "order-history")
    for _ in range(2):
        history.run_history_stream(_records(spark, source_dir), f"{base}/tables", f"{base}/checkpoint")
    return history.order_history(spark, f"{base}/tables")


def customer_totals_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order count and total amount of each customer, maintained from the change stream."""
    base = out_dir or new_run_dir(spark, "customer-totals")
    for _ in range(2):
        totals.run_totals_stream(_records(spark, source_dir), f"{base}/tables", f"{base}/checkpoint")
    return totals.customer_totals(spark, f"{base}/tables")
