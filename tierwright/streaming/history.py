"""SCD2 history of orders, kept from their change stream.

Each micro-batch stores the last event per order and day that it brought, then
rebuilds the history of just the orders in it. Both go to folders named by the
batch, so a replayed batch replaces its own output. An order's newest history
counts, which also repairs it when a late event arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwright.operators import cdc
from tierwright.streaming.changes import _run

HISTORY_COLUMNS = ("order_id", "customer_id", "order_amount", "status", "effective_date", "end_date",
                   "is_current")


def tag_history_events(records: DataFrame) -> DataFrame:
    """Parsed change records whose ``reason`` also tells of a missing order or time."""
    parsed = cdc.parse_changes(records).filter(F.col("kind") != "tombstone")
    return parsed.withColumn("reason", F.coalesce(
        "reason", F.when(F.col("order_id").isNull(), "missing_order_id"),
        F.when(F.col("ts_ms").isNull(), "missing_ts_ms")))


def write_rejects(tagged: DataFrame, path: str) -> None:
    """Write a batch's rejects with their raw value and reason, each record once."""
    tagged.filter(F.col("reason").isNotNull()).select(*cdc.RECORD_ID, "reason", "raw_value", "broker_time") \
        .dropDuplicates(list(cdc.RECORD_ID)).write.mode("overwrite").parquet(path)


def last_per_day(events: DataFrame) -> DataFrame:
    """Each order's last event of a UTC day, by time, partition and offset."""
    day = F.timestamp_millis("ts_ms").cast("date")
    return events.groupBy("order_id", day.alias("day")).agg(
        F.max(F.struct("ts_ms", "partition_id", "record_offset", "op", "after")).alias("last"))


def history_of(days: DataFrame) -> DataFrame:
    """SCD2 versions from one event per order and day.

    A version opens when the amount changes (NULL equal to NULL), or when the order
    is new or was deleted; a deletion ends the version before it.
    """
    by_order = Window.partitionBy("order_id").orderBy("day")
    gone, amount = F.col("last.op") == "d", F.col("last.after.amount")
    marks = (days.withColumns({"_gone": gone, "_amount": amount})
             .withColumns({"_was_gone": F.coalesce(F.lag("_gone").over(by_order), F.lit(True)),
                           "_old": F.lag("_amount").over(by_order)})
             .filter(F.when(F.col("_gone"), ~F.col("_was_gone"))
                     .otherwise(F.col("_was_gone") | ~F.col("_amount").eqNullSafe(F.col("_old"))))
             .withColumn("_next", F.lead("day").over(by_order)))
    return marks.filter(~F.col("_gone")).select(
        "order_id", F.col("last.after.customer_id").alias("customer_id"), F.col("_amount").alias("order_amount"),
        F.col("last.after.status").alias("status"), F.col("day").alias("effective_date"),
        F.date_sub("_next", 1).alias("end_date"), F.col("_next").isNull().alias("is_current"))


def history_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: rejects, the day's last events, and the histories they change."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        tagged = tag_history_events(batch).persist()
        try:
            write_rejects(tagged, f"{out_dir}/rejects/{part}")
            last_per_day(tagged.filter(F.col("reason").isNull())) \
                .write.mode("overwrite").parquet(f"{out_dir}/days/{part}")
        finally:
            tagged.unpersist()
        touched = spark.read.parquet(f"{out_dir}/days/{part}").select("order_id").distinct()
        days = (spark.read.parquet(f"{out_dir}/days").join(touched, "order_id", "left_semi")
                .groupBy("order_id", "day").agg(F.max("last").alias("last")))
        # an order whose events all delete it gets a row too, which hides an earlier history
        touched.join(history_of(days), "order_id", "left") \
            .write.mode("overwrite").parquet(f"{out_dir}/history/{part}")
    return write


def order_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest history of every order."""
    stored = spark.read.parquet(f"{out_dir}/history")
    newest = stored.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    return (stored.join(newest, ["order_id", "batch_id"], "left_semi")
            .filter(F.col("effective_date").isNotNull()).select(*HISTORY_COLUMNS))


def run_history_stream(records: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = None) -> str:
    """Run the history stream until caught up (default) or every ``trigger`` interval."""
    _run(records, history_batch(out_dir), checkpoint, trigger, None)
    return out_dir
