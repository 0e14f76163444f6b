"""Order count and total amount of each customer, kept from the stream of order changes.

The last event of every order is stored. A micro-batch takes what its orders gave to
their customers before out of the stored totals and adds what they give now, so neither
old events nor untouched customers are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.streaming.buckets import BucketTable
from tierwright.streaming.changes import _run, last_events, order_events
from tierwright.streaming.history import tag_history_events, write_rejects

TOTALS = "customer_id bigint, order_count bigint, amount_count bigint, total_amount decimal(28,2)"


def customer_totals_table(out_dir: str) -> BucketTable:
    return BucketTable(f"{out_dir}/customer_totals", "customer_id", TOTALS)


def _given(orders: DataFrame, event: str, sign: int) -> DataFrame:
    """What orders give to their customers by an event, or take away with a negative ``sign``."""
    after = F.col(event).getField("after")
    amount = after.getField("amount")
    return orders.where(F.col(event).getField("op").isin("c", "u")).select(
        after.getField("customer_id").alias("customer_id"), F.lit(sign).cast("bigint").alias("order_count"),
        F.when(amount.isNull(), 0).otherwise(sign).cast("bigint").alias("amount_count"),
        (F.coalesce(amount, F.lit(0)) * sign).cast("decimal(28,2)").alias("total_amount"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.sum("order_count").alias("order_count"), F.sum("amount_count").alias("amount_count"),
                                           F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))


def totals_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: rejects, the last events of the batch's orders, and the totals that they change."""
    events, totals = order_events(f"{out_dir}/order_events"), customer_totals_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_history_events(batch).persist()
        new = last_events(tagged.where(F.col("reason").isNull())).persist()
        old = events.read_before(batch_id, new)
        both = old.withColumn("was", F.col("last")).unionByName(new, allowMissingColumns=True)
        orders = both.groupBy("order_id").agg(F.max("last").alias("last"), F.max("was").alias("was")).persist()
        try:
            write_rejects(tagged, f"{out_dir}/rejects/batch_id={batch_id}")
            changed = orders.where(~F.col("last").eqNullSafe(F.col("was")))
            moved = _summed(_given(changed, "last", 1).unionByName(_given(changed, "was", -1))).persist()
            totals.write(batch_id, _summed(totals.read_before(batch_id, moved).unionByName(moved)))
            events.write(batch_id, orders.select("order_id", "last"))
            moved.unpersist()
        finally:
            for kept in (orders, new, tagged):
                kept.unpersist()
    return write


def customer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Customers that have orders, with the number of these and the sum of their known amounts."""
    total = F.when(F.col("amount_count") > 0, F.col("total_amount")).cast("decimal(15,2)")
    return (customer_totals_table(out_dir).read(spark).where(F.col("order_count") > 0)
            .select("customer_id", "order_count", total.alias("total_amount")))


def run_totals_stream(records: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = None) -> str:
    """Run the totals stream until caught up (default) or every ``trigger`` interval."""
    _run(records, totals_batch(out_dir), checkpoint, trigger, None)
    return out_dir
