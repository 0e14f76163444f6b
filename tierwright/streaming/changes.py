"""Structured Streaming jobs over the order change topic.

Offsets live in the query's checkpoint, so a stopped query resumes where it
left off. Sinks are written with ``foreachBatch`` in a way that makes a
replayed micro-batch harmless: rows whose record id (topic, partition,
offset) is already stored are not written again, and state tables are
derived with idempotent aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwright.operators import cdc
from tierwright.sources.files import exists
from tierwright.streaming.buckets import BucketTable

CHANGE_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("broker_time", T.TimestampType()),
])

BRONZE_CHANGE_COLUMNS = ("topic", "partition_id", "record_offset", "order_id", "op", "ts_ms",
                         "event_time", "before_amount", "after_customer_id", "after_amount",
                         "after_status", "broker_time")


def read_change_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                       fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to change records landed as files (a message topic's sink).

    :func:`subscribe_changes` reads them from the topic itself.
    """
    reader = spark.readStream.format(fmt).schema(CHANGE_RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def topic_records(messages: DataFrame) -> DataFrame:
    """Messages of a Kafka source in the columns that the change jobs read."""
    names = {"topic": "topic", "partition": "partition_id", "offset": "record_offset", "key": "record_key",
             "value": "record_value", "timestamp": "broker_time"}
    return messages.select(*[F.col(given).alias(name) for given, name in names.items()])


def subscribe_changes(spark: SparkSession, servers: str, topic: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic of change records, from its earliest message on.

    Needs Spark's Kafka connector on the class path. Offsets are kept by the
    checkpoint of the job that the records are handed to.
    """
    settings = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}
    return topic_records(spark.readStream.format("kafka").options(**settings, **(options or {})).load())


def append_unseen(batch: DataFrame, path: str, key_cols: tuple[str, ...],
                  partition_by: tuple[str, ...] = ()) -> None:
    """Append rows whose key is not stored yet; a replayed batch adds nothing.

    Only the stored keys in the batch's offset range are read, so the check
    does not rescan the whole table.
    """
    spark = batch.sparkSession
    if exists(spark, path):
        bounds = batch.agg(F.min("record_offset"), F.max("record_offset")).first()
        if bounds[0] is None:
            return
        stored = (spark.read.parquet(path).select(*key_cols)
                  .filter(F.col("record_offset").between(bounds[0], bounds[1])))
        batch = batch.join(stored, list(key_cols), "left_anti")
    w = batch.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def bronze_change_rows(valid: DataFrame) -> DataFrame:
    """Valid events flattened for the bronze change table."""
    return valid.select(
        "topic", "partition_id", "record_offset", "order_id", "op", "ts_ms",
        F.timestamp_millis("ts_ms").alias("event_time"),
        F.col("before.amount").alias("before_amount"),
        F.col("after.customer_id").alias("after_customer_id"),
        F.col("after.amount").alias("after_amount"),
        F.col("after.status").alias("after_status"),
        "broker_time")


def capture_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer of the capture stream: valid events to bronze,
    rejects with their raw value and reason to quarantine, and each route to
    its own output."""
    ids = cdc.RECORD_ID

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = cdc.parse_changes(batch.dropDuplicates(list(ids))).persist()
        try:
            valid = cdc.valid_changes(parsed)
            append_unseen(bronze_change_rows(valid), f"{out_dir}/bronze_changes", ids)
            append_unseen(cdc.rejected_changes(parsed).select(*ids, "reason", "raw_value",
                                                               "broker_time"),
                          f"{out_dir}/quarantine_changes", ids)
            for route, rows in cdc.split_changes(valid).items():
                append_unseen(bronze_change_rows(rows), f"{out_dir}/routes/{route}", ids)
        finally:
            parsed.unpersist()
    return write


def _run(stream: DataFrame, fn, checkpoint: str, trigger: str | None, name: str,
         output_mode: str = "append") -> None:
    w = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    q = w.start()
    if trigger:
        return
    q.awaitTermination()


def run_change_capture(records: DataFrame, out_dir: str, checkpoint: str,
                       trigger: str | None = None) -> str:
    """Run the capture stream until caught up (default) or every ``trigger``
    interval, e.g. '15 minutes'. Returns the bronze change table's path."""
    _run(records, capture_batch(out_dir), checkpoint, trigger, None)
    return f"{out_dir}/bronze_changes"


# ------------------------------------------------------------ current state

def order_events(root: str) -> BucketTable:
    """Stored table of each order's last event so far; it carries its op, so deletes are remembered."""
    return BucketTable(root, "order_id", "order_id bigint, last struct<ts_ms: bigint, partition_id: int, "
                       f"record_offset: bigint, op: string, after: {cdc.ORDER_IMAGE.simpleString()}>")


def last_events(valid: DataFrame) -> DataFrame:
    """Each order's last event by time, partition and offset, as rows of :func:`order_events`."""
    return valid.groupBy("order_id").agg(
        F.max(F.struct("ts_ms", "partition_id", "record_offset", "op", "after")).alias("last"))


def state_batch(state_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer that upserts the last event of the batch's orders into the state table."""
    table = order_events(state_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = last_events(cdc.valid_changes(cdc.parse_changes(batch))).persist()
        try:
            both = table.read_before(batch_id, new).unionByName(new)
            table.write(batch_id, both.groupBy("order_id").agg(F.max("last").alias("last")))
        finally:
            new.unpersist()
    return write


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders whose last event is a create or update, with its after image."""
    return (order_events(state_dir).read(spark).filter(F.col("last.op").isin("c", "u"))
            .select("order_id", F.col("last.after.customer_id").alias("customer_id"),
                    F.col("last.after.amount").alias("order_amount"),
                    F.col("last.after.status").alias("status"),
                    F.timestamp_millis(F.col("last.ts_ms")).alias("last_ts")))


def run_state_stream(records: DataFrame, state_dir: str, checkpoint: str,
                     trigger: str | None = None) -> str:
    _run(records, state_batch(state_dir), checkpoint, trigger, None)
    return state_dir


# ------------------------------------------------------------ dedup

def dedup_updates(records: DataFrame, grace: str = "48 hours") -> DataFrame:
    """Earliest-arriving copy per event identity (order_id, op, ts_ms).

    The event time is ts_ms; with the watermark the state of an identity is
    dropped once the stream's event time passes it by ``grace``, so dedup
    state stays bounded; a copy arriving later than that may be dropped.
    """
    valid = cdc.valid_changes(cdc.parse_changes(records))
    timed = valid.withColumn("event_time", F.timestamp_millis("ts_ms")) \
        .withWatermark("event_time", grace)
    return (timed.groupBy("order_id", "op", "ts_ms", "event_time")
            .agg(F.min(F.struct("broker_time", "partition_id", "record_offset")).alias("first")))


def dedup_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per identity: the earliest copy over all emitted batches."""
    rows = spark.read.parquet(out_dir)
    first = rows.groupBy("order_id", "op", "ts_ms").agg(F.min("first").alias("first"))
    return first.select("order_id", "op", "ts_ms", F.col("first.partition_id").alias("partition_id"),
                        F.col("first.record_offset").alias("record_offset"),
                        F.col("first.broker_time").alias("broker_time"))


def run_dedup_stream(records: DataFrame, out_dir: str, checkpoint: str, grace: str = "48 hours",
                     trigger: str | None = None) -> str:
    _run(dedup_updates(records, grace), dedup_batch(out_dir), checkpoint, trigger, None,
         output_mode="update")
    return out_dir
