"""Tables that a stream keeps up to date, split into buckets by key.

A micro-batch rewrites only the buckets that its keys fall into. Every bucket has
two slots: the batch writes the one that does not hold the bucket's newest content,
so a batch that stops half-way or is replayed starts from the content before it, and
the table never takes more than twice its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.sources.files import exists


@dataclass(frozen=True)
class BucketTable:
    """Table at ``root`` with one row for each ``key``, NULL included; ``schema`` lists its columns.

    A key's row can change but not go, so mark keys that no longer count. ``buckets`` is fixed once
    the table has content; choose it so that a task can hold a bucket.
    """

    root: str
    key: str
    schema: str
    buckets: int = 16

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _stored(self, spark: SparkSession) -> DataFrame:
        layout = f"{self.schema}, batch_id bigint, bucket int, slot int"
        if not exists(spark, self.root):
            return spark.createDataFrame([], layout)
        return spark.read.schema(layout).parquet(self.root)

    def _newest_slots(self, stored: DataFrame, before: int | None) -> dict[int, int]:
        """The slot of each bucket's newest content, of batches before ``before`` if it is given."""
        if before is not None:
            stored = stored.where(F.col("batch_id") < before)
        # bounded: two rows for each bucket
        found = stored.groupBy("bucket", "slot").agg(F.max("batch_id").alias("batch_id")).collect()
        return {r.bucket: r.slot for r in sorted(found, key=lambda r: r.batch_id)}

    def _content(self, stored: DataFrame, slots: dict[int, int]) -> DataFrame:
        def live(slot: int) -> Column:
            return (F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot])
        return stored.where(live(0) | live(1)).drop("batch_id", "bucket", "slot")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after the last batch."""
        stored = self._stored(spark)
        return self._content(stored, self._newest_slots(stored, None))

    def read_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """All rows that the buckets of ``keys`` held before a batch."""
        stored = self._stored(keys.sparkSession)
        # bounded: one number for each bucket
        touched = {r[0] for r in self._in_buckets(keys).select("bucket").distinct().collect()}
        slots = self._newest_slots(stored.where(F.col("bucket").isin(list(touched))), batch_id)
        return self._content(stored, slots)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Store ``rows`` as all that their buckets hold after a batch."""
        slots = self._newest_slots(self._stored(rows.sparkSession), batch_id)
        in_first = F.col("bucket").isin([b for b, s in slots.items() if s == 0])
        (self._in_buckets(rows).withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": in_first.cast("int")})
         .repartition(self.buckets, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "slot").parquet(self.root))
