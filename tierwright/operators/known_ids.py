"""Exact bitmaps of the ids that a table holds, for reference checks against very large parents.

A bitmap takes 4 KB for each stretch of 32,768 ids, however many of them occur, so it suits
ids that were handed out in sequence. Stored once, it answers every later check without the
parent, and bitmaps of new rows are merged into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """(stretch, bitmap) of a column of whole numbers; NULL is not an id."""
    ids = rows.where(F.col(key).isNotNull())
    return (ids.groupBy(F.bitmap_bucket_number(key).alias("stretch"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bitmap")))


def merge_bitmaps(known: DataFrame, more: DataFrame) -> DataFrame:
    """Bitmaps of the ids that are in either table of :func:`id_bitmaps`."""
    return known.unionByName(more).groupBy("stretch").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def unknown_ids(child: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """(key, rows) of the child's keys that are NULL or in no bitmap.

    Rows are counted for each key first, so a key with very many rows is one row in the join.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.expr("shiftright(_byte, cast(_place % 8 as int)) & 1") == 1
    return (counts.withColumn("stretch", F.bitmap_bucket_number(key)).join(known, "stretch", "left")
            .withColumns({"_byte": byte, "_place": place})
            .where(~F.coalesce(held, F.lit(False))).select(key, "rows"))
