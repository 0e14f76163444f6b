"""Comparison of two large tables by checksums of key ranges.

Each side is reduced to one row for each range of keys: the number of its rows and
sums of their hashes, which depend neither on row order nor on how rows are spread.
Ranges are dealt to a fixed number of blocks. Blocks are compared first, then only
the ranges of blocks that differ, so two systems need to exchange little more than
what tells them apart. Rows are hashed with 64 bits: a differing range goes unseen
about once in 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMS = ("row_count", "high_sum", "low_sum")


def range_start(key: str, width: int) -> Column:
    """The greatest multiple of ``width`` that is not above the key; NULL for a NULL key."""
    return (F.col(key) - F.pmod(F.col(key), F.lit(width))).cast("bigint")


def block_of(start: Column, blocks: int) -> Column:
    """Block of a range, by hash, so that dense stretches of keys spread over all blocks."""
    return F.pmod(F.xxhash64(start), F.lit(blocks)).cast("int")


def in_ranges(rows: DataFrame, key: str, width: int, blocks: int) -> DataFrame:
    """``rows`` with the ``range_start`` and ``block`` of their key."""
    return (rows.withColumn("range_start", range_start(key, width))
            .withColumn("block", block_of(F.col("range_start"), blocks)))


def range_checksums(ranged: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row for each range of :func:`in_ranges`: its rows and the sums of both halves of their hashes.

    The hash also covers which columns are NULL, as Spark's hash skips NULLs.
    """
    digest = F.xxhash64(*[F.isnull(c) for c in cols], *cols)
    hashed = ranged.select("block", "range_start", digest.alias("_h"))
    return hashed.groupBy("block", "range_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.shiftrightunsigned("_h", 32)).alias("high_sum"),
        F.sum(F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low_sum"))


def _differing(left: DataFrame, right: DataFrame, level: Sequence[str]) -> DataFrame:
    """Nodes of one level whose sums differ, or that only one side has."""
    wide = [F.col(c).cast("decimal(38,0)").alias(c) for c in SUMS]
    both = left.select(*level, *wide).unionByName(right.select(*level, *[(-F.col(c).cast("decimal(38,0)")).alias(c) for c in SUMS]))
    net = both.groupBy(*level).agg(*[F.sum(c).alias(c) for c in SUMS])
    return net.where(" or ".join(f"{c} <> 0" for c in SUMS)).select(*level)


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """(block, range_start) of the ranges in which two sides' :func:`range_checksums` differ."""
    # bounded: one number for each block
    blocks = [r[0] for r in _differing(left, right, ["block"]).collect()]
    inside = F.col("block").isin(blocks)
    return _differing(left.where(inside), right.where(inside), ["block", "range_start"])
