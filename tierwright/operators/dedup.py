"""Deduplication: exact copies and the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.columns import col_of


def dedup_exact(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop exact duplicate rows (NULL equal to NULL), or duplicate ``cols`` values.

    Spark aggregates partially before the shuffle, so a batch appended twice
    collapses map-side instead of sending both copies over the network.
    """
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def _desc(order_by: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).desc_nulls_last() if isinstance(c, str) else c)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` (column names sort
    descending, NULLs last; pass Column sort orders for anything else).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with many copies is cut to one row per map task first.
    """
    w = Window.partitionBy(*[col_of(k) for k in keys]).orderBy(*_desc(order_by))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))
