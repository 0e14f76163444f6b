"""Migration reconciliation: compare a migrated job's output with the legacy one.

Contents are compared over all columns with NULL equal to NULL and distinct
from any value, and text compared exactly. Grouping on the columns themselves
gives exactly that equality, with no hash collisions and no NULL ambiguity, so
copies are counted per content on each side with one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.functions.columns import in_key_sample


def reconcile_counts(legacy: DataFrame, migrated: DataFrame, tolerance: int = 100) -> DataFrame:
    """One row: both row counts, their difference and a verdict (strictly
    below the tolerance passes). One scan of each side, unioned."""
    both = (legacy.select(F.lit(1).alias("_l"), F.lit(0).alias("_m"))
            .unionByName(migrated.select(F.lit(0).alias("_l"), F.lit(1).alias("_m"))))
    c = both.agg(F.sum("_l").cast("bigint").alias("legacy_rows"),
                 F.sum("_m").cast("bigint").alias("migrated_rows"))
    c = c.select(F.coalesce("legacy_rows", F.lit(0)).alias("legacy_rows"),
                 F.coalesce("migrated_rows", F.lit(0)).alias("migrated_rows"))
    diff = F.abs(F.col("legacy_rows") - F.col("migrated_rows"))
    return c.select("legacy_rows", "migrated_rows", diff.alias("difference"),
                    (diff < tolerance).alias("passed"))


def content_copies(legacy: DataFrame, migrated: DataFrame, cols: Sequence[str],
                   extra_keys: Sequence[str] = ()) -> DataFrame:
    """Copies of each distinct content on each side (``legacy_copies``,
    ``migrated_copies``), partially aggregated before the shuffle."""
    cols = list(cols)
    tagged = (legacy.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_m"))
              .unionByName(migrated.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_m"))))
    return tagged.groupBy(*cols).agg(F.sum("_l").cast("bigint").alias("legacy_copies"),
                                     F.sum("_m").cast("bigint").alias("migrated_copies"))


def reconcile_hashes(legacy: DataFrame, migrated: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Contents whose number of copies differs between the two sides."""
    return (content_copies(legacy, migrated, cols)
            .filter(F.col("legacy_copies") != F.col("migrated_copies")))


def dual_run_report(legacy: DataFrame, migrated: DataFrame, cols: Sequence[str],
                    day_col: str = "run_date") -> DataFrame:
    """Per business day: rows on each side, mismatched contents and a verdict."""
    copies = content_copies(legacy, migrated, cols)
    return (copies.groupBy(day_col)
            .agg(F.sum("legacy_copies").cast("bigint").alias("legacy_rows"),
                 F.sum("migrated_copies").cast("bigint").alias("migrated_rows"),
                 F.count_if(F.col("legacy_copies") != F.col("migrated_copies")).cast("bigint")
                 .alias("mismatched_contents"))
            .withColumn("match", F.col("mismatched_contents") == 0))


def reconcile_sample(legacy: DataFrame, migrated: DataFrame, key: str,
                     compared: Sequence[str], buckets: int = 10) -> DataFrame:
    """Compare key-hash-sampled rows column by column.

    Both sides keep the same keys because the sample depends only on the key.
    Per sampled key: rows on each side; when both are exactly one,
    ``mismatched`` lists the differing columns (else NULL), and ``match``.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        s = df.filter(in_key_sample(key, buckets))
        return s.groupBy(key).agg(F.count(F.lit(1)).alias(f"{tag}_rows"),
                                  F.first(F.struct(*compared)).alias(f"_{tag}"))
    j = side(legacy, "legacy").join(side(migrated, "migrated"), key, "full_outer")
    lr = F.coalesce(F.col("legacy_rows"), F.lit(0))
    mr = F.coalesce(F.col("migrated_rows"), F.lit(0))
    single = (lr == 1) & (mr == 1)
    diffs = F.concat_ws(",", *[F.when(~F.col(f"_legacy.{c}").eqNullSafe(F.col(f"_migrated.{c}")),
                                      F.lit(c)) for c in compared])
    mism = F.when(single, diffs)
    return j.select(key, lr.cast("bigint").alias("legacy_rows"),
                    mr.cast("bigint").alias("migrated_rows"), mism.alias("mismatched"),
                    (single & (mism == "")).alias("match"))


def except_rows(left: DataFrame, right: DataFrame, order_by: Sequence[str],
                limit: int = 100) -> DataFrame:
    """Distinct rows of ``left`` found nowhere in ``right`` (NULL equal to
    NULL), the first ``limit`` in a fixed order, numbered from 1."""
    only = left.subtract(right)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = only.orderBy(*order).limit(limit)
    from pyspark.sql import Window
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
