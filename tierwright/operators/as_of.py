"""As-of joins for long histories: the version of a key that was valid on a row's date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwright.sources.files import persisted


def join_latest_version(rows: DataFrame, versions: DataFrame, key: str, on_date: str, since: str,
                        values: Sequence[str], newest_by: Sequence[str] = ()) -> DataFrame:
    """Add to each row the ``values`` and the ``since`` date of its key's last version up to ``on_date``.

    Of versions that begin on one date, the greatest by ``newest_by`` and then by ``values`` holds.
    Rows without such a version, key or date stay, with NULLs. Names that both sides have, other
    than ``key``, must not be among ``values`` and ``since``.

    Versions and the distinct dates that rows ask for are merged in date order and the last version
    is carried forward. So a key takes part in the sort with at most two rows a date, however many
    rows or versions it has; the rows themselves then meet their version in an equality join, in
    which a frequent key can be split.
    """
    begun = (versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(key, F.col(since).alias("_date"))
             .agg(F.max(F.struct(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(newest_by)],
                                 *[F.col(c) for c in values])).alias("_version")))
    asked = (rows.select(key, F.col(on_date).alias("_date")).where(F.col(key).isNotNull() & F.col("_date").isNotNull())
             .distinct())
    merged = (begun.select(key, "_date", F.struct(F.col("_date").alias(since), *[f"_version.{c}" for c in values])
                           .alias("_version"), F.lit(False).alias("_asked"))
              .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True))
    upto = Window.partitionBy(key).orderBy("_date", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    found = (merged.withColumn("_version", F.last("_version", ignorenulls=True).over(upto))
             .where(F.col("_asked") & F.col("_version").isNotNull())
             .select(F.col(key).alias("_key"), "_date", "_version"))
    found = persisted(found, "versions-by-date")
    return (rows.join(found, (F.col(key) == F.col("_key")) & (F.col(on_date) == F.col("_date")), "left")
            .select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in (*values, since)]))
