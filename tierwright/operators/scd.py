"""Slowly changing dimensions, types 1, 2 and 3.

SCD2 tables carry ``effective_date``, an inclusive ``end_date`` (NULL while
current) and ``is_current``. One fold serves both the daily merge and a full
backfill: rows of many batches and the table's current versions are ordered
per key by batch date, and a row opens a version when its tracked values differ
(NULL equal to NULL) from the row before it. Closed history never enters that
shuffle; only current versions and new rows do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.columns import any_differs

SCD2_COLUMNS = ("effective_date", "end_date", "is_current")


def scd2_fold(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str],
              payload: Sequence[str], batch_col: str,
              current: DataFrame | None = None) -> DataFrame:
    """Fold batches of rows into SCD2 versions.

    ``rows`` holds at most one row per key and batch (deduplicate first), with
    ``keys``, ``payload`` (which includes ``tracked``) and the batch date
    ``batch_col``. ``current`` optionally holds the target's current versions
    (``keys``, ``payload``, ``effective_date`` and any other columns); rows of
    batches older than a key's current version are ignored, and a changed row
    of the same day replaces that day's version.

    Returns one row per version touched: ``keys``, ``payload``,
    ``effective_date``, ``end_date``, ``is_current``, ``_closed_by`` (the batch
    date that closed it, or NULL) and ``_old`` (the stored current row as a
    struct for versions that already existed, else NULL).
    """
    keys, tracked, payload = list(keys), list(tracked), list(payload)
    base = keys + payload
    new = rows.select(*base, F.col(batch_col).cast("date").alias("_batch"),
                      F.lit(1).alias("_pos"),
                      F.lit(None).alias("_old"))
    if current is not None:
        old_cols = current.columns
        seed = current.select(*base, F.col("effective_date").alias("_batch"),
                              F.lit(0).alias("_pos"),
                              F.struct(*[F.col(c) for c in old_cols]).alias("_old"))
        new = new.withColumn("_old", F.lit(None).cast(seed.schema["_old"].dataType))
        both = seed.unionByName(new)
    else:
        both = new.withColumn("_old", F.lit(None).cast("struct<_none:int>"))

    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy("_batch", "_pos")
    lagged = (both
              .withColumn("_seed_batch", F.max(F.when(F.col("_pos") == 0, F.col("_batch"))).over(by_key))
              .filter(F.col("_seed_batch").isNull() | (F.col("_batch") >= F.col("_seed_batch")))
              .withColumns({f"_prev_{c}": F.lag(c).over(ordered) for c in tracked})
              .withColumn("_first", F.row_number().over(ordered) == 1))
    opens = lagged.filter(
        (F.col("_pos") == 0) | F.col("_first")
        | any_differs((c, f"_prev_{c}") for c in tracked))
    versions = (opens
                .withColumn("_next", F.lead("_batch").over(ordered))
                # a same-day change replaces the stored version of that day
                .filter(~((F.col("_pos") == 0) & F.col("_next").eqNullSafe(F.col("_batch")))))
    return versions.select(
        *base,
        F.col("_batch").alias("effective_date"),
        F.date_sub(F.col("_next"), 1).alias("end_date"),
        F.col("_next").isNull().alias("is_current"),
        F.col("_next").alias("_closed_by"),
        "_old")


def scd2_current(df: DataFrame) -> DataFrame:
    """Current versions only."""
    return df.filter(F.col("is_current"))


def scd2_closed(df: DataFrame) -> DataFrame:
    """Closed history only."""
    return df.filter(~F.col("is_current"))


def scd2_as_of(df: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """The version valid on a date (end dates are inclusive)."""
    d = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return df.filter((F.col("effective_date") <= d)
                     & (F.col("end_date").isNull() | (d <= F.col("end_date"))))


def scd2_timeline(df: DataFrame, keys: Sequence[str], key_filter: Column | None = None,
                  number_col: str = "version_no") -> DataFrame:
    """A key's versions in date order, numbered from 1."""
    if key_filter is not None:
        df = df.filter(key_filter)
    w = Window.partitionBy(*keys).orderBy("effective_date")
    return (df.withColumn(number_col, F.row_number().over(w))
              .orderBy(*keys, "effective_date"))


def scd2_transitions(rows: DataFrame, keys: Sequence[str], col: str, order_col: str,
                     from_col: str = "from_value", to_col: str = "to_value",
                     count_col: str = "moves") -> DataFrame:
    """Count moves of ``col`` between consecutive rows of a key (NULL is a value).

    ``rows`` must hold one row per key and ``order_col`` value, so each key's
    window holds its history, not its raw volume.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    return (rows.select(*keys, order_col, F.col(col).alias(to_col),
                        F.lag(col).over(w).alias(from_col),
                        (F.row_number().over(w) > 1).alias("_has_prev"))
                .filter(F.col("_has_prev") & ~F.col(from_col).eqNullSafe(F.col(to_col)))
                .groupBy(from_col, to_col).agg(F.count(F.lit(1)).alias(count_col)))


def scd1_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matched keys with the source rows and insert new ones.

    ``source`` must hold one row per key. Applying the same source twice gives
    the same table.
    """
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def scd3_from_feed(feed: DataFrame, key: str, value: str, date_col: str,
                   order_cols: Sequence[str],
                   current_col: str = "current_value", previous_col: str = "previous_value",
                   changed_col: str = "changed_date") -> DataFrame:
    """SCD3 state after walking a feed in order: current value, previous value
    and the date of the last real change.

    Rows are ordered per key by ``order_cols`` then by the value (so of two
    rows tied on the order, the greater value is later); NULL values are
    ignored and a repeated value changes nothing. After the walk the current
    value is the last row's; the previous value is that of the last row that
    differs from it, and the change date is the date of the row after that one
    (the first row when no row differs).

    Everything is computed with aggregations and key joins, so repeats and a
    hot key are reduced before any shuffle instead of landing in one task.
    """
    ord_fields = [F.col(c) for c in order_cols] + [F.col(value)]
    rows = (feed.filter(F.col(value).isNotNull())
                .select(key, value, date_col,
                        F.struct(*ord_fields, F.col(date_col).alias("_d")).alias("_ord")))
    last = rows.groupBy(key).agg(F.max("_ord").alias("_last"))
    with_last = rows.join(last, key)
    prev = (with_last.filter(F.col(value) != F.col("_last").getField(value))
                     .groupBy(key).agg(F.max("_ord").alias("_last_diff")))
    state = last.join(prev, key, "left")
    run_start = (rows.join(state, key)
                     .filter(F.col("_last_diff").isNull() | (F.col("_ord") > F.col("_last_diff")))
                     .groupBy(key).agg(F.min("_ord").alias("_run_start")))
    return (state.join(run_start, key)
                 .select(key,
                         F.col("_last").getField(value).alias(current_col),
                         F.col("_last_diff").getField(value).alias(previous_col),
                         F.col("_run_start").getField("_d").alias(changed_col)))


def scd3_update(stored: DataFrame, batch: DataFrame, key: str, value: str, date_col: str,
                order_cols: Sequence[str],
                current_col: str = "current_value", previous_col: str = "previous_value",
                changed_col: str = "changed_date") -> DataFrame:
    """Apply a new batch to a stored SCD3 table, without the feed it was built from.

    The stored current value stands before the batch's rows, which are walked as
    in :func:`scd3_from_feed`. Rows dated before the stored change date are late
    and change nothing; a key without a real change keeps its stored row. The
    same batch applied again changes nothing.
    """
    known = stored.select(key, F.col(changed_col).alias("_since"))
    fresh = (batch.join(known, key, "left")
             .filter(F.col("_since").isNull() | (F.col(date_col) >= F.col("_since")))
             .select(key, value, date_col, *[c for c in order_cols if c != date_col])
             .withColumn("_in_batch", F.lit(1)))
    seed = stored.select(key, F.col(current_col).alias(value), F.col(changed_col).alias(date_col),
                         F.lit(0).alias("_in_batch"))
    walked = scd3_from_feed(seed.unionByName(fresh, allowMissingColumns=True), key, value, date_col,
                            ["_in_batch", *order_cols], current_col, "_moved", changed_col)
    return (walked.join(stored.select(key, F.col(previous_col).alias("_before")), key, "left")
            .select(key, current_col, F.coalesce("_moved", "_before").alias(previous_col), changed_col))


def coverage_faults(history: DataFrame, key: str) -> DataFrame:
    """Runs of days on which a key has several versions (overlap), or none between two versions (gap).

    Returns the key, kind, from_date and to_date, both included; to_date is NULL when an overlap never
    ends. Versions are swept by date: each adds one where it begins and takes one away on the day after
    its end, so a key with many versions costs a sort and no comparison of pairs. A version without
    ``effective_date``, or that ends before it begins, covers no day.
    """
    sound = history.where(F.coalesce(F.col("end_date") >= F.col("effective_date"), F.col("effective_date").isNotNull()))
    begin = F.struct(F.col("effective_date").alias("day"), F.lit(1).alias("step"))
    stop = F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("step"))
    steps = (sound.select(key, F.inline(F.array(begin, stop))).where("day is not null")
             .groupBy(key, "day").agg(F.sum("step").alias("step"))
             .where("step <> 0"))  # one version follows another
    by_day = Window.partitionBy(key).orderBy("day")
    kinds = (steps.withColumn("versions", F.sum("step").over(by_day)).withColumn("until", F.lead("day").over(by_day))
             .withColumn("kind", F.when(F.col("versions") > 1, "overlap")
                         .when((F.col("versions") == 0) & F.col("until").isNotNull(), "gap")))
    turns = ~F.col("kind").eqNullSafe(F.lag("kind").over(by_day))
    return (kinds.withColumn("run", F.sum(turns.cast("int")).over(by_day)).where("kind is not null")
            .groupBy(key, "kind", "run")
            .agg(F.min("day").alias("from_date"),
                 F.when(F.count("until") == F.count(F.lit(1)), F.date_sub(F.max("until"), 1)).alias("to_date"))
            .drop("run"))
