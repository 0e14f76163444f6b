"""Change data capture: watermarks, incremental extracts, change events,
snapshot diffs and point-in-time reads.

Change events carry ``before`` and ``after`` row images, an operation ``op``
(c, u or d) and the source time ``ts_ms`` in epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwright.functions.columns import DEFAULT_WATERMARK, any_differs
from tierwright.operators.transform import lit_ts

CHANGE_OPS = ("c", "u", "d")
ORDER_IMAGE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
])
RECORD_ID = ("topic", "partition_id", "record_offset")


def change_event_schema(image: T.StructType = ORDER_IMAGE) -> T.StructType:
    """Schema of a change event; ``_corrupt_record`` receives unparseable text."""
    return T.StructType([
        T.StructField("before", image),
        T.StructField("after", image),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("_corrupt_record", T.StringType()),
    ])


# ---------------------------------------------------------------- watermarks

def high_watermark(target: DataFrame, col: str, default: str = DEFAULT_WATERMARK) -> DataFrame:
    """One row: the greatest ``col`` of the target, or ``default`` when none."""
    return target.agg(F.coalesce(F.max(col), lit_ts(default)).alias("watermark"))


def watermark_value(target: DataFrame, col: str, default: str = DEFAULT_WATERMARK):
    """The watermark as a Python value: one aggregate row, so the extract
    that follows can push it into the source scan as a literal."""
    return high_watermark(target, col, default).first()["watermark"]


def incremental_extract(source: DataFrame, col: str, watermark) -> DataFrame:
    """Source rows changed strictly after the watermark (deletes are not seen)."""
    return source.filter(F.col(col) > F.lit(watermark))


def incremental_with_grace(source: DataFrame, target: DataFrame, keys: Sequence[str],
                           col: str, watermark, grace: str = "48 hours") -> DataFrame:
    """Re-read ``grace`` behind the watermark to catch late rows, dropping rows
    whose ``keys + [col]`` values the target already holds."""
    since = F.lit(watermark) - F.expr(f"INTERVAL {grace}")
    recent = source.filter(F.col(col) > since)
    seen = target.select(*keys, col).distinct()
    return recent.join(seen, [*keys, col], "left_anti")


def as_of_load(bronze: DataFrame, ts: str | Column, load_col: str = "_loaded_at") -> DataFrame:
    """Append-only bronze as it stood at ``ts``: rows loaded on or before it."""
    t = lit_ts(ts) if isinstance(ts, str) else ts
    return bronze.filter(F.col(load_col) <= t)


# ------------------------------------------------------------- change events

def parse_changes(records: DataFrame, image: T.StructType = ORDER_IMAGE,
                  value_col: str = "record_value", key_field: str = "order_id") -> DataFrame:
    """Parse raw change records, classify them and keep the raw value.

    Adds ``kind`` (tombstone for a NULL value, reject, or valid), ``reason``
    (bad_json when the value is not a JSON object of the event schema,
    unknown_op when ``op`` is not exactly c, u or d), the parsed ``before``,
    ``after``, ``op`` and ``ts_ms``, ``<key_field>`` from ``after``, else
    ``before``, and ``raw_value`` as text.
    """
    raw = F.col(value_col).cast("string")
    parsed = F.from_json(raw, change_event_schema(image),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    out = records.withColumn("raw_value", raw).withColumn("_evt", parsed)
    bad = (F.col("_evt").isNull() | F.col("_evt._corrupt_record").isNotNull())
    kind = (F.when(F.col(value_col).isNull(), F.lit("tombstone"))
             .when(bad | ~F.col("_evt.op").isin(*CHANGE_OPS) | F.col("_evt.op").isNull(),
                   F.lit("reject"))
             .otherwise(F.lit("valid")))
    reason = (F.when(F.col(value_col).isNull(), F.lit(None).cast("string"))
               .when(bad, F.lit("bad_json"))
               .when(~F.col("_evt.op").isin(*CHANGE_OPS) | F.col("_evt.op").isNull(),
                     F.lit("unknown_op")))
    good = F.col(value_col).isNotNull() & ~bad
    return out.select(
        *records.columns, "raw_value",
        kind.alias("kind"), reason.alias("reason"),
        F.when(good, F.col("_evt.before")).alias("before"),
        F.when(good, F.col("_evt.after")).alias("after"),
        F.when(good, F.col("_evt.op")).alias("op"),
        F.when(good, F.col("_evt.ts_ms")).alias("ts_ms"),
        F.when(good, F.coalesce(F.col(f"_evt.after.{key_field}"),
                                F.col(f"_evt.before.{key_field}"))).alias(key_field))


def valid_changes(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "valid")


def rejected_changes(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "reject")


ROUTES = {"c": "create", "u": "update", "d": "delete"}


def route_of(op: Column) -> Column:
    return (F.when(op == "c", F.lit("create")).when(op == "u", F.lit("update"))
             .when(op == "d", F.lit("delete")))


def split_changes(valid: DataFrame) -> dict[str, DataFrame]:
    """Route valid events into creates, updates and deletes."""
    return {route: valid.filter(F.col("op") == op) for op, route in ROUTES.items()}


def last_event_per_key(events: DataFrame, key: str,
                       order_cols: Sequence[str] = ("ts_ms", "partition_id", "record_offset"),
                       keep: Sequence[str] = ("op", "after")) -> DataFrame:
    """Each key's last event by ``order_cols``, whatever order they arrived in.

    A plain aggregation of max(struct), so a key with many events is reduced
    map-side before the shuffle.
    """
    fields = [F.col(c) for c in order_cols] + [F.col(c) for c in keep]
    last = events.groupBy(key).agg(F.max(F.struct(*fields)).alias("_last"))
    return last.select(key, *[F.col(f"_last.{c}").alias(c) for c in list(order_cols) + list(keep)])


def apply_changes(target: DataFrame, events: DataFrame, key: str,
                  image_cols: dict[str, str],
                  order_cols: Sequence[str] = ("ts_ms", "partition_id", "record_offset")) -> DataFrame:
    """Fold change events into a current-state table.

    Each key's last event decides: c or u replaces or inserts the row with the
    ``after`` image (``image_cols`` maps image fields to table columns); d
    removes it. Keys without events keep their target row.
    """
    last = last_event_per_key(events, key, order_cols)
    upserts = last.filter(F.col("op").isin("c", "u")).select(
        key, *[F.col(f"after.{src}").alias(dst) for src, dst in image_cols.items()])
    kept = target.join(last.select(key), key, "left_anti")
    return kept.unionByName(upserts.select(*target.columns))


# ------------------------------------------------------------ snapshot diffs

def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str],
                  compared: Sequence[str], time_col: str | None = None) -> DataFrame:
    """Diff two full snapshots by key, like a table change stream.

    One row per changed key: INSERT when only in ``new``, DELETE when only in
    ``old``, UPDATE when a compared column differs (NULL equal to NULL).
    ``is_update`` is true only for UPDATE; values are the new row's, or the
    old row's for DELETE, and ``changed_at`` is that row's ``time_col``.
    Both sides must hold one row per key.
    """
    keys, compared = list(keys), list(compared)
    carried = compared + ([time_col] if time_col else [])
    o = old.select(*keys, F.struct(*carried).alias("_o"))
    n = new.select(*keys, F.struct(*carried).alias("_n"))
    j = o.join(n, keys, "full_outer")
    action = (F.when(F.col("_o").isNull(), F.lit("INSERT"))
               .when(F.col("_n").isNull(), F.lit("DELETE"))
               .when(any_differs((F.col(f"_o.{c}"), F.col(f"_n.{c}")) for c in compared),
                     F.lit("UPDATE")))
    side = F.when(F.col("_n").isNull(), F.col("_o")).otherwise(F.col("_n"))
    out = (j.withColumn("action", action).filter(F.col("action").isNotNull())
            .withColumn("_v", side))
    cols = [F.col("action"), (F.col("action") == "UPDATE").alias("is_update"), *keys,
            *[F.col(f"_v.{c}").alias(c) for c in compared]]
    if time_col:
        cols.append(F.col(f"_v.{time_col}").alias("changed_at"))
    return out.select(*cols)


def changes_to_bronze(changes: DataFrame, now: str | Column) -> DataFrame:
    """Inserts and updates of a diff, stamped with the load time."""
    t = lit_ts(now) if isinstance(now, str) else now
    return (changes.filter(F.col("action").isin("INSERT", "UPDATE"))
                   .withColumn("_loaded_at", t))


def audit_diff(past: DataFrame, current: DataFrame) -> DataFrame:
    """Multiset difference of two states, both ways.

    One row per distinct row (NULL equal to NULL) whose copies differ, with
    ``side`` added (more copies now) or removed (fewer) and ``copies`` the
    difference. One aggregation over both states tagged by side.
    """
    cols = past.columns
    tagged = (past.select(*cols, F.lit(1).alias("_p"), F.lit(0).alias("_c"))
              .unionByName(current.select(*cols, F.lit(0).alias("_p"), F.lit(1).alias("_c"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_p").alias("_p"), F.sum("_c").alias("_c"))
    d = F.col("_c") - F.col("_p")
    return (counts.filter(d != 0)
            .select(*cols, F.when(d > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
                    F.abs(d).alias("copies")))


def sync_hashes(known: DataFrame | None, extract: DataFrame, key: str, values: Sequence[str], day: Column) -> DataFrame:
    """The table of keys and row hashes after one more full extract, found without the extract before.

    ``extract`` has one row for each key. ``known`` has the key, row_hash, first_seen, last_changed,
    change_count and is_deleted; None stands for an empty table. A key changes when it appears,
    disappears or gets another hash. Hashes name the columns, so a value that moves to another one counts.
    """
    fresh = extract.select(key, F.sha2(F.to_json(F.struct(*values)), 256).alias("_hash"))
    if known is None:
        return fresh.select(key, F.col("_hash").alias("row_hash"), day.alias("first_seen"), day.alias("last_changed"),
                            F.lit(1).cast("long").alias("change_count"), F.lit(False).alias("is_deleted"))
    gone = F.col("_hash").isNull()
    changed = F.when(gone, ~F.col("is_deleted")).otherwise(
        F.col("row_hash").isNull() | F.col("is_deleted") | (F.col("row_hash") != F.col("_hash")))
    return known.join(fresh, key, "full_outer").select(
        key, F.coalesce("_hash", "row_hash").alias("row_hash"), F.coalesce(F.col("first_seen"), day).alias("first_seen"),
        F.when(changed, day).otherwise(F.col("last_changed")).alias("last_changed"),
        (F.coalesce("change_count", F.lit(0)) + changed.cast("long")).alias("change_count"), gone.alias("is_deleted"))
