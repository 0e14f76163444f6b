"""Jobs on the landed (bronze) order rows: dedup, casting, validation,
windows, watermarks, incremental extracts and point-in-time reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwright.functions.columns import DEFAULT_WATERMARK, in_key_sample, local_to_utc
from tierwright.operators import cdc
from tierwright.operators.dedup import dedup_exact, latest_per_key
from tierwright.operators.silver_orders import merge_loads
from tierwright.operators.transform import (conform_json, extract_window, lit_ts, order_rules,
                                            recent_if_newer, scan_since, split_valid)
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import write_clustered
from tierwright.sources.tables import read_table

# The silver order schema that raw source records are cast to.
ORDER_RECORD_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_amount", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
LINE_ID = ("_source_file", "_row_number")


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, source_dir, "order_feed")


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order rows with exact duplicates (a batch appended twice) removed."""
    return dedup_exact(_feed(spark, source_dir))


def latest_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's most recently loaded landed row, without validation."""
    cols = ["order_id", "customer_id", "order_date", "order_amount", "status", "updated_at",
            "_loaded_at", "_source_file", "_row_number", "load_date"]
    return latest_per_key(_feed(spark, source_dir).select(*cols), ["order_id"],
                          ["_loaded_at", "updated_at", "_source_file", "_row_number"])


def conform_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each landed line's raw source record to the silver schema and list
    the fields whose present values fail to convert."""
    lines = dedup_exact(_feed(spark, source_dir).select(*LINE_ID, "raw_json"))
    out = conform_json(lines, "raw_json", ORDER_RECORD_SCHEMA)
    return out.select(*LINE_ID, *ORDER_RECORD_SCHEMA.fieldNames(), "failed_fields")


def split_valid_orders(spark: SparkSession, source_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Tag landed rows valid or rejected, with every failing rule's name.

    Rejects are written with their reasons to a quarantine table,
    partitioned by load date.
    """
    rows = dedup_exact(_feed(spark, source_dir))
    tagged = split_valid(rows, order_rules())
    path = quarantine_dir or f"{new_run_dir(spark, 'quarantine')}/orders"
    (tagged.filter(~F.col("valid")).write.mode("append")
           .partitionBy("load_date").parquet(path))
    return tagged.select(*LINE_ID, "order_id", "valid", "reasons")


def extract_load_window(spark: SparkSession, source_dir: str,
                        start: str = "2025-03-01", end: str = "2025-03-02") -> DataFrame:
    """One business day's source orders as a half-open window on order_date."""
    rows = dedup_exact(_feed(spark, source_dir).select(
        *LINE_ID, "order_id", "customer_id", "order_date", "order_amount", "status", "_loaded_at"))
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return extract_window(rows, "order_date", s, e)


def recent_partitions_scan(spark: SparkSession, source_dir: str,
                           since: str = "2025-06-24") -> DataFrame:
    """Cancelled orders of the loads on or after ``since``; the load-date
    filter reaches the scan so older data is skipped."""
    rows = scan_since(_feed(spark, source_dir), "load_date", F.lit(since).cast("date"),
                      F.col("status") == "cancelled")
    return dedup_exact(rows.select(*LINE_ID, "order_id", "status", "order_amount", "load_date"))


def local_time_to_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local order wall-clock times normalised to UTC by each row's zone."""
    rows = dedup_exact(_feed(spark, source_dir).select(
        *LINE_ID, "order_id", "source_tz", "order_time_local"))
    return rows.withColumn("order_time_utc", local_to_utc("order_time_local", "source_tz"))


def sample_orders_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 10% sample of order ids by a hash of the id."""
    ids = _feed(spark, source_dir).select("order_id").filter(in_key_sample("order_id"))
    return ids.distinct()


def high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last loaded source change time of bronze, and of an empty target."""
    feed = _feed(spark, source_dir)
    full = cdc.high_watermark(feed, "updated_at").select(F.lit("bronze").alias("target"), "watermark")
    empty = cdc.high_watermark(feed.filter(F.col("load_date") < F.lit("2025-01-01").cast("date")),
                               "updated_at").select(F.lit("bronze_empty").alias("target"), "watermark")
    return full.unionByName(empty)


EXTRACT_COLUMNS = (*LINE_ID, "order_id", "customer_id", "order_amount", "status", "updated_at")


def _source_and_target(spark: SparkSession, source_dir: str, run_date: str):
    feed = _feed(spark, source_dir)
    day = F.lit(run_date).cast("date")
    return feed.filter(F.col("load_date") == day), feed.filter(F.col("load_date") < day)


def incremental_extract(spark: SparkSession, source_dir: str,
                        run_date: str = "2025-06-30") -> DataFrame:
    """Source rows changed strictly after the target's watermark.

    The watermark is one aggregate value fetched first, so the filter reaches
    the source scan as a literal predicate.
    """
    source, target = _source_and_target(spark, source_dir, run_date)
    wm = cdc.watermark_value(target, "updated_at")
    return dedup_exact(cdc.incremental_extract(source, "updated_at", wm).select(*EXTRACT_COLUMNS))


def incremental_with_grace(spark: SparkSession, source_dir: str, run_date: str = "2025-06-30",
                           grace: str = "48 hours") -> DataFrame:
    """Incremental extract that re-reads a grace period behind the watermark,
    dropping rows whose (order_id, updated_at) the target already holds."""
    source, target = _source_and_target(spark, source_dir, run_date)
    wm = cdc.watermark_value(target, "updated_at")
    rows = cdc.incremental_with_grace(source, target, ["order_id"], "updated_at", wm, grace)
    return dedup_exact(rows.select(*EXTRACT_COLUMNS))


def recent_bronze_if_newer(spark: SparkSession, source_dir: str, now: str = "2025-06-30 03:12:11",
                           silver_through: tuple[str, ...] = ("2025-06-29", "2025-06-30")) -> DataFrame:
    """Bronze rows of the last hour for the silver merge, if bronze is newer than silver.

    One run for each state of silver: after the loads up to each given date.
    """
    feed = _feed(spark, source_dir)
    bronze = dedup_exact(feed.filter(F.col("_loaded_at") <= lit_ts(now)))
    out = None
    for day in silver_through:
        silver = merge_loads(feed.filter(F.col("load_date") <= F.lit(day).cast("date")))
        mark = silver.agg(F.max("updated_at")).first()[0]
        rows = recent_if_newer(bronze, "_loaded_at", lit_ts(DEFAULT_WATERMARK) if mark is None else F.lit(mark), now)
        rows = rows.select(F.lit(day).cast("date").alias("silver_through"), "_source_file", "_row_number",
                           "order_id", "customer_id", "order_date", "order_amount", "status", "_loaded_at")
        out = rows if out is None else out.unionByName(rows)
    return out


def orders_incremental_scd1(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Watermark-driven incremental SCD1 load, one run per load date, ascending.

    A run takes its load's rows changed strictly after the target's
    watermark, keeps each order's newest and upserts it. The watermark of a
    run is the greatest change time among all earlier loads (or the default),
    since every run's newest row is above the previous watermark or leaves it
    unchanged; so every run is evaluated at once from one row per load date
    instead of a loop of jobs. The current orders table is written to ``target``.
    """
    # no watermark is ever below the default, so older rows are not read at all
    feed = _feed(spark, source_dir).filter(F.col("updated_at") > lit_ts(DEFAULT_WATERMARK))
    per_load = feed.groupBy("load_date").agg(F.max("updated_at").alias("_max"))
    # one row per load date: a single-partition window over days is small
    earlier = F.max("_max").over(
        Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1))
    marks = F.broadcast(per_load.select(
        "load_date", F.coalesce(earlier, lit_ts(DEFAULT_WATERMARK)).alias("_wm")))
    accepted = feed.join(marks, "load_date").filter(F.col("updated_at") > F.col("_wm"))
    cols = ["order_id", "customer_id", "order_date", "order_amount", "status", "updated_at"]
    latest = latest_per_key(accepted, ["order_id"],
                            ["updated_at", "_loaded_at", "_source_file", "_row_number"])
    path = target or f"{new_run_dir(spark, 'orders-current')}/orders"
    latest.select(*cols).write.parquet(path)
    return spark.read.parquet(path)


def bronze_as_of(spark: SparkSession, source_dir: str, ts: str = "2025-04-01 00:00:00",
                 copy_to: str | None = None) -> DataFrame:
    """Bronze as it stood at ``ts``; with ``copy_to`` also written as a copy."""
    past = cdc.as_of_load(_feed(spark, source_dir), ts)
    if copy_to:
        past.write.mode("errorifexists").parquet(copy_to)
        return spark.read.parquet(copy_to)
    return past


def bronze_audit_diff(spark: SparkSession, source_dir: str,
                      ts: str = "2025-03-01 00:00:00") -> DataFrame:
    """Rows added to and removed from bronze since ``ts``, with copy counts."""
    feed = _feed(spark, source_dir)
    d = cdc.audit_diff(cdc.as_of_load(feed, ts), feed)
    return d.select("side", *LINE_ID, "order_id", "copies")


def clustered_bronze_write(spark: SparkSession, source_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Write bronze partitioned by load date with rows sorted by order key in
    each file, to a new location, and read it back."""
    feed = _feed(spark, source_dir)
    path = out_path or f"{new_run_dir(spark, 'bronze-clustered')}/orders_raw"
    write_clustered(feed, path, "load_date", ["order_id"])
    return spark.read.parquet(path).select(*feed.columns)


# DuckDB statements of the same results, used as independent checks.
EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM order_feed"

LATEST_PER_ORDER_SQL = """
SELECT order_id, customer_id, order_date, order_amount, status, updated_at, _loaded_at,
       _source_file, _row_number, load_date
FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC,
        updated_at DESC NULLS LAST, _source_file DESC, _row_number DESC) = 1
"""

SPLIT_VALID_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_feed),
r AS (
  SELECT _source_file, _row_number, order_id,
         concat_ws(',',
           CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
           CASE WHEN order_date IS NULL THEN 'order_date_null' END,
           CASE WHEN order_amount <= 0 THEN 'amount_not_positive' END,
           CASE WHEN order_date > load_date THEN 'order_date_future' END) AS reasons
  FROM d)
SELECT _source_file, _row_number, order_id, reasons = '' AS valid, reasons FROM r
"""

EXTRACT_LOAD_WINDOW_SQL = """
SELECT DISTINCT _source_file, _row_number, order_id, customer_id, order_date, order_amount,
       status, _loaded_at
FROM order_feed WHERE order_date >= DATE '2025-03-01' AND order_date < DATE '2025-03-02'
"""

RECENT_PARTITIONS_SCAN_SQL = """
SELECT DISTINCT _source_file, _row_number, order_id, status, order_amount, load_date
FROM order_feed WHERE load_date >= DATE '2025-06-24' AND status = 'cancelled'
"""

SAMPLE_ORDERS_BY_KEY_SQL = """
SELECT DISTINCT order_id FROM order_feed
WHERE CAST(('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 = 0
"""

HIGH_WATERMARK_SQL = """
SELECT 'bronze' AS target,
       coalesce(max(updated_at), TIMESTAMPTZ '2020-01-01 00:00:00+00') AS watermark FROM order_feed
UNION ALL
SELECT 'bronze_empty', coalesce(max(updated_at), TIMESTAMPTZ '2020-01-01 00:00:00+00')
FROM order_feed WHERE load_date < DATE '2025-01-01'
"""

_WM = """(SELECT coalesce(max(updated_at), TIMESTAMPTZ '2020-01-01 00:00:00+00')
          FROM order_feed WHERE load_date < DATE '2025-06-30')"""

INCREMENTAL_EXTRACT_SQL = f"""
SELECT DISTINCT _source_file, _row_number, order_id, customer_id, order_amount, status, updated_at
FROM order_feed WHERE load_date = DATE '2025-06-30' AND updated_at > {_WM}
"""

INCREMENTAL_WITH_GRACE_SQL = f"""
SELECT DISTINCT _source_file, _row_number, order_id, customer_id, order_amount, status, updated_at
FROM order_feed s
WHERE load_date = DATE '2025-06-30' AND updated_at > {_WM} - INTERVAL 48 HOURS
  AND NOT EXISTS (SELECT 1 FROM order_feed t WHERE t.load_date < DATE '2025-06-30'
                  AND t.order_id = s.order_id AND t.updated_at = s.updated_at)
"""

BRONZE_AS_OF_SQL = "SELECT * FROM order_feed WHERE _loaded_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'"

BRONZE_AUDIT_DIFF_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM order_feed GROUP BY ALL),
p AS (SELECT *, count(*) AS n FROM order_feed
      WHERE _loaded_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00' GROUP BY ALL)
SELECT 'added' AS side, c._source_file, c._row_number, c.order_id, c.n - coalesce(p.n, 0) AS copies
FROM c LEFT JOIN p ON c._source_file = p._source_file AND c._row_number = p._row_number
  AND c.raw_json = p.raw_json AND c._loaded_at = p._loaded_at
WHERE c.n > coalesce(p.n, 0)
"""

ORDERS_INCREMENTAL_SCD1_SQL = """
WITH per_load AS (SELECT load_date, max(updated_at) AS mx FROM order_feed GROUP BY load_date),
marks AS (
  SELECT load_date, coalesce(max(mx) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING
         AND 1 PRECEDING), TIMESTAMPTZ '2020-01-01 00:00:00+00') AS wm FROM per_load)
SELECT order_id, customer_id, order_date, order_amount, status, updated_at
FROM order_feed f JOIN marks m USING (load_date)
WHERE f.updated_at > m.wm
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, _loaded_at DESC,
        _source_file DESC, _row_number DESC) = 1
"""
