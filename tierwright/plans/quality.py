"""Data-quality jobs over the order warehouse: schema, completeness, value
rules, keys, references, SCD2 integrity, freshness, volume, totals,
deadlines, latency, audit metrics, the layer gate and the test suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwright.functions.columns import ORDER_STATUSES, month_start
from tierwright.operators import cdc, gold
from tierwright.operators import quality as q
from tierwright.operators.scd import scd2_current
from tierwright.plans.customers import SILVER_CUSTOMERS_SQL
from tierwright.plans.orders import (CURRENT_ORDERS_SQL, SILVER_ORDERS_SQL, current_customers,
                                     silver_customers, silver_orders)
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import persisted, publish, read_published
from tierwright.sources.tables import read_table
from tierwright.operators.transform import lit_ts

RUN_DATE = "2025-06-30"
NOW = "2025-06-30 06:00:00"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, source_dir, name)


# Expected bronze order columns and their allowed Spark types.
EXPECTED_ORDER_TYPES = {
    "order_id": ("bigint",),
    "customer_id": ("bigint",),
    "order_date": ("date",),
    "order_amount": ("decimal(10,2)", "double"),
    "status": ("string",),
    "updated_at": ("timestamp",),
    "channel": ("string",),
}


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns of landed orders with allowed types, one row each;
    extra columns are allowed. Only the schema is read."""
    types = {f.name: f.dataType.simpleString() for f in _t(spark, source_dir, "order_feed").schema}
    rows = [(c, types.get(c), c in types, types.get(c) in allowed)
            for c, allowed in EXPECTED_ORDER_TYPES.items()]
    return spark.createDataFrame(rows, "column string, actual_type string, present boolean, "
                                       "passed boolean")


def completeness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL shares of key bronze columns against minimums, and population."""
    feed = _t(spark, source_dir, "order_feed")
    checks = [q.completeness("customer_id", 1.0), q.completeness("order_date", 1.0),
              q.completeness("order_amount", 0.99), q.completeness("status", 0.98),
              q.populated(feed.columns)]
    return q.results_frame(spark, q.run_checks(feed, checks))


def value_rules_check(spark: SparkSession, source_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Business rules on bronze order values and discount rates."""
    feed = _t(spark, source_dir, "order_feed")
    res = q.run_checks(feed, [
        q.positive("order_amount", "amount_positive"),
        q.not_future("order_date", run_date, "not_future"),
        q.accepted("status", ORDER_STATUSES, "status_accepted"),
        q.categories_present("status", ORDER_STATUSES, "statuses_present"),
    ])
    feed_rows = feed.count()
    rates = _t(spark, source_dir, "discount_rates")
    res += q.run_checks(rates, [q.in_range("discount_pct", 0, 1, "discount_range")])
    rate_rows = rates.count()
    rows = []
    for r in res:
        total = rate_rows if r.check == "discount_range" else feed_rows
        obs = float(r.failed_rows) if r.check == "statuses_present" else (
            r.failed_rows / total if total else None)
        rows.append((r.check, obs, 0.0, r.failed_rows, r.failed_rows == 0))
    return spark.createDataFrame(rows, "check string, observed double, threshold double, "
                                       "failed_rows bigint, passed boolean")


def uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared keys and grains are unique: rows minus distinct key values."""
    targets = [("order_lines", _t(spark, source_dir, "order_lines"), ["order_id", "line_no"]),
               ("silver.orders", silver_orders(spark, source_dir), ["order_id", "effective_date"]),
               ("customer_snapshots", _t(spark, source_dir, "customer_snapshots"),
                ["cust_id", "snapshot_date"])]
    parts = [q.duplicate_keys(df, keys).select(F.lit(name).alias("table_name"),
                                               F.lit(",".join(keys)).alias("key_columns"),
                                               "failed_rows")
             for name, df, keys in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failed_rows") == 0)


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's customer and every line's product exists."""
    feed = _t(spark, source_dir, "order_feed")
    snaps = _t(spark, source_dir, "customer_snapshots")
    lines = _t(spark, source_dir, "order_lines")
    prices = _t(spark, source_dir, "price_updates")
    rows = []
    for name, bad, key in [
        ("orders_customer", q.missing_parent(feed.select("customer_id"), snaps, "customer_id",
                                             "cust_id"), "customer_id"),
        ("lines_product", q.missing_parent(lines.select("product_id"), prices, "product_id"),
         "product_id"),
    ]:
        n, k, ex = q.foreign_key_summary(bad, key)
        rows.append((name, n, k, ex, n == 0))
    return spark.createDataFrame(rows, "check string, failed_rows bigint, bad_keys bigint, "
                                       "examples array<bigint>, passed boolean")


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines whose order has no current silver version."""
    lines = _t(spark, source_dir, "order_lines")
    cur = scd2_current(silver_orders(spark, source_dir)).select("order_id")
    return lines.join(cur, "order_id", "left_anti").distinct() \
        .select("order_id", "line_no", "product_id", "quantity", "unit_price")


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """At most one current row per key and consistent validity dates."""
    parts = []
    for name, df, key in [("silver.orders", silver_orders(spark, source_dir), "order_id"),
                          ("silver.customers", silver_customers(spark, source_dir),
                           "customer_id")]:
        single = q.check_single_current(df, [key]).select(
            F.lit(name).alias("table_name"), F.lit("single_current").alias("check"),
            "failed_rows")
        dates = df.agg(q.scd2_dates().failed.cast("bigint").alias("failed_rows")).select(
            F.lit(name).alias("table_name"), F.lit("scd2_dates").alias("check"), "failed_rows")
        parts += [single, dates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failed_rows") == 0)


def freshness_check(spark: SparkSession, source_dir: str, now: str = NOW,
                    run_date: str = RUN_DATE) -> DataFrame:
    """Bronze loaded within 60 minutes of now; silver's newest order date
    today or yesterday. An empty input fails with NULL observed."""
    from tierwright.operators.transform import lit_ts
    bronze = q.freshness_minutes(_t(spark, source_dir, "order_feed"), "_loaded_at", lit_ts(now))
    silver = q.recent_days(scd2_current(silver_orders(spark, source_dir)), "order_date", run_date)
    out = (bronze.select(F.lit("freshness").alias("check"), F.lit("bronze").alias("layer"),
                         "observed", F.lit(60.0).alias("threshold"))
           .unionByName(silver.select(F.lit("recent").alias("check"), F.lit("silver").alias("layer"),
                                      "observed", F.lit(1.0).alias("threshold"))))
    return out.withColumn("passed", F.coalesce(F.col("observed") <= F.col("threshold"),
                                               F.lit(False)))


def row_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each load's volume against the previous day's load, 80% minimum."""
    return q.row_count_by_day(_t(spark, source_dir, "order_feed").select("load_date"), "load_date")


def gold_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold monthly totals and fact totals equal silver's sums per month."""
    current = scd2_current(silver_orders(spark, source_dir))
    rates = gold.customer_rates(_t(spark, source_dir, "discount_rates"))
    src = current.groupBy(month_start("order_date").alias("month_year")) \
        .agg(F.sum("order_amount").cast("decimal(25,2)").alias("source_total"))
    mon = gold.monthly_sales(current).groupBy("month_year") \
        .agg(F.sum("total_amount").cast("decimal(25,2)").alias("monthly_total"))
    fact = gold.fact_orders(current, rates).groupBy("month_year") \
        .agg(F.sum("order_amount").cast("decimal(25,2)").alias("fact_total"))
    j = src.join(mon, "month_year", "full_outer").join(fact, "month_year", "full_outer")
    ok = (F.col("source_total").eqNullSafe(F.col("monthly_total"))
          & F.col("source_total").eqNullSafe(F.col("fact_total")))
    return j.select("month_year", "source_total", "monthly_total", "fact_total", ok.alias("passed"))


def load_deadline_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each logged load finished by its schedule's deadline."""
    runs = q.dedup_runs(_t(spark, source_dir, "quality_log"))
    return q.load_deadlines(runs).select("run_id", "table_name", "schedule", "deadline",
                                         "minutes_late", "on_time")


def timed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable change events with a change time, each delivered record once."""
    recs = _t(spark, source_dir, "order_changes").dropDuplicates(list(cdc.RECORD_ID))
    parsed = cdc.parse_changes(recs)
    return parsed.filter(F.col("kind").isin("valid", "reject")
                         & (F.col("reason").isNull() | (F.col("reason") != "bad_json"))
                         & F.col("ts_ms").isNotNull())


def change_latency_p99(spark: SparkSession, source_dir: str) -> DataFrame:
    """99th-percentile delivery latency of change events per day, under 60 s."""
    return q.latency_p99(timed_changes(spark, source_dir), "ts_ms", "broker_time")


LOAD_CHECK_COLUMNS = ("customer_id", "order_date", "order_amount", "status")
NULL_LIMITS = {"customer_id": 0.0, "order_date": 0.0, "order_amount": 0.01, "status": 0.02}


def _accurate():
    return ((F.col("order_amount").isNull() | (F.col("order_amount") > 0))
            & F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)))


def load_quality_metrics(spark: SparkSession, source_dir: str, now: str = NOW,
                         duration: float = 1.5, run_date: str = RUN_DATE,
                         audit_path: str | None = None) -> DataFrame:
    """Audit metrics rows of the day's bronze load and of silver orders,
    appended to the audit metrics table."""
    feed = _t(spark, source_dir, "order_feed")
    bronze = feed.filter(F.col("load_date") == F.lit(run_date).cast("date"))
    silver = scd2_current(silver_orders(spark, source_dir))
    rows = (q.quality_metrics(bronze, "bronze.orders_raw", LOAD_CHECK_COLUMNS, NULL_LIMITS,
                              _accurate(), now, duration)
            .unionByName(q.quality_metrics(silver, "silver.orders", LOAD_CHECK_COLUMNS,
                                           NULL_LIMITS, _accurate(), now, duration)))
    path = audit_path or f"{new_run_dir(spark, 'audit')}/data_quality_metrics"
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("metric_date") == lit_ts(now))


def silver_gate_checks() -> list[q.Check]:
    cur = F.col("is_current")
    return [q.not_null(["order_id", "customer_id", "order_date"], "key_not_null"),
            q.scd2_dates(),
            q.positive("order_amount", "amount_positive", where=cur)]


def gate_results(candidate: DataFrame) -> list[q.CheckResult]:
    """Every silver gate check on the candidate, run before any write."""
    single = q.check_single_current(candidate, ["order_id"]).first()
    res = [q.CheckResult("single_current", None, None, None, int(single["failed_rows"]),
                         bool(single["passed"]))]
    res += q.run_checks(candidate, silver_gate_checks())
    failed = sum(1 for r in res if not r.passed)
    res.append(q.CheckResult("gate", None, None, None, failed, failed == 0))
    return res


def gate(candidate: DataFrame, target_root: str) -> list[q.CheckResult]:
    """Publish ``candidate`` at ``target_root`` only when every check passes;
    on a failure the previously published table stays as it is."""
    res = gate_results(candidate)
    if res[-1].passed:
        publish(candidate, target_root)
    return res


def layer_gate(spark: SparkSession, source_dir: str, target_root: str | None = None,
               previous_through: str = "2025-06-29") -> DataFrame:
    """Gate the new silver orders table on its checks.

    The table as of the previous load is published first as the current
    target; the candidate after all loads replaces it only if it passes.
    """
    root = target_root or f"{new_run_dir(spark, 'silver-gate')}/silver_orders"
    publish(silver_orders(spark, source_dir, through=previous_through), root)
    # built once, so the rows that are published are the rows that were checked
    res = gate(persisted(silver_orders(spark, source_dir), "silver-candidate"), root)
    read_published(spark, root)
    return spark.createDataFrame([(r.check, r.failed_rows, r.passed) for r in res],
                                 "check string, failed_rows bigint, passed boolean")


REQUIRED_SILVER_COLUMNS = ("order_id", "customer_id", "order_date", "order_amount", "status")


def quality_test_suite(spark: SparkSession, source_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The warehouse test suite over silver orders, customers and order lines.

    All checks run first; then every result is reported together.
    """
    silver = persisted(silver_orders(spark, source_dir), "tested-orders")
    current = scd2_current(silver)
    customers = persisted(current_customers(spark, source_dir), "tested-customers")
    lines = _t(spark, source_dir, "order_lines")
    missing_cols = sum(1 for c in REQUIRED_SILVER_COLUMNS if c not in silver.columns)
    cur = F.col("is_current")
    dates_bad = ((cur & F.col("end_date").isNotNull())
                 | (~cur & (F.col("end_date") < F.col("effective_date"))))
    on_silver = q.run_checks(silver, [
        q.not_null(["order_id", "customer_id", "order_date", "is_current"], "not_null"),
        q.Check("scd2_dates", F.count_if(dates_bad)),
        q.positive("order_amount", "amount_positive", where=cur),
        q.accepted("status", ORDER_STATUSES, "status_accepted", where=cur),
        q.categories_present("status", ORDER_STATUSES, "statuses_present", where=cur),
        q.Check("recent", F.when(F.datediff(F.lit(run_date).cast("date"),
                                            F.max(F.when(cur, F.col("order_date")))) > 1, 1)
                .otherwise(0)),
    ])
    single = q.check_single_current(silver, ["order_id"]).first()["failed_rows"]
    no_customer, _, _ = q.foreign_key_summary(
        q.missing_parent(current.select("customer_id"), customers, "customer_id"), "customer_id", 0)
    no_order, _, _ = q.foreign_key_summary(
        q.missing_parent(lines.select("order_id"), current, "order_id"), "order_id", 0)
    rows = [("columns_present", missing_cols), ("single_current", int(single)),
            ("customer_exists", no_customer), ("lines_have_order", no_order)]
    rows += [(r.check, r.failed_rows) for r in on_silver]
    return spark.createDataFrame([(c, n, n == 0) for c, n in rows],
                                 "check string, failed_rows bigint, passed boolean")


def quality_dashboard(spark: SparkSession, source_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Daily quality dashboard over the last 30 days of audit records."""
    return q.quality_dashboard(_t(spark, source_dir, "quality_log"), run_date)


def quality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical and warning alerts from the load audit records."""
    return q.quality_alerts(_t(spark, source_dir, "quality_log"))


def latest_audit_runs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent load runs, numbered from the most recent."""
    runs = q.dedup_runs(_t(spark, source_dir, "quality_log"))
    top = runs.orderBy(F.col("metric_date").desc(), F.col("run_id").desc()).limit(n)
    w = Window.orderBy(F.col("metric_date").desc(), F.col("run_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "run_id",
                      "table_name", "metric_date", "validation_passed")


# DuckDB statements of the same results, used as independent checks.
_RUNS = "(SELECT DISTINCT ON (run_id) * FROM quality_log)"

QUALITY_DASHBOARD_SQL = f"""
SELECT table_name, CAST(timezone('UTC', metric_date) AS DATE) AS day, count(*) AS runs,
       avg(CAST(total_rows AS DOUBLE)) AS avg_rows, avg(null_pct) AS avg_null_pct,
       100.0 * count(*) FILTER (WHERE validation_passed) / count(*) AS pass_rate,
       avg(load_duration_minutes) AS avg_load_minutes
FROM {_RUNS} WHERE metric_date >= TIMESTAMPTZ '2025-05-31 00:00:00+00' GROUP BY ALL
"""

LATEST_AUDIT_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY metric_date DESC, run_id DESC) AS INT) AS position,
       run_id, table_name, metric_date, validation_passed
FROM {_RUNS} ORDER BY position LIMIT 10
"""

LOAD_DEADLINE_CHECK_SQL = f"""
WITH r AS (SELECT *, timezone('UTC', scheduled_for) AS s, timezone('UTC', metric_date) AS m
           FROM {_RUNS}),
d AS (SELECT *, CASE schedule WHEN 'daily' THEN date_trunc('day', s) + INTERVAL 4 HOUR
                              WHEN 'hourly' THEN date_trunc('hour', s) + INTERVAL 30 MINUTE
                              WHEN 'monthly' THEN s + INTERVAL 3 DAY END AS dl FROM r)
SELECT run_id, table_name, schedule, timezone('UTC', dl) AS deadline,
       (epoch_us(m) - epoch_us(dl)) / 60000000.0 AS minutes_late, m <= dl AS on_time
FROM d
"""

ROW_COUNT_CHECK_SQL = """
WITH c AS (SELECT load_date, count(*) AS n FROM order_feed GROUP BY load_date)
SELECT c.load_date, c.n AS row_count, p.n AS baseline,
       CASE WHEN p.n > 0 THEN c.n / p.n END AS observed, 0.8 AS threshold,
       (p.n IS NULL OR p.n = 0 OR c.n / p.n >= 0.8) AS passed
FROM c LEFT JOIN c p ON p.load_date = c.load_date - 1
"""

ORPHAN_LINES_SQL = f"""
SELECT DISTINCT * FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_ORDERS_SQL}) o WHERE o.order_id = l.order_id)
"""

_STATUSES = ", ".join(f"('{status}')" for status in ORDER_STATUSES)

VALUE_RULES_CHECK_SQL = f"""
WITH s(v) AS (VALUES {_STATUSES}), r(c, n, total) AS (
  SELECT 'amount_positive', count(*) FILTER (order_amount <= 0), count(*) FROM order_feed
  UNION ALL SELECT 'not_future', count(*) FILTER (order_date > DATE '{RUN_DATE}'), count(*) FROM order_feed
  UNION ALL SELECT 'status_accepted', count(*) FILTER (status IS NULL OR status NOT IN (SELECT v FROM s)), count(*) FROM order_feed
  UNION ALL SELECT 'statuses_present', (SELECT count(*) FROM s WHERE v NOT IN (SELECT status FROM order_feed WHERE status IS NOT NULL)), 1
  UNION ALL SELECT 'discount_range', count(*) FILTER (discount_pct NOT BETWEEN 0 AND 1), count(*) FROM discount_rates)
SELECT c, n / total, 0.0, n, n = 0 FROM r
"""

UNIQUENESS_CHECK_SQL = f"""
WITH r(t, k, n) AS (
  SELECT 'order_lines', 'order_id,line_no', (SELECT count(*) FROM order_lines) - count(*)
  FROM (SELECT DISTINCT order_id, line_no FROM order_lines)
  UNION ALL SELECT 'customer_snapshots', 'cust_id,snapshot_date', (SELECT count(*) FROM customer_snapshots) - count(*)
  FROM (SELECT DISTINCT cust_id, snapshot_date FROM customer_snapshots)
  UNION ALL SELECT 'silver.orders', 'order_id,effective_date', count(*) - count(DISTINCT (order_id, effective_date))
  FROM ({SILVER_ORDERS_SQL}))
SELECT t, k, n, n = 0 FROM r
"""

SCD2_INTEGRITY_CHECK_SQL = f"""
WITH h AS (SELECT 'silver.orders' AS t, order_id AS id, effective_date AS a, end_date AS b, is_current FROM ({SILVER_ORDERS_SQL})
  UNION ALL SELECT 'silver.customers', customer_id, effective_date, end_date, is_current FROM ({SILVER_CUSTOMERS_SQL})),
r(t, c, n) AS (
  SELECT t, 'single_current', count(*) FILTER (k > 1) FROM (SELECT t, count(*) FILTER (is_current) AS k FROM h GROUP BY t, id) GROUP BY t
  UNION ALL SELECT t, 'scd2_dates', count(*) FILTER (CASE WHEN is_current THEN b IS NOT NULL ELSE b IS NULL OR b < a END) FROM h GROUP BY t)
SELECT t, c, n, n = 0 FROM r
"""

FRESHNESS_CHECK_SQL = f"""
WITH r(c, layer, seen, most) AS (
  SELECT 'freshness', 'bronze', (epoch_us(TIMESTAMPTZ '{NOW}+00') - epoch_us(max(_loaded_at))) / 60000000.0, 60.0 FROM order_feed
  UNION ALL SELECT 'recent', 'silver', DATE '{RUN_DATE}' - max(order_date), 1.0 FROM ({CURRENT_ORDERS_SQL}))
SELECT c, layer, seen, most, coalesce(seen <= most, FALSE) FROM r
"""

QUALITY_ALERTS_SQL = f"""
WITH late AS (SELECT run_id, minutes_late FROM ({LOAD_DEADLINE_CHECK_SQL})),
r AS (SELECT *, lag(total_rows) OVER w AS before,
             avg(load_duration_minutes) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual
      FROM {_RUNS} JOIN late USING (run_id) WINDOW w AS (PARTITION BY table_name ORDER BY metric_date, run_id))
SELECT run_id, 'row_drop', 'critical', table_name, metric_date, total_rows / before, 0.8 FROM r WHERE before > 0 AND total_rows / before < 0.8
UNION ALL SELECT run_id, 'late', 'critical', table_name, metric_date, minutes_late, 0.0 FROM r WHERE minutes_late > 0
UNION ALL SELECT run_id, 'null_rate', 'warning', table_name, metric_date, null_pct, 0.02 FROM r WHERE null_pct > 0.02
UNION ALL SELECT run_id, 'slow', 'warning', table_name, metric_date, load_duration_minutes / usual, 2.0 FROM r
          WHERE usual > 0 AND load_duration_minutes / usual > 2
"""

FOREIGN_KEY_CHECK_SQL = """
WITH bad(c, id) AS (
  SELECT 'orders_customer', customer_id FROM order_feed o
  WHERE NOT EXISTS (SELECT 1 FROM customer_snapshots s WHERE s.cust_id = o.customer_id)
  UNION ALL SELECT 'lines_product', product_id FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM price_updates p WHERE p.product_id = l.product_id))
SELECT c, count(bad.c), count(DISTINCT id),
       coalesce(list_sort(list(DISTINCT id) FILTER (id IS NOT NULL))[1:10], []), count(bad.c) = 0
FROM (VALUES ('orders_customer'), ('lines_product')) checks(c) LEFT JOIN bad USING (c) GROUP BY c
"""
