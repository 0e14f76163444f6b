"""Data-quality checks that gate each layer.

A check is an aggregate over a table. :func:`run_checks` fuses all checks on
one table into a single aggregation, so the table is scanned once however many
checks run, and only one small row per check reaches the driver. Every check
reports ``failed_rows`` (the count of failing rows or keys), an optional
``observed`` value and ``threshold``, and ``passed``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwright.functions.columns import (ORDER_STATUSES, load_deadline, minutes_between,
                                          ratio)


@dataclass
class Check:
    """One check: aggregate expressions for failing rows and the observed value.

    ``passes`` maps (observed, failed_rows, row_count) Python values to a
    verdict; by default a check passes when nothing failed.
    """
    name: str
    failed: Column
    observed: Column | None = None
    threshold: float | None = None
    column: str | None = None
    passes: Callable[[object, int, int], bool] | None = None


@dataclass
class CheckResult:
    check: str
    column: str | None
    observed: float | None
    threshold: float | None
    failed_rows: int
    passed: bool


def run_checks(df: DataFrame, checks: Sequence[Check]) -> list[CheckResult]:
    """Evaluate every check in one aggregation over ``df``, then report all."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(checks):
        aggs.append(c.failed.cast("bigint").alias(f"_f{i}"))
        aggs.append((c.observed if c.observed is not None else F.lit(None)).cast("double")
                    .alias(f"_o{i}"))
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(checks):
        failed = int(row[f"_f{i}"] or 0)
        observed = row[f"_o{i}"]
        passed = c.passes(observed, failed, row["_rows"]) if c.passes else failed == 0
        out.append(CheckResult(c.name, c.column, observed, c.threshold, failed, bool(passed)))
    return out


RESULT_SCHEMA = ("check string, column string, observed double, threshold double, "
                 "failed_rows bigint, passed boolean")


def results_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    rows = [(r.check, r.column, None if r.observed is None else float(r.observed),
             r.threshold, r.failed_rows, r.passed) for r in results]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


# ------------------------------------------------------------ check builders

def not_null(cols: Sequence[str], name: str = "not_null") -> Check:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return Check(name, F.count_if(cond))


def completeness(col: str, minimum: float, name: str = "completeness") -> Check:
    """Non-NULL share of ``col`` at least ``minimum``; an empty table fails."""
    return Check(name, F.count(F.lit(1)) - F.count(col),
                 observed=ratio(F.count(col), F.count(F.lit(1))), threshold=minimum, column=col,
                 passes=lambda obs, failed, rows: obs is not None and obs >= minimum)


def populated(cols: Sequence[str], name: str = "populated") -> Check:
    """The table has rows and no column is entirely NULL."""
    all_null = sum((F.when(F.count(c) == 0, 1).otherwise(0) for c in cols), F.lit(0))
    return Check(name, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0), observed=all_null,
                 threshold=0.0, column="*",
                 passes=lambda obs, failed, rows: rows > 0 and obs == 0)


def positive(col: str, name: str = "amount_positive", where: Column | None = None) -> Check:
    """Values must be above 0; NULL passes."""
    cond = F.col(col) <= 0
    if where is not None:
        cond = cond & where
    return Check(name, F.count_if(cond), column=col)


def in_range(col: str, lo, hi, name: str = "range") -> Check:
    """Values within [lo, hi]; NULL passes."""
    return Check(name, F.count_if((F.col(col) < lo) | (F.col(col) > hi)), column=col)


def not_future(col: str, run_date, name: str = "not_future") -> Check:
    """No date after the run date; NULL passes."""
    return Check(name, F.count_if(F.col(col) > F.lit(run_date).cast("date")), column=col)


def accepted(col: str, values: Sequence[str] = ORDER_STATUSES, name: str = "accepted",
             allow_null: bool = False, where: Column | None = None) -> Check:
    """Every value exactly one of ``values``; NULL fails unless allowed."""
    bad = ~F.col(col).isin(*values)
    if not allow_null:
        bad = F.col(col).isNull() | bad
    if where is not None:
        bad = bad & where
    return Check(name, F.count_if(bad), column=col)


def categories_present(col: str, values: Sequence[str] = ORDER_STATUSES,
                       name: str = "categories_present", where: Column | None = None) -> Check:
    """Every expected value occurs at least once; failed counts the absent ones."""
    def hits(v):
        cond = F.col(col) == v
        return F.count_if(cond & where if where is not None else cond)
    missing = sum((F.when(hits(v) == 0, 1).otherwise(0) for v in values), F.lit(0))
    return Check(name, missing, column=col)


def scd2_dates(name: str = "scd2_dates") -> Check:
    """Current rows without an end date; closed rows ending on or after their start."""
    bad = ((F.col("is_current") & F.col("end_date").isNotNull())
           | (~F.col("is_current") & (F.col("end_date").isNull()
                                      | (F.col("end_date") < F.col("effective_date")))))
    return Check(name, F.count_if(bad))


# ------------------------------------------------------ checks needing a shuffle

def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows minus distinct key values (NULL equal to NULL)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                       .alias("failed_rows"))


def check_single_current(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys with more than one current row, and the verdict."""
    per_key = (df.filter(F.col("is_current")).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_key.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("failed_rows"))
            .withColumn("passed", F.col("failed_rows") == 0))


def missing_parent(child: DataFrame, parent: DataFrame, child_key: str,
                   parent_key: str | None = None) -> DataFrame:
    """(key, rows) of every child key that is NULL or absent from the parent's keys.

    Child rows are counted per key before the join, so a key with very many
    rows is one row in it.
    """
    pk = parent.select(F.col(parent_key or child_key).alias(child_key)).distinct()
    counts = child.groupBy(child_key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(pk, child_key, "left_anti")


def foreign_key_summary(bad: DataFrame, key: str, examples: int = 10) -> tuple[int, int, list]:
    """Failing rows, distinct non-NULL failing keys and the smallest few keys of
    :func:`missing_parent`, in one pass. Only ``examples`` keys reach the driver."""
    row = bad.agg(F.sum("rows").alias("n"), F.count(key).alias("k")).first()
    ex = [r[0] for r in bad.select(key).filter(F.col(key).isNotNull()).orderBy(key)
          .limit(examples).collect()]
    return int(row["n"] or 0), int(row["k"]), ex


# ------------------------------------------------------- time-based checks

def freshness_minutes(df: DataFrame, col: str, now) -> DataFrame:
    """One row: minutes from the newest ``col`` to ``now`` (NULL when empty)."""
    return df.agg(minutes_between(F.max(col), F.lit(now)).alias("observed"))


def recent_days(df: DataFrame, col: str, run_date) -> DataFrame:
    """One row: days from the newest business date to the run date."""
    return df.agg(F.datediff(F.lit(run_date).cast("date"), F.max(col)).cast("double")
                  .alias("observed"))


def row_count_by_day(df: DataFrame, day_col: str, min_ratio: float = 0.8) -> DataFrame:
    """Each day's row count against the previous calendar day's.

    Counts are aggregated first (one row per day), then joined to the
    previous day. A missing or zero baseline passes with NULL observed.
    """
    counts = df.groupBy(day_col).agg(F.count(F.lit(1)).alias("row_count"))
    prev = counts.select(F.date_add(F.col(day_col), 1).alias(day_col),
                         F.col("row_count").alias("baseline"))
    j = counts.join(prev, day_col, "left")
    obs = ratio(F.col("row_count"), F.col("baseline"))
    return j.select(day_col, "row_count", "baseline", obs.alias("observed"),
                    F.lit(min_ratio).alias("threshold"),
                    (obs.isNull() | (obs >= min_ratio)).alias("passed"))


def load_deadlines(runs: DataFrame) -> DataFrame:
    """Deadline, minutes late and on-time flag of each logged load."""
    deadline = load_deadline("schedule", "scheduled_for")
    return (runs.withColumn("deadline", deadline)
                .withColumn("minutes_late", minutes_between("deadline", "metric_date"))
                .withColumn("on_time", F.col("metric_date") <= F.col("deadline")))


def latency_p99(events: DataFrame, event_ms: str, arrived: str, max_seconds: float = 60.0,
                accuracy: int = 100000) -> DataFrame:
    """99th-percentile delivery latency per UTC day of arrival.

    ``percentile_approx`` keeps a bounded sketch per day and merges partial
    sketches across tasks, so a busy day never lands in one task; its rank
    error is at most 1/``accuracy`` of the day's events.
    """
    lat = (F.unix_micros(F.col(arrived)) - F.col(event_ms) * 1000).cast("double") / 1e6
    return (events.withColumn("_lat", lat)
                  .groupBy(F.to_date(F.col(arrived)).alias("day"))
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.percentile_approx("_lat", 0.99, accuracy).alias("p99_seconds"))
                  .withColumn("passed", F.col("p99_seconds") < max_seconds))


# ------------------------------------------------------- audit metrics

def quality_metrics(df: DataFrame, table_name: str, columns: Sequence[str],
                    limits: dict[str, float], accurate: Column, now: str | Column,
                    duration: float, by: str | None = None) -> DataFrame:
    """The audit metrics row of a load, as an aggregate over the loaded rows.

    ``null_pct_by_column`` maps each column to its NULL share and ``null_pct``
    is their mean; ``accuracy_pct`` is the share of rows for which
    ``accurate`` holds; the load passes when each NULL share is within its
    limit. An empty input gives NULL shares and fails. With ``by`` there is
    one row per value of that column (such as one per load), and ``now`` may
    be a column of that grouping.
    """
    from tierwright.operators.transform import lit_ts
    n = F.count(F.lit(1))
    shares = {c: ratio(n - F.count(c), n) for c in columns}
    aggs = [n.alias("total_rows"), *[s.alias(f"_s_{c}") for c, s in shares.items()],
            ratio(F.count_if(accurate), n).alias("accuracy_pct")]
    if by:
        agg = df.groupBy(by).agg(*aggs)
    else:
        agg = df.agg(*aggs)
    share_cols = [F.col(f"_s_{c}") for c in columns]
    mean = sum(share_cols[1:], share_cols[0]) / F.lit(float(len(columns)))
    passed = F.lit(True)
    for c in columns:
        passed = passed & F.coalesce(F.col(f"_s_{c}") <= limits.get(c, 0.0), F.lit(False))
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(f"_s_{c}")]
    when = lit_ts(now) if isinstance(now, str) else now
    return agg.select(*([by] if by else []),
                      F.lit(table_name).alias("table_name"), when.alias("metric_date"),
                      "total_rows", mean.alias("null_pct"),
                      F.create_map(*pairs).alias("null_pct_by_column"),
                      "accuracy_pct", F.lit(float(duration)).alias("load_duration_minutes"),
                      passed.alias("validation_passed"))


def dedup_runs(log: DataFrame) -> DataFrame:
    """Audit records logged twice (same run id) count once."""
    return log.dropDuplicates(["run_id"])


def quality_dashboard(log: DataFrame, run_date: dt.date | str, days: int = 30) -> DataFrame:
    """Per table and UTC day over the last ``days`` days: runs, mean rows,
    mean NULL rate, pass rate (0-100) and mean load minutes."""
    from tierwright.operators.transform import lit_ts
    start = lit_ts(str(dt.date.fromisoformat(str(run_date)) - dt.timedelta(days=days)) + " 00:00:00")
    recent = dedup_runs(log.filter(F.col("metric_date") >= start))
    return (recent.groupBy("table_name", F.to_date("metric_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg(F.col("total_rows").cast("double")).alias("avg_rows"),
                 F.avg("null_pct").alias("avg_null_pct"),
                 (F.lit(100.0) * F.count_if(F.col("validation_passed")) / F.count(F.lit(1)))
                 .alias("pass_rate"),
                 F.avg("load_duration_minutes").alias("avg_load_minutes")))


def quality_alerts(log: DataFrame, drop_ratio: float = 0.8, null_limit: float = 0.02,
                   slow_factor: float = 2.0) -> DataFrame:
    """Critical and warning alerts from audit records, one row per run and rule.

    row_drop (critical): rows fell below ``drop_ratio`` of the table's
    previous run. late (critical): finished after its deadline. null_rate
    (warning): NULL share above ``null_limit``. slow (warning): duration above
    ``slow_factor`` times the mean of the table's earlier runs. Runs of a
    table are ordered by finish time, then run id; the audit log holds one row
    per run, so each table's window is its run history.
    """
    runs = dedup_runs(log)
    w = Window.partitionBy("table_name").orderBy("metric_date", "run_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    base = (runs.withColumn("_prev_rows", F.lag("total_rows").over(w))
                .withColumn("_mean_dur", F.avg("load_duration_minutes").over(earlier))
                .withColumn("_deadline", load_deadline("schedule", "scheduled_for")))
    rules = [
        ("row_drop", "critical",
         F.when(F.col("_prev_rows") > 0, ratio(F.col("total_rows"), F.col("_prev_rows"))),
         drop_ratio, lambda o: o < drop_ratio),
        ("late", "critical", minutes_between("_deadline", "metric_date"), 0.0, lambda o: o > 0),
        ("null_rate", "warning", F.col("null_pct"), null_limit, lambda o: o > null_limit),
        ("slow", "warning", ratio(F.col("load_duration_minutes"), F.col("_mean_dur")),
         slow_factor, lambda o: o > slow_factor),
    ]
    alerts = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"),
                                obs.cast("double").alias("observed"),
                                F.lit(float(th)).alias("threshold"),
                                F.coalesce(fires(obs), F.lit(False)).alias("_fires"))
                       for name, sev, obs, th, fires in rules])
    return (base.select("run_id", "table_name", "metric_date", F.explode(alerts).alias("_a"))
                .filter(F.col("_a._fires"))
                .select("run_id", F.col("_a.rule").alias("rule"),
                        F.col("_a.severity").alias("severity"), "table_name", "metric_date",
                        F.col("_a.observed").alias("observed"),
                        F.col("_a.threshold").alias("threshold")))
