"""Dual-run reconciliation of the migrated order job against the legacy job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators import reconcile as rc
from tierwright.session import ensure_utc, out_dir
from tierwright.sources.tables import read_table

CONTENT = ("order_id", "customer_id", "order_date", "order_amount", "status", "run_date")
SAMPLE_COMPARED = ("customer_id", "order_date", "order_amount", "status", "run_date")


def both_outputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return (read_table(spark, source_dir, "legacy_orders").select(*CONTENT),
            read_table(spark, source_dir, "migrated_orders").select(*CONTENT))


def reconcile_counts(spark: SparkSession, source_dir: str, tolerance: int = 100) -> DataFrame:
    """Row counts of both outputs; passes when they differ by less than the tolerance."""
    legacy, migrated = both_outputs(spark, source_dir)
    return rc.reconcile_counts(legacy, migrated, tolerance)


def reconcile_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row contents whose copies do not match one-for-one between the outputs."""
    legacy, migrated = both_outputs(spark, source_dir)
    return rc.reconcile_hashes(legacy, migrated, CONTENT)


def reconcile_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-by-column comparison of a repeatable key-hash sample."""
    legacy, migrated = both_outputs(spark, source_dir)
    return rc.reconcile_sample(legacy, migrated, "order_id", SAMPLE_COMPARED)


def dual_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match verdict per business day of the dual run."""
    legacy, migrated = both_outputs(spark, source_dir)
    return rc.dual_run_report(legacy, migrated, CONTENT).select(
        "run_date", "legacy_rows", "migrated_rows", "mismatched_contents", "match")


EXCEPT_ORDER = ("order_id", "run_date", "order_amount", "status", "customer_id", "order_date")


def migrated_except_rows(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` distinct rows found in only one output, per direction."""
    legacy, migrated = both_outputs(spark, source_dir)
    new_only = rc.except_rows(migrated, legacy, EXCEPT_ORDER, limit)
    old_only = rc.except_rows(legacy, migrated, EXCEPT_ORDER, limit)
    cols = ["side", "position", *CONTENT]
    return (new_only.withColumn("side", F.lit("new_only")).select(*cols)
            .unionByName(old_only.withColumn("side", F.lit("legacy_only")).select(*cols)))


def migration_reconciliation(spark: SparkSession, source_dir: str,
                             review_dir: str | None = None) -> DataFrame:
    """Counts, content and sample checks in one report; the unmatched rows of
    each check are kept for review."""
    legacy, migrated = both_outputs(spark, source_dir)
    counts = rc.reconcile_counts(legacy, migrated).select(
        F.lit("row_count").alias("check"), F.col("difference").alias("observed"), "passed")
    unmatched = rc.reconcile_hashes(legacy, migrated, CONTENT)
    hashes = unmatched.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("content_hash").alias("check"), "observed", (F.col("observed") == 0).alias("passed"))
    sample = rc.reconcile_sample(legacy, migrated, "order_id", SAMPLE_COMPARED)
    single = sample.filter((F.col("legacy_rows") == 1) & (F.col("migrated_rows") == 1))
    differing = single.filter(F.col("mismatched") != "")
    sampled = differing.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("sample_columns").alias("check"), "observed", (F.col("observed") == 0).alias("passed"))
    review = out_dir(spark, review_dir, "reconciliation-review")
    unmatched.write.mode("overwrite").parquet(f"{review}/content_hash")
    differing.write.mode("overwrite").parquet(f"{review}/sample_columns")
    return counts.unionByName(hashes).unionByName(sampled)


# DuckDB statements of the same results, used as independent checks.
CONTENT_COPIES_SQL = """
SELECT order_id, customer_id, order_date, order_amount, status, run_date,
       sum(l) AS legacy_copies, sum(m) AS migrated_copies
FROM (SELECT *, 1 AS l, 0 AS m FROM legacy_orders
      UNION ALL SELECT *, 0, 1 FROM migrated_orders) GROUP BY ALL
"""

RECONCILE_COUNTS_SQL = """
SELECT l AS legacy_rows, m AS migrated_rows, abs(l - m) AS difference, abs(l - m) < 100 AS passed
FROM (SELECT (SELECT count(*) FROM legacy_orders) AS l, (SELECT count(*) FROM migrated_orders) AS m)
"""

RECONCILE_HASHES_SQL = f"SELECT * FROM ({CONTENT_COPIES_SQL}) WHERE legacy_copies <> migrated_copies"

DUAL_RUN_REPORT_SQL = f"""
SELECT run_date, sum(legacy_copies) AS legacy_rows, sum(migrated_copies) AS migrated_rows,
       count(*) FILTER (WHERE legacy_copies <> migrated_copies) AS mismatched_contents,
       count(*) FILTER (WHERE legacy_copies <> migrated_copies) = 0 AS match
FROM ({CONTENT_COPIES_SQL}) GROUP BY run_date
"""

_SAMPLED = "CAST(('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 = 0"

RECONCILE_SAMPLE_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS n, any_value(customer_id) AS customer_id,
                  any_value(order_date) AS order_date, any_value(order_amount) AS order_amount,
                  any_value(status) AS status, any_value(run_date) AS run_date
           FROM legacy_orders WHERE {_SAMPLED} GROUP BY order_id),
m AS (SELECT order_id, count(*) AS n, any_value(customer_id) AS customer_id,
             any_value(order_date) AS order_date, any_value(order_amount) AS order_amount,
             any_value(status) AS status, any_value(run_date) AS run_date
      FROM migrated_orders WHERE {_SAMPLED} GROUP BY order_id),
j AS (
  SELECT coalesce(l.order_id, m.order_id) AS order_id, coalesce(l.n, 0) AS legacy_rows,
         coalesce(m.n, 0) AS migrated_rows,
         CASE WHEN coalesce(l.n, 0) = 1 AND coalesce(m.n, 0) = 1 THEN concat_ws(',',
           CASE WHEN l.customer_id IS DISTINCT FROM m.customer_id THEN 'customer_id' END,
           CASE WHEN l.order_date IS DISTINCT FROM m.order_date THEN 'order_date' END,
           CASE WHEN l.order_amount IS DISTINCT FROM m.order_amount THEN 'order_amount' END,
           CASE WHEN l.status IS DISTINCT FROM m.status THEN 'status' END,
           CASE WHEN l.run_date IS DISTINCT FROM m.run_date THEN 'run_date' END) END AS mismatched
  FROM l FULL OUTER JOIN m ON l.order_id = m.order_id)
SELECT order_id, legacy_rows, migrated_rows, mismatched,
       coalesce(legacy_rows = 1 AND migrated_rows = 1 AND mismatched = '', false) AS match FROM j
"""

_EXCEPT = """
SELECT '{side}' AS side, CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, run_date NULLS FIRST,
       order_amount NULLS FIRST, status NULLS FIRST, customer_id NULLS FIRST,
       order_date NULLS FIRST) AS INT) AS position, *
FROM (SELECT * FROM {a} EXCEPT SELECT * FROM {b})
ORDER BY position LIMIT 100
"""

MIGRATED_EXCEPT_ROWS_SQL = (
    "SELECT side, position, order_id, customer_id, order_date, order_amount, status, run_date FROM ("
    + _EXCEPT.format(side="new_only", a="migrated_orders", b="legacy_orders") + ") UNION ALL "
    "SELECT side, position, order_id, customer_id, order_date, order_amount, status, run_date FROM ("
    + _EXCEPT.format(side="legacy_only", a="legacy_orders", b="migrated_orders") + ")")
