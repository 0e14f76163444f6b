"""Customer master jobs: SCD2 sync, SCD1 upsert, full sync, snapshot diffs,
change feed, history queries and the masked view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.functions.columns import mask_email
from tierwright.operators import cdc
from tierwright.operators.quality import check_single_current
from tierwright.operators.scd import (scd1_upsert, scd2_as_of, scd2_current, scd2_timeline,
                                      scd2_transitions)
from tierwright.operators.silver_customers import (SNAPSHOT_VALUES, latest_in_snapshot,
                                                   merge_snapshots, snapshot_of)
from tierwright.session import ensure_utc, out_dir
from tierwright.sources.files import publish, read_published
from tierwright.sources.tables import read_table


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, source_dir, "customer_snapshots")


def customer_master_scd2_sync(spark: SparkSession, source_dir: str,
                              table_path: str | None = None) -> DataFrame:
    """Apply every monthly extract, in date order, to the SCD2 customers table,
    write it and check that no customer has more than one current row."""
    path = out_dir(spark, table_path, "silver-customers")
    merge_snapshots(_snapshots(spark, source_dir)).write.mode("errorifexists").parquet(path)
    silver = spark.read.parquet(path)
    check = check_single_current(silver, ["customer_id"]).first()
    if not check["passed"]:
        raise ValueError(f"customers with several current rows: {check['failed_rows']}")
    return silver


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_current(merge_snapshots(_snapshots(spark, source_dir)))


def masked_customer_view(spark: SparkSession, source_dir: str,
                         roles: tuple[str, ...] = ("BI_USER", "SYSADMIN")) -> DataFrame:
    """Current customers as each role sees them: masked emails for analyst and
    BI roles, full emails for others. One projection per role, unioned."""
    cur = current_customers(spark, source_dir)
    views = [cur.select("customer_id", F.lit(r).alias("role"), "name",
                        mask_email("email", F.lit(r)).alias("email")) for r in roles]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out


def _diff(old: DataFrame, new: DataFrame) -> DataFrame:
    return cdc.table_changes(old, new, ["cust_id"], list(SNAPSHOT_VALUES), time_col="_loaded_at")


def snapshot_table_changes(spark: SparkSession, source_dir: str, old_date: str = "2025-05-01",
                           new_date: str = "2025-06-01") -> DataFrame:
    """Inserts, updates and deletes between two full extracts, keyed by customer."""
    snaps = _snapshots(spark, source_dir)
    d = _diff(snapshot_of(snaps, old_date), snapshot_of(snaps, new_date))
    return d.select("action", "is_update", F.col("cust_id").cast("string").alias("row_id"),
                    "changed_at", "cust_id", *SNAPSHOT_VALUES)


def changes_to_bronze(spark: SparkSession, source_dir: str, now: str = "2025-06-01 02:00:00",
                      bronze_path: str | None = None) -> DataFrame:
    """Inserts and updates of the extract diff stamped with the load time,
    appended to a bronze table separate from the extracts the diff reads."""
    changes = snapshot_table_changes(spark, source_dir)
    rows = cdc.changes_to_bronze(changes, now).select(
        "cust_id", "action", *SNAPSHOT_VALUES, "_loaded_at")
    path = bronze_path or f"{out_dir(spark, None, 'bronze-customer-changes')}/customers_changes"
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("_loaded_at") == cdc.lit_ts(now))


def customer_scd1_upsert(spark: SparkSession, source_dir: str, target_date: str = "2025-05-01",
                         source_date: str = "2025-06-01") -> DataFrame:
    """SCD1 customers: the newer extract overwrites matched customers and adds
    new ones; customers it lacks stay as they were."""
    snaps = _snapshots(spark, source_dir)

    def mapped(d: str) -> DataFrame:
        return snapshot_of(snaps, d).select(F.col("cust_id").alias("customer_id"),
                                            F.col("cust_name").alias("name"), "email", "country")
    return scd1_upsert(mapped(target_date), mapped(source_date), ["customer_id"])


def full_sync_customers(spark: SparkSession, source_dir: str,
                        target_root: str | None = None) -> DataFrame:
    """Replace the customer target with the latest full extract.

    The newest extract date is found first so its filter reaches the scan.
    The result is published as a new version only after it is completely
    written, so readers of the target never see a partial table.
    """
    snaps = _snapshots(spark, source_dir)
    latest = snaps.agg(F.max("snapshot_date")).first()[0]
    rows = snapshot_of(snaps, latest).select(
        F.col("cust_id").alias("customer_id"), F.col("cust_name").alias("name"),
        "email", "address", "country", "segment")
    root = out_dir(spark, target_root, "silver-customers-full")
    publish(rows, root)
    return read_published(spark, root)


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address versions of selected customers, numbered in date order."""
    silver = merge_snapshots(_snapshots(spark, source_dir))
    sel = (F.col("customer_id") == 1000042) | F.col("customer_id").between(2000000, 2000099)
    out = scd2_timeline(silver, ["customer_id"], sel)
    return out.select("customer_id", F.col("version_no").cast("int"), "address",
                      "effective_date", "end_date", "is_current")


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between segments across consecutive extracts of each customer."""
    rows = latest_in_snapshot(_snapshots(spark, source_dir)).select(
        "cust_id", "snapshot_date", "segment")
    return scd2_transitions(rows, ["cust_id"], "segment", "snapshot_date",
                            from_col="from_segment", to_col="to_segment")


def customers_as_of(spark: SparkSession, source_dir: str, as_of: str = "2025-03-15") -> DataFrame:
    """Each customer's version valid on a date."""
    silver = merge_snapshots(_snapshots(spark, source_dir))
    return scd2_as_of(silver, as_of).select("customer_id", "name", "address", "segment",
                                            "effective_date", "end_date")


def customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change feed between every pair of consecutive extracts.

    Each extract's rows are keyed by (customer, the extract date) and the
    previous extract's rows by (customer, the date of the extract after it),
    so all pairs are diffed by one full outer join; the list of extract
    dates (one per month) is tiny and broadcast.
    """
    latest = latest_in_snapshot(_snapshots(spark, source_dir))
    dates = latest.select("snapshot_date").distinct()
    from pyspark.sql import Window
    nxt = F.broadcast(dates.select(
        "snapshot_date",
        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("_next"),
        F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("_prev")))
    tagged = latest.join(nxt, "snapshot_date")
    old = (tagged.filter(F.col("_next").isNotNull())
                 .select("cust_id", F.col("_next").alias("pair_date"), *SNAPSHOT_VALUES))
    new = (tagged.filter(F.col("_prev").isNotNull())
                 .select("cust_id", F.col("snapshot_date").alias("pair_date"), *SNAPSHOT_VALUES))
    d = cdc.table_changes(old, new, ["cust_id", "pair_date"], list(SNAPSHOT_VALUES))
    return d.select(F.col("pair_date").alias("snapshot_date"), "cust_id", "action", "is_update",
                    *SNAPSHOT_VALUES)


# DuckDB statements of the same results, used as independent checks.
_LATEST_SNAPSHOT_ROWS = """
SELECT * FROM customer_snapshots
QUALIFY row_number() OVER (PARTITION BY cust_id, snapshot_date ORDER BY _loaded_at DESC,
        address DESC NULLS LAST, cust_name DESC NULLS LAST, email DESC NULLS LAST,
        country DESC NULLS LAST, segment DESC NULLS LAST) = 1
"""

SILVER_CUSTOMERS_SQL = f"""
WITH s AS ({_LATEST_SNAPSHOT_ROWS}),
m AS (SELECT *, lag(address) OVER w AS prev_addr, row_number() OVER w AS k
      FROM s WINDOW w AS (PARTITION BY cust_id ORDER BY snapshot_date)),
o AS (SELECT *, lead(snapshot_date) OVER (PARTITION BY cust_id ORDER BY snapshot_date) AS nxt
      FROM m WHERE k = 1 OR prev_addr IS DISTINCT FROM address)
SELECT cust_id AS customer_id, cust_name AS name, address, email, country, segment,
       snapshot_date AS effective_date, CAST(nxt - INTERVAL 1 DAY AS DATE) AS end_date,
       nxt IS NULL AS is_current
FROM o
"""

CURRENT_CUSTOMERS_SQL = f"SELECT * FROM ({SILVER_CUSTOMERS_SQL}) WHERE is_current"

MASKED_CUSTOMER_VIEW_SQL = f"""
SELECT customer_id, 'BI_USER' AS role, name,
       CASE WHEN email IS NULL THEN NULL
            ELSE 'MASKED: ' || substr(email, 1, 2) || '****@' || coalesce(split_part(email, '@', 2), '')
       END AS email
FROM ({CURRENT_CUSTOMERS_SQL})
UNION ALL
SELECT customer_id, 'SYSADMIN', name, email FROM ({CURRENT_CUSTOMERS_SQL})
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_id, name, address, segment, effective_date, end_date
FROM ({SILVER_CUSTOMERS_SQL})
WHERE effective_date <= DATE '2025-03-15' AND (end_date IS NULL OR DATE '2025-03-15' <= end_date)
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH s AS ({_LATEST_SNAPSHOT_ROWS}),
m AS (SELECT segment AS to_segment, lag(segment) OVER w AS from_segment, row_number() OVER w AS k
      FROM s WINDOW w AS (PARTITION BY cust_id ORDER BY snapshot_date))
SELECT from_segment, to_segment, count(*) AS moves FROM m
WHERE k > 1 AND from_segment IS DISTINCT FROM to_segment GROUP BY ALL
"""

CUSTOMER_TIMELINE_SQL = f"""
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY effective_date) AS INT)
       AS version_no, address, effective_date, end_date, is_current
FROM ({SILVER_CUSTOMERS_SQL})
WHERE customer_id = 1000042 OR customer_id BETWEEN 2000000 AND 2000099
"""

_SNAP = """(SELECT * FROM ({latest}) WHERE snapshot_date = DATE '{d}')"""

SNAPSHOT_TABLE_CHANGES_SQL = f"""
WITH o AS {_SNAP.format(latest=_LATEST_SNAPSHOT_ROWS, d='2025-05-01')},
n AS {_SNAP.format(latest=_LATEST_SNAPSHOT_ROWS, d='2025-06-01')},
j AS (
  SELECT coalesce(n.cust_id, o.cust_id) AS cust_id,
         CASE WHEN o.cust_id IS NULL THEN 'INSERT' WHEN n.cust_id IS NULL THEN 'DELETE'
              WHEN o.cust_name IS DISTINCT FROM n.cust_name OR o.email IS DISTINCT FROM n.email
                OR o.address IS DISTINCT FROM n.address OR o.country IS DISTINCT FROM n.country
                OR o.segment IS DISTINCT FROM n.segment THEN 'UPDATE' END AS action,
         o.cust_name AS o_name, o.email AS o_email, o.address AS o_address,
         o.country AS o_country, o.segment AS o_segment, o._loaded_at AS o_at,
         n.cust_name, n.email, n.address, n.country, n.segment, n._loaded_at
  FROM o FULL OUTER JOIN n ON o.cust_id = n.cust_id)
SELECT action, action = 'UPDATE' AS is_update, CAST(cust_id AS VARCHAR) AS row_id,
       CASE WHEN action = 'DELETE' THEN o_at ELSE _loaded_at END AS changed_at, cust_id,
       CASE WHEN action = 'DELETE' THEN o_name ELSE cust_name END AS cust_name,
       CASE WHEN action = 'DELETE' THEN o_email ELSE email END AS email,
       CASE WHEN action = 'DELETE' THEN o_address ELSE address END AS address,
       CASE WHEN action = 'DELETE' THEN o_country ELSE country END AS country,
       CASE WHEN action = 'DELETE' THEN o_segment ELSE segment END AS segment
FROM j WHERE action IS NOT NULL
"""

CHANGES_TO_BRONZE_SQL = f"""
SELECT cust_id, action, cust_name, email, address, country, segment,
       TIMESTAMPTZ '2025-06-01 02:00:00+00' AS _loaded_at
FROM ({SNAPSHOT_TABLE_CHANGES_SQL}) WHERE action IN ('INSERT', 'UPDATE')
"""

CUSTOMER_SCD1_UPSERT_SQL = f"""
WITH o AS {_SNAP.format(latest=_LATEST_SNAPSHOT_ROWS, d='2025-05-01')},
n AS {_SNAP.format(latest=_LATEST_SNAPSHOT_ROWS, d='2025-06-01')}
SELECT cust_id AS customer_id, cust_name AS name, email, country FROM n
UNION ALL
SELECT cust_id, cust_name, email, country FROM o WHERE cust_id NOT IN (SELECT cust_id FROM n)
"""

FULL_SYNC_CUSTOMERS_SQL = f"""
SELECT cust_id AS customer_id, cust_name AS name, email, address, country, segment
FROM ({_LATEST_SNAPSHOT_ROWS})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
"""

CUSTOMER_CHANGE_FEED_SQL = f"""
WITH s AS ({_LATEST_SNAPSHOT_ROWS}),
d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt,
             lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prv
      FROM (SELECT DISTINCT snapshot_date FROM s)),
o AS (SELECT s.*, d.nxt AS pair FROM s JOIN d USING (snapshot_date) WHERE d.nxt IS NOT NULL),
n AS (SELECT s.*, s.snapshot_date AS pair FROM s JOIN d USING (snapshot_date) WHERE d.prv IS NOT NULL),
j AS (
  SELECT coalesce(n.pair, o.pair) AS snapshot_date, coalesce(n.cust_id, o.cust_id) AS cust_id,
         CASE WHEN o.cust_id IS NULL THEN 'INSERT' WHEN n.cust_id IS NULL THEN 'DELETE'
              WHEN o.cust_name IS DISTINCT FROM n.cust_name OR o.email IS DISTINCT FROM n.email
                OR o.address IS DISTINCT FROM n.address OR o.country IS DISTINCT FROM n.country
                OR o.segment IS DISTINCT FROM n.segment THEN 'UPDATE' END AS action,
         o.cust_name AS o_name, o.email AS o_email, o.address AS o_address,
         o.country AS o_country, o.segment AS o_segment,
         n.cust_name AS n_name, n.email AS n_email, n.address AS n_address,
         n.country AS n_country, n.segment AS n_segment
  FROM o FULL OUTER JOIN n ON o.cust_id = n.cust_id AND o.pair = n.pair)
SELECT snapshot_date, cust_id, action, action = 'UPDATE' AS is_update,
       CASE WHEN action = 'DELETE' THEN o_name ELSE n_name END AS cust_name,
       CASE WHEN action = 'DELETE' THEN o_email ELSE n_email END AS email,
       CASE WHEN action = 'DELETE' THEN o_address ELSE n_address END AS address,
       CASE WHEN action = 'DELETE' THEN o_country ELSE n_country END AS country,
       CASE WHEN action = 'DELETE' THEN o_segment ELSE n_segment END AS segment
FROM j WHERE action IS NOT NULL
"""
