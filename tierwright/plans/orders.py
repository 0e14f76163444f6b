"""Order warehouse jobs: silver order history and the gold tables built on it.

Each public function takes a session and the folder that holds the warehouse's
raw tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.functions.columns import month_start
from tierwright.operators import gold
from tierwright.operators.scd import scd2_current
from tierwright.operators.silver_customers import merge_snapshots
from tierwright.operators.silver_orders import SILVER_COLUMNS, merge_loads
from tierwright.plans.customers import SILVER_CUSTOMERS_SQL
from tierwright.session import ensure_utc, out_dir
from tierwright.sources.files import (persisted, publish, publish_partitions, read_partitions,
                                      read_published)
from tierwright.sources.tables import read_table


def order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, source_dir, "order_feed")


def silver_orders(spark: SparkSession, source_dir: str,
                  through: dt.date | str | None = None) -> DataFrame:
    """SCD2 silver orders after every load (or the loads up to ``through``)."""
    feed = order_feed(spark, source_dir)
    if through is not None:
        feed = feed.filter(F.col("load_date") <= F.lit(through).cast("date"))
    return merge_loads(feed).select(*SILVER_COLUMNS)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_current(silver_orders(spark, source_dir))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return merge_snapshots(read_table(spark, source_dir, "customer_snapshots"))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_current(silver_customers(spark, source_dir))


def discount_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return persisted(gold.customer_rates(read_table(spark, source_dir, "discount_rates")),
                     "discount-rates")


def order_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole SCD2 order history from every landed load in one job."""
    return silver_orders(spark, source_dir)


def order_scd2_daily_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           run_date: str = "2025-06-30") -> DataFrame:
    """Merge one day's landed batch into the stored SCD2 orders table.

    The table after the previous day is written first, as the stored target;
    the day's batch is merged into it and the merged table is written to a new
    location and read back. Only current versions enter the merge join.
    """
    from tierwright.session import new_run_dir
    feed = order_feed(spark, source_dir)
    day = F.lit(run_date).cast("date")
    base = out_dir or new_run_dir(spark, "order-scd2-merge")
    prior_path = f"{base}/silver_orders_prior"
    merge_loads(feed.filter(F.col("load_date") < day)).select(*SILVER_COLUMNS) \
        .write.mode("errorifexists").parquet(prior_path)
    prior = spark.read.parquet(prior_path)
    merged = merge_loads(feed.filter(F.col("load_date") == day), prior).select(*SILVER_COLUMNS)
    merged_path = f"{base}/silver_orders_merged"
    merged.write.mode("errorifexists").parquet(merged_path)
    return spark.read.parquet(merged_path)


def current_orders_preview(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` current silver orders in key order (a top-k, not a scan)."""
    return (current_orders(spark, source_dir)
            .select("order_id", "customer_id", "order_date", "order_amount", "status",
                    "effective_date")
            .orderBy("order_id").limit(n))


def current_orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders joined to current customers on ``customer_id``."""
    cust = persisted(current_customers(spark, source_dir).select("customer_id", "name"), "customers")
    return (current_orders(spark, source_dir)
            .select("order_id", "customer_id", "order_amount")
            .join(cust, "customer_id", "inner")
            .select("order_id", "customer_id", "order_amount", "name"))


def orders_missing_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose customer has no current customer row."""
    cust = persisted(current_customers(spark, source_dir).select("customer_id"), "customers")
    return (current_orders(spark, source_dir)
            .select("order_id", "customer_id", "order_date")
            .join(cust, "customer_id", "left_anti")
            .select("order_id", "customer_id", "order_date"))


def orders_with_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order with the customer version valid on its order date.

    An equi-join on the customer key with the validity range as an extra
    condition; versions of a customer never overlap, so at most one matches.
    """
    orders = current_orders(spark, source_dir).select("order_id", "customer_id", "order_date")
    versions = persisted(silver_customers(spark, source_dir).select(
        F.col("customer_id").alias("_cid"), "address",
        F.col("effective_date").alias("customer_effective_date"), F.col("end_date").alias("_end")),
        "customer-versions")
    cond = ((F.col("customer_id") == F.col("_cid"))
            & (F.col("customer_effective_date") <= F.col("order_date"))
            & (F.col("_end").isNull() | (F.col("order_date") <= F.col("_end"))))
    return (orders.join(versions, cond, "left")
            .select("order_id", "customer_id", "order_date", "address", "customer_effective_date"))


def enrich_orders_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with country, segment and discount rate by a left lookup.

    Customers and rates are brought together first, one row per customer, so the
    orders are joined once and a customer with very many of them can be split.
    """
    cust = current_customers(spark, source_dir).select("customer_id", "country", "segment")
    rates = gold.customer_rates(read_table(spark, source_dir, "discount_rates"))
    known = persisted(cust.join(rates, "customer_id", "full"), "customer-lookup")
    out = gold.lookup(current_orders(spark, source_dir)
                      .select("order_id", "customer_id", "order_amount"),
                      known, "customer_id", {"country": "UNKNOWN", "segment": "UNKNOWN"})
    return out.select("order_id", "customer_id", "order_amount", "country", "segment",
                      F.coalesce(F.col("discount_pct"), F.lit(0)).cast("decimal(5,4)")
                      .alias("discount_pct"))


def fact_orders_build(spark: SparkSession, source_dir: str,
                      target_root: str | None = None) -> DataFrame:
    """Gold order fact from current silver orders, rebuilt fully and published
    as a new version of gold fact_orders only once it is completely written."""
    root = out_dir(spark, target_root, "gold-fact-orders")
    publish(gold.fact_orders(current_orders(spark, source_dir), discount_rates(spark, source_dir)),
            root)
    return read_published(spark, root)


def fact_orders_refresh(spark: SparkSession, source_dir: str,
                        first_refresh_load: str = "2025-06-01") -> DataFrame:
    """Refresh the fact by upserting orders whose current version began on or
    after ``since``; starts from the fact built after the earlier loads."""
    since = F.lit(first_refresh_load).cast("date")
    rates = discount_rates(spark, source_dir)
    before = silver_orders(spark, source_dir,
                           through=dt.date.fromisoformat(first_refresh_load) - dt.timedelta(days=1))
    root = f"{out_dir(spark, None, 'gold-fact-refresh')}/fact_orders"
    publish_partitions(gold.fact_orders(scd2_current(before), rates), root, "month_year")
    changed = current_orders(spark, source_dir).filter(F.col("effective_date") >= since)
    return refresh_fact_table(root, changed, rates)


def refresh_fact_table(root: str, changed: DataFrame, rates: DataFrame) -> DataFrame:
    """Upsert the facts of ``changed`` current orders into the table at ``root``.

    Only the months that hold such an order, before or after, are rewritten; a
    month that its last order has left becomes empty.
    """
    fresh = persisted(gold.fact_orders(changed, rates), "fresh-facts")
    stored = read_partitions(changed.sparkSession, root, "month_year", fresh.schema)
    ids = fresh.select("order_id")
    months = persisted(fresh.select("month_year")
                       .unionByName(stored.join(ids, "order_id", "left_semi").select("month_year"))
                       .distinct(), "touched-months")
    kept = stored.join(F.broadcast(months), "month_year", "left_semi").join(ids, "order_id", "left_anti")
    publish_partitions(kept.unionByName(fresh), root, "month_year", months)
    return read_partitions(changed.sparkSession, root, "month_year", fresh.schema)


def monthly_sales(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Gold monthly sales per customer over current orders, written to gold
    agg_monthly_sales (partitioned by month) and read back."""
    table = path or f"{out_dir(spark, None, 'gold-monthly-sales')}/agg_monthly_sales"
    gold.monthly_sales(current_orders(spark, source_dir)).write.partitionBy("month_year") \
        .parquet(table)
    return spark.read.parquet(table).select(*gold.MONTHLY_COLUMNS)


def monthly_sales_refresh(spark: SparkSession, source_dir: str,
                          first_refresh_load: str = "2025-06-01") -> DataFrame:
    """Refresh stored monthly sales for the groups that changed orders touch.

    Changed orders are those with a version opened or closed by a later load;
    their groups before the change (from the earlier current versions) and
    after it (from the final current versions) are recomputed.
    """
    since = F.lit(first_refresh_load).cast("date")
    through = dt.date.fromisoformat(first_refresh_load) - dt.timedelta(days=1)
    before_current = scd2_current(silver_orders(spark, source_dir, through=through))
    stored = gold.monthly_sales(before_current)
    final = silver_orders(spark, source_dir)
    changed = (final.filter((F.col("effective_date") >= since)
                            | (F.col("end_date") >= F.date_sub(since, 1)))
                    .select("order_id").distinct())

    def groups(df: DataFrame) -> DataFrame:
        return (df.join(changed, "order_id", "left_semi")
                  .select(month_start("order_date").alias("month_year"), "customer_id"))

    final_current = scd2_current(final)
    touched = groups(before_current).unionByName(groups(final_current)).distinct()
    root = f"{out_dir(spark, None, 'gold-monthly-refresh')}/agg_monthly_sales"
    publish_partitions(stored, root, "month_year")
    return refresh_monthly_table(root, final_current, touched)


def refresh_monthly_table(root: str, current: DataFrame, touched: DataFrame) -> DataFrame:
    """Recompute the ``touched`` (month_year, customer_id) groups of the table at ``root``.

    Only their months are rewritten; groups and months left without orders disappear.
    """
    spark, schema = current.sparkSession, gold.monthly_sales(current).schema
    touched = persisted(touched.distinct(), "touched-groups")
    months = touched.select("month_year").distinct()
    stored = read_partitions(spark, root, "month_year", schema)
    refreshed = gold.refresh_monthly_sales(stored.join(F.broadcast(months), "month_year", "left_semi"),
                                           current, touched)
    publish_partitions(refreshed, root, "month_year", months)
    return read_partitions(spark, root, "month_year", schema)


def dim_customers_build(spark: SparkSession, source_dir: str,
                        target_root: str | None = None) -> DataFrame:
    """Gold customer dimension with lifetime value and last order date,
    published as gold dim_customers."""
    root = out_dir(spark, target_root, "gold-dim-customers")
    publish(gold.dim_customers(current_customers(spark, source_dir),
                               current_orders(spark, source_dir)), root)
    return read_published(spark, root)


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total amount and order count per customer over current orders."""
    return gold.customer_totals(current_orders(spark, source_dir))


def country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per customer rolled up to the customer's country."""
    return gold.country_totals(current_orders(spark, source_dir),
                               current_customers(spark, source_dir))


def monthly_status_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per order month with a count column per status."""
    return gold.status_pivot(current_orders(spark, source_dir))


#: Years that each layer keeps, counted back from the day of the run.
RETENTION_YEARS = {"bronze": 2, "silver": 5, "gold": 10}


def retention_cutoff(layer: str, run_date: dt.date) -> dt.date:
    """First day that a layer keeps on ``run_date`` (28 February stands in for the 29th)."""
    year = run_date.year - RETENTION_YEARS[layer]
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    return run_date.replace(year=year, day=28 if (run_date.month, run_date.day) == (2, 29) and not leap
                            else run_date.day)


def retention_purge(spark: SparkSession, source_dir: str, cutoff: str = "2025-04-01",
                    target: str | None = None) -> DataFrame:
    """Apply retention to bronze and silver and return the silver versions kept.

    Bronze keeps the load-date partitions on or after the cutoff (the filter
    on the partition column prunes the older ones at the scan); silver keeps
    current versions always and closed ones ending on or after the cutoff.
    Both are written to new locations, never over the tables being read.
    :func:`retention_cutoff` gives each layer's usual cutoff.
    """
    from tierwright.sources.files import apply_retention
    base = out_dir(spark, target, "retention")
    bronze = apply_retention(order_feed(spark, source_dir), "load_date", cutoff)
    bronze.write.partitionBy("load_date").parquet(f"{base}/bronze/orders_raw")
    silver = apply_retention(silver_orders(spark, source_dir), "end_date", cutoff,
                             keep=F.col("is_current"))
    silver.write.parquet(f"{base}/silver/orders")
    kept = spark.read.parquet(f"{base}/silver/orders")
    return kept.select("order_id", "effective_date", "end_date", "is_current", "order_amount")


# DuckDB statement of the silver order history, used as an independent check
# of the Spark job: dedup per order and load, validate, open a version when the
# amount differs from the previous accepted row, close it the day before.
SILVER_ORDERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, load_date
      ORDER BY _loaded_at DESC, updated_at DESC NULLS LAST, _source_file DESC, _row_number DESC) AS rn
  FROM order_feed),
acc AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND (order_amount IS NULL OR order_amount > 0) AND order_date <= load_date),
marked AS (
  SELECT *, lag(order_amount) OVER w AS prev_amt, row_number() OVER w AS k
  FROM acc WINDOW w AS (PARTITION BY order_id ORDER BY load_date)),
opens AS (
  SELECT *, lead(load_date) OVER (PARTITION BY order_id ORDER BY load_date) AS nxt
  FROM marked WHERE k = 1 OR prev_amt IS DISTINCT FROM order_amount),
lt AS (SELECT load_date, max(_loaded_at) AS fin FROM order_feed GROUP BY load_date)
SELECT v.order_id, v.customer_id, v.order_date, v.order_amount, v.status,
       v.load_date AS effective_date, CAST(v.nxt - INTERVAL 1 DAY AS DATE) AS end_date,
       v.nxt IS NULL AS is_current, a.fin AS created_at, coalesce(c.fin, a.fin) AS updated_at
FROM opens v JOIN lt a ON a.load_date = v.load_date LEFT JOIN lt c ON c.load_date = v.nxt
"""

CURRENT_ORDERS_SQL = f"SELECT * FROM ({SILVER_ORDERS_SQL}) WHERE is_current"

MONTHLY_SALES_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month_year, customer_id,
       count(*) AS total_orders, CAST(sum(order_amount) AS DECIMAL(15,2)) AS total_amount,
       CAST(CASE WHEN count(order_amount) > 0 THEN
         ((2 * CAST(sum(order_amount) * 100 AS BIGINT) + count(order_amount))
           // (2 * count(order_amount))) * 0.01 END AS DECIMAL(10,2)) AS avg_order_size
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, CAST(sum(order_amount) AS DECIMAL(15,2)) AS total_amount, count(*) AS order_count
FROM ({CURRENT_ORDERS_SQL}) GROUP BY customer_id
"""

CURRENT_ORDERS_PREVIEW_SQL = f"""
SELECT order_id, customer_id, order_date, order_amount, status, effective_date
FROM ({CURRENT_ORDERS_SQL}) ORDER BY order_id LIMIT 1000
"""

MONTHLY_STATUS_PIVOT_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month_year,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'shipped') AS shipped,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN
                        ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')) AS other
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""

RETENTION_PURGE_SQL = f"""
SELECT order_id, effective_date, end_date, is_current, order_amount
FROM ({SILVER_ORDERS_SQL}) WHERE is_current OR end_date >= DATE '2025-04-01'
"""

_RATES_SQL = """
SELECT customer_id,
       CASE WHEN r >= 0 AND r <= 1 THEN r ELSE 0 END::DECIMAL(5,4) AS discount_pct
FROM (SELECT customer_id, arg_max(discount_pct, (updated_at, discount_pct)) AS r
      FROM discount_rates GROUP BY customer_id)
"""

FACT_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, date_trunc('month', o.order_date)::DATE AS month_year,
       o.order_amount, d.disc AS discount_amount, CAST(o.order_amount - d.disc AS DECIMAL(10,2)) AS net_amount,
       o.status
FROM ({CURRENT_ORDERS_SQL}) o
LEFT JOIN ({_RATES_SQL}) r USING (customer_id),
LATERAL (SELECT CAST(round(o.order_amount * coalesce(r.discount_pct, 0), 2) AS DECIMAL(10,2)) AS disc) d
"""

_CURRENT_CUSTOMERS_SQL = """
SELECT cust_id AS customer_id, cust_name AS name, address, email, country, segment FROM (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY cust_id ORDER BY snapshot_date) AS nxt FROM (
    SELECT *, lag(address) OVER w AS pa, row_number() OVER w AS k FROM (
      SELECT * FROM customer_snapshots
      QUALIFY row_number() OVER (PARTITION BY cust_id, snapshot_date ORDER BY _loaded_at DESC,
              address DESC NULLS LAST, cust_name DESC NULLS LAST, email DESC NULLS LAST,
              country DESC NULLS LAST, segment DESC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY cust_id ORDER BY snapshot_date))
  WHERE k = 1 OR pa IS DISTINCT FROM address)
WHERE nxt IS NULL
"""

DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.name AS customer_name, c.country, c.segment,
       CAST(coalesce(sum(o.order_amount), 0) AS DECIMAL(15,2)) AS lifetime_value,
       max(o.order_date) AS last_order_date
FROM ({_CURRENT_CUSTOMERS_SQL}) c LEFT JOIN ({CURRENT_ORDERS_SQL}) o USING (customer_id)
GROUP BY ALL
"""

COUNTRY_TOTALS_SQL = f"""
WITH t AS (SELECT customer_id, count(*) AS n, sum(order_amount) AS amt
           FROM ({CURRENT_ORDERS_SQL}) GROUP BY customer_id)
SELECT upper(trim(c.country)) AS country, count(*) AS customers, sum(n) AS order_count,
       CAST(sum(amt) AS DECIMAL(15,2)) AS total_amount
FROM t LEFT JOIN ({_CURRENT_CUSTOMERS_SQL}) c USING (customer_id) GROUP BY ALL
"""

ENRICH_ORDERS_LOOKUP_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_amount, coalesce(c.country, 'UNKNOWN') AS country,
       coalesce(c.segment, 'UNKNOWN') AS segment, coalesce(r.discount_pct, 0)::DECIMAL(5,4) AS discount_pct
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN ({_CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
LEFT JOIN ({_RATES_SQL}) r USING (customer_id)
"""

CURRENT_ORDERS_WITH_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_amount, c.name
FROM ({CURRENT_ORDERS_SQL}) o JOIN ({_CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
"""

ORDERS_MISSING_CUSTOMER_SQL = f"""
SELECT order_id, customer_id, order_date FROM ({CURRENT_ORDERS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_CURRENT_CUSTOMERS_SQL}) c WHERE c.customer_id = o.customer_id)
"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, c.address, c.effective_date
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c
  ON c.customer_id = o.customer_id AND o.order_date BETWEEN c.effective_date AND coalesce(c.end_date, DATE '9999-01-01')
"""
