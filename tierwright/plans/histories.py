"""Jobs that check or maintain histories by what they store: coverage of SCD2 tables, hashes of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators.cdc import as_of_load, sync_hashes
from tierwright.operators.scd import coverage_faults
from tierwright.operators.silver_orders import SILVER_COLUMNS, merge_loads
from tierwright.plans import customers, orders
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import persisted
from tierwright.sources.tables import read_table

#: Days that a quoted price holds, the first included, unless it is the product's last.
QUOTE_DAYS = 14
#: A moment between two runs of one day's load.
RESTORED_MOMENT = "2025-05-31 02:30:00"
CUSTOMER_VALUES = ("cust_name", "email", "address", "country", "segment")


def price_quotes(updates: DataFrame) -> DataFrame:
    """Each price date of a product as a version that holds for ``QUOTE_DAYS``, the last without end."""
    days = updates.select("product_id", F.col("price_date").alias("effective_date")).distinct()
    last = days.groupBy("product_id").agg(F.max("effective_date").alias("_last"))
    end = F.when(F.col("effective_date") < F.col("_last"), F.date_add("effective_date", QUOTE_DAYS - 1))
    return days.join(last, "product_id").select("product_id", "effective_date", end.alias("end_date"))


def scd2_gaps_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an order, customer or quoted product has several versions, or none in between."""
    ensure_utc(spark)
    histories = [("silver.orders", "order_id", orders.silver_orders(spark, source_dir)),
                 ("silver.customers", "customer_id", orders.silver_customers(spark, source_dir)),
                 ("price_quotes", "product_id", price_quotes(read_table(spark, source_dir, "price_updates")))]
    found = None
    for name, key, history in histories:
        # stored first, so that no task has to build a history and check it at once
        periods = persisted(history.select(key, "effective_date", "end_date"), "periods")
        faults = coverage_faults(periods, key).select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"),
                                                      "kind", "from_date", "to_date")
        found = faults if found is None else found.union(faults)
    return found


def customer_hash_sync(spark: SparkSession, source_dir: str, bronze: str | None = None) -> DataFrame:
    """Take in every full customer extract by comparing it with stored keys and hashes.

    New and changed rows of each extract are appended to ``bronze``. Returns the stored table.
    """
    ensure_utc(spark)
    bronze = bronze or new_run_dir(spark, "changed-customers")
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    known = None
    # bounded: one date for each extract
    for (day,) in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        extract = (snapshots.where(F.col("snapshot_date") == F.lit(day)).groupBy("cust_id")
                   .agg(F.max(F.struct("_loaded_at", *CUSTOMER_VALUES)).alias("_row")).select("cust_id", "_row.*"))
        known = persisted(sync_hashes(known, extract, "cust_id", CUSTOMER_VALUES, F.lit(day)), "customer-hashes")
        changed = known.where((F.col("last_changed") == F.lit(day)) & ~F.col("is_deleted"))
        (extract.join(changed.select("cust_id"), "cust_id", "left_semi").withColumn("snapshot_date", F.lit(day))
         .write.mode("append").partitionBy("snapshot_date").parquet(bronze))
    return known if known is not None else sync_hashes(None, snapshots, "cust_id", CUSTOMER_VALUES, F.col("snapshot_date"))


def silver_orders_restore(spark: SparkSession, source_dir: str, moment: str = RESTORED_MOMENT,
                          target: str | None = None) -> DataFrame:
    """Silver orders as they stood at ``moment``, written beside the live table, which stays as it is.

    They are rebuilt from the bronze rows that had been loaded by then, so versions that later
    rows opened are gone and those that later rows closed are current again.
    """
    then = as_of_load(orders.order_feed(spark, source_dir), moment)
    path = target or new_run_dir(spark, "restored-orders")
    merge_loads(then).select(*SILVER_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)



# DuckDB statements of the same results, used as independent checks: every version is spread over its
# days up to a horizon, and each extract is compared with the one before.
SCD2_GAPS_OVERLAPS_SQL = f"""
WITH quotes AS (
  SELECT 'price_quotes' AS t, product_id AS id, price_date AS a,
         CASE WHEN price_date < max(price_date) OVER (PARTITION BY product_id) THEN price_date + 13 END AS b
  FROM (SELECT DISTINCT product_id, price_date FROM price_updates)),
h AS (SELECT * FROM quotes
  UNION ALL SELECT 'silver.orders', order_id, effective_date, end_date FROM ({orders.SILVER_ORDERS_SQL})
  UNION ALL SELECT 'silver.customers', customer_id, effective_date, end_date FROM ({customers.SILVER_CUSTOMERS_SQL})),
span AS (SELECT t, id, min(a) AS lo, max(coalesce(b, a)) + 1 AS hi FROM h GROUP BY ALL HAVING count(*) > 1),
days AS (SELECT t, id, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d, hi FROM span),
n AS (SELECT days.t, days.id, d, any_value(hi) AS hi, count(h.a) AS c, max(d) OVER (PARTITION BY days.t, days.id) AS top
  FROM days LEFT JOIN h ON h.t = days.t AND h.id = days.id AND d >= h.a AND d <= coalesce(h.b, DATE '9999-01-01')
  GROUP BY days.t, days.id, d),
k AS (SELECT *, CASE WHEN c > 1 THEN 'overlap' WHEN c = 0 AND d < hi THEN 'gap' END AS kind FROM n),
r AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY t, id, kind ORDER BY d) AS INTEGER) AS g FROM k WHERE kind IS NOT NULL)
SELECT t, id, kind, min(d), CASE WHEN max(d) < max(top) THEN max(d) END FROM r GROUP BY t, id, kind, g
"""

_ROW = "(cust_name, email, address, country, segment)"
CUSTOMER_HASH_SYNC_SQL = f"""
WITH dates AS (SELECT snapshot_date AS d, row_number() OVER (ORDER BY snapshot_date) AS k
               FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)),
s AS (SELECT cust_id, k, {_ROW} AS r FROM customer_snapshots JOIN dates ON d = snapshot_date
      QUALIFY row_number() OVER (PARTITION BY cust_id, k ORDER BY _loaded_at DESC, cust_name DESC NULLS LAST,
        email DESC NULLS LAST, address DESC NULLS LAST, country DESC NULLS LAST, segment DESC NULLS LAST) = 1),
every AS (SELECT c.cust_id, dates.k, d, s.r, s.cust_id IS NOT NULL AS here
          FROM (SELECT DISTINCT cust_id FROM s) c CROSS JOIN dates LEFT JOIN s ON s.cust_id = c.cust_id AND s.k = dates.k),
marked AS (SELECT *, coalesce(lag(here) OVER w, FALSE) AS was, lag(r) OVER w AS old
           FROM every WINDOW w AS (PARTITION BY cust_id ORDER BY k))
SELECT cust_id, min(d) FILTER (here) AS first_seen,
       max(d) FILTER (here <> was OR here AND r IS DISTINCT FROM old) AS last_changed,
       count(*) FILTER (here <> was OR here AND r IS DISTINCT FROM old) AS change_count, NOT arg_max(here, k) AS is_deleted
FROM marked GROUP BY cust_id
"""

SILVER_ORDERS_RESTORE_SQL = (
    f"WITH loaded AS (SELECT * FROM order_feed WHERE _loaded_at <= TIMESTAMPTZ '{RESTORED_MOMENT}+00') "
    f"SELECT * FROM ({orders.SILVER_ORDERS_SQL.replace('order_feed', 'loaded')})")
