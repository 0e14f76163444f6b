"""Gates between the layers: what fails its checks does not reach the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.functions.columns import month_start
from tierwright.operators import gold
from tierwright.operators.scd import scd2_current
from tierwright.operators.silver_orders import SILVER_COLUMNS, merge_loads
from tierwright.plans.orders import current_customers, discount_rates, order_feed, silver_orders
from tierwright.session import new_run_dir
from tierwright.sources.files import persisted, publish, release, stage

#: Columns that a day's order load must fill in at least one row, with their types.
LOAD_COLUMNS = {"customer_id": "bigint", "order_date": "date", "order_amount": "decimal(10,2)",
                "status": "string", "order_time_local": "timestamp_ntz"}


def require_types(df: DataFrame, types: dict[str, str]) -> None:
    """Raise when a column is missing or has another type; only the schema is read."""
    found = {f.name: f.dataType.simpleString() for f in df.schema}
    wrong = [f"{c}: {found.get(c, 'missing')}, not {t}" for c, t in types.items() if found.get(c) != t]
    if wrong:
        raise ValueError("unexpected schema: " + "; ".join(wrong))


def judge_loads(feed: DataFrame, columns: dict[str, str] = LOAD_COLUMNS) -> DataFrame:
    """One verdict for each calendar day from the first load to the last.

    A day passes when it has rows and none of ``columns`` is NULL in all of them.
    """
    require_types(feed, columns)
    empty = [F.when(F.count(c) == 0, F.lit(c)) for c in columns]
    loads = feed.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"),
                                          F.concat_ws(",", *empty).alias("null_columns"))
    days = feed.agg(F.explode(F.sequence(F.min("load_date"), F.max("load_date"))).alias("load_date"))
    return (days.join(loads, "load_date", "left")
            .select("load_date", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                    F.coalesce("null_columns", F.lit("")).alias("null_columns"))
            .withColumn("passed", (F.col("row_count") > 0) & (F.col("null_columns") == "")))


def bronze_load_gate(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Let only sound daily order loads go on to silver.

    Writes the verdicts, an alert for each failed day, and silver orders from the
    loads that passed. Failed loads stay in bronze.
    """
    base = target or new_run_dir(spark, "bronze-gate")
    feed = order_feed(spark, source_dir)
    judge_loads(feed).write.parquet(f"{base}/audit/load_verdicts")
    verdicts = spark.read.parquet(f"{base}/audit/load_verdicts")
    verdicts.filter(~F.col("passed")).withColumn("severity", F.lit("critical")) \
        .write.parquet(f"{base}/audit/load_alerts")
    # bounded: one row a day
    sound = F.broadcast(verdicts.filter("passed").select("load_date"))
    publish(merge_loads(feed.join(sound, "load_date", "left_semi")).select(*SILVER_COLUMNS),
            f"{base}/silver/orders")
    return verdicts


#: Each gold table's key, the amount that must add up to silver, and whether its cells must be filled.
GOLD_CHECKS = {
    "fact_orders": (["order_id"], "order_amount", True),
    "dim_customers": (["customer_id"], None, True),
    "agg_monthly_sales": (["month_year", "customer_id"], "total_amount", False),
}
MIN_COMPLETE = 0.995


def month_totals(df: DataFrame, amount: str) -> DataFrame:
    return df.groupBy("month_year").agg(F.sum(amount).cast("decimal(25,2)").alias("total"))


def differing_months(table: DataFrame, source: DataFrame) -> int:
    """Months whose totals differ (NULL equal to NULL) or that only one side has."""
    sides = table.withColumn("_side", F.lit(0)).unionByName(source.withColumn("_side", F.lit(1)))
    total = [F.max(F.when(F.col("_side") == i, F.col("total"))) for i in (0, 1)]
    found = sides.groupBy("month_year").agg((F.count(F.lit(1)) == 2).alias("both"),
                                            total[0].eqNullSafe(total[1]).alias("equal"))
    return found.filter(~(F.col("both") & F.col("equal"))).count()


def check_gold_table(table: DataFrame, name: str, source: DataFrame) -> list[tuple[str, float | None, bool]]:
    """(check, observed, passed) of a stored gold table; ``source`` has silver's totals by month."""
    keys, amount, filled = GOLD_CHECKS[name]
    extra = table.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]
    results = [("grain", float(extra), extra == 0)]
    if filled:
        cells = sum((F.count(c) for c in table.columns), F.lit(0))
        share = table.agg(F.try_divide(cells.cast("double"), F.count(F.lit(1)) * len(table.columns))).first()[0]
        results.append(("complete", share, share is not None and share > MIN_COMPLETE))
    if amount:
        months = differing_months(month_totals(table, amount), source)
        results.append(("totals", float(months), months == 0))
    return results


def gold_publish_gate(spark: SparkSession, source_dir: str, target: str | None = None,
                      built_through: tuple[str, ...] = ("2025-05-31", "2025-06-30")) -> DataFrame:
    """Publish gold tables only when what is stored agrees with silver.

    For each date the three tables are built from the orders loaded up to then,
    written as versions that no reader sees, and checked against current silver
    orders after all loads. A version that passes is released as it is; otherwise
    the previous one stays and an alert is written.
    """
    base = target or new_run_dir(spark, "gold-gate")
    latest = scd2_current(silver_orders(spark, source_dir))
    source = persisted(month_totals(latest.withColumn("month_year", month_start("order_date")),
                                    "order_amount"), "silver-totals")
    rates = discount_rates(spark, source_dir)
    customers = persisted(current_customers(spark, source_dir), "gate-customers")
    rows = []
    for day in built_through:
        orders = persisted(scd2_current(silver_orders(spark, source_dir, through=day)), "gate-orders")
        for name, built in (("fact_orders", gold.fact_orders(orders, rates)),
                            ("dim_customers", gold.dim_customers(customers, orders)),
                            ("agg_monthly_sales", gold.monthly_sales(orders))):
            root = f"{base}/gold/{name}"
            version = stage(built, root)
            results = check_gold_table(spark.read.parquet(version), name, source)
            good = all(passed for _, _, passed in results)
            if good:
                release(spark, root, version)
            rows += [(day, name, *r, good) for r in results]
    found = spark.createDataFrame(rows, "built_through string, table_name string, check string, "
                                        "observed double, passed boolean, publish boolean") \
        .withColumn("built_through", F.col("built_through").cast("date"))
    found.filter(~F.col("passed")).write.parquet(f"{base}/audit/gold_alerts")
    return found


# DuckDB statement of the load verdicts, used as an independent check.
BRONZE_LOAD_GATE_SQL = """
WITH d AS (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
           FROM order_feed),
c AS (SELECT load_date, count(*) AS n, concat_ws(',',
        CASE WHEN count(customer_id) = 0 THEN 'customer_id' END,
        CASE WHEN count(order_date) = 0 THEN 'order_date' END,
        CASE WHEN count(order_amount) = 0 THEN 'order_amount' END,
        CASE WHEN count(status) = 0 THEN 'status' END,
        CASE WHEN count(order_time_local) = 0 THEN 'order_time_local' END) AS nulls
      FROM order_feed GROUP BY load_date)
SELECT load_date, coalesce(n, 0), coalesce(nulls, ''), coalesce(nulls = '', false)
FROM d LEFT JOIN c USING (load_date)
"""
