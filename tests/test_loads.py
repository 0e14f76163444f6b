"""Loads that arrive late, stop midway or empty a month end like a full rebuild.

The order rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, spark_rows
from tierwright.operators import gold
from tierwright.operators import quality as q
from tierwright.operators.scd import scd2_current
from tierwright.operators.silver_orders import merge_loads
from tierwright.plans import orders
from tierwright.session import new_run_dir
from tierwright.sources.files import publish, publish_partitions, read_published

FEED = ("order_id bigint, customer_id bigint, order_date date, order_amount decimal(10,2), status string, "
        "updated_at timestamp, _loaded_at timestamp, _source_system string, _source_file string, "
        "_row_number bigint, load_date date")


def feed_rows(spark, *rows):
    """(order, customer, order date, amount, load day, file, hour of the load)"""
    out = []
    for i, (order, customer, day, amount, load, file, hour) in enumerate(rows):
        at = dt.datetime.fromisoformat(f"{load}T{hour:02}:00:00+00:00")
        out.append((order, customer, dt.date.fromisoformat(day), amount, "pending", at, at, "shop", file, i,
                    dt.date.fromisoformat(load)))
    return spark.createDataFrame(out, FEED)


def rates(spark):
    return spark.createDataFrame([(7, 0.1, dt.datetime(2025, 1, 1))],
                                 "customer_id bigint, discount_pct double, updated_at timestamp") \
        .withColumn("discount_pct", F.col("discount_pct").cast("decimal(5,4)"))


@pytest.fixture
def landed(spark):
    from decimal import Decimal as D
    first = [(1, 7, "2025-01-05", D(10), "2025-01-06", "a", 1), (2, 8, "2025-01-05", D(20), "2025-01-06", "a", 1),
             (1, 7, "2025-01-05", D(15), "2025-01-07", "b", 1), (4, 9, "2025-01-07", D(5), "2025-01-08", "c", 1)]
    # a second file of a loaded day: a new order, a correction that undoes a change, a rejected row
    second = [(3, 7, "2025-01-06", D(30), "2025-01-07", "d", 4), (1, 7, "2025-01-05", D(10), "2025-01-07", "d", 4),
              (2, 8, "2025-01-05", D(-1), "2025-01-06", "e", 5)]
    return feed_rows(spark, *first), feed_rows(spark, *first, *second)


def test_month_that_its_last_order_left_is_emptied(spark):
    from decimal import Decimal as D
    old = merge_loads(feed_rows(spark, (1, 7, "2025-01-05", D(10), "2025-01-06", "a", 1),
                                (2, 7, "2025-02-05", D(10), "2025-02-06", "a", 1)))
    new = merge_loads(feed_rows(spark, (1, 7, "2025-02-03", D(12), "2025-02-07", "b", 1)))
    final = scd2_current(old).filter("order_id = 2").unionByName(new)
    pct = gold.customer_rates(rates(spark))
    root = new_run_dir(spark, "month-test")
    publish_partitions(gold.fact_orders(old, pct), root + "/fact", "month_year")
    assert spark_rows(orders.refresh_fact_table(root + "/fact", new, pct)) == spark_rows(
        gold.fact_orders(final, pct))
    publish_partitions(gold.monthly_sales(old), root + "/month", "month_year")
    touched = old.unionByName(new).select(F.trunc("order_date", "MM").alias("month_year"), "customer_id")
    assert spark_rows(orders.refresh_monthly_table(root + "/month", final, touched)) == spark_rows(
        gold.monthly_sales(final))


def test_published_table_survives_a_failed_write(spark):
    root = new_run_dir(spark, "publish-test")
    publish(spark.range(3), root)
    with pytest.raises(Exception):
        publish(spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("id")), root)
    assert read_published(spark, root).count() == 3
    publish(spark.range(5), root)
    assert read_published(spark, root).count() == 5


def test_large_customer_is_split_in_the_join(spark):
    keep = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionFactor",
        "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(keep, ("-1", "2k", "2k", "1.1", "-1", "false")):
            spark.conf.set(k, v)
        joined = orders.current_orders_with_customers(spark, data_dir("sf0.1"))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in keep.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_missing_parent_counts_rows_and_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k bigint")
    bad = q.missing_parent(child, spark.createDataFrame([(1,)], "k bigint"), "k")
    assert q.foreign_key_summary(bad, "k") == (3, 1, [2])
