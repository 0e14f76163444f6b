"""Jobs without a DuckDB statement: laws against batch equivalents, round
trips through sinks, brute-force checks and plan shape."""

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from helpers import data_dir, spark_rows
from tierwright.plans import landing, quality
from tierwright.sources.tables import read_table

SF = "sf0.01"


def test_clustered_write_keeps_every_row(spark):
    src = data_dir(SF)
    got = landing.clustered_bronze_write(spark, src)
    assert spark_rows(got) == spark_rows(read_table(spark, src, "order_feed"))


def test_row_count_check_brute_force(spark):
    src = data_dir("odd")
    got = {r.load_date: r for r in quality.row_count_check(spark, src).collect()}
    counts = Counter(r[0] for r in read_table(spark, src, "order_feed").select("load_date").collect())
    for day, n in counts.items():
        base = counts.get(day - pd.Timedelta(days=1).to_pytimedelta(), 0)
        r = got[day]
        assert r.row_count == n
        assert r.passed == (base == 0 or n / base >= 0.8)


def test_conform_flags_unconvertible_amounts(spark):
    src = data_dir(SF)
    out = landing.conform_raw_orders(spark, src)
    raw = read_table(spark, src, "order_feed").select("_source_file", "_row_number", "raw_json")
    j = out.join(raw.distinct(), ["_source_file", "_row_number"])
    na = j.filter(F.col("raw_json").contains('"order_amount": "N/A"'))
    assert na.count() > 0
    assert na.filter(~F.col("failed_fields").contains("order_amount")).count() == 0
    assert j.filter(F.col("raw_json").contains('"order_amount": null')
                    & F.col("failed_fields").contains("order_amount")).count() == 0


def test_partition_filter_reaches_the_scan(spark):
    plan = landing.recent_partitions_scan(spark, data_dir(SF))._jdf.queryExecution() \
        .executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "GreaterThan" in pushed and "load_date" in pushed
