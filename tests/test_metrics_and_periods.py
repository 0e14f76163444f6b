"""Loads that measure themselves, versions by date and latency over periods, against plain Python."""

import datetime as dt
import math
import random

from helpers import data_dir, diff, duck, duck_rows, spark_rows
from tierwright.operators.as_of import join_latest_version
from tierwright.plans import latency, load_metrics
from tierwright.session import new_run_dir

DAY = dt.date(2025, 1, 1)


def on(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_latest_version_equals_a_search_of_all_versions(spark):
    rng = random.Random(2)
    versions = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(30)]), rng.randint(0, 3), rng.choice([None, 5, 6]))
                for _ in range(60)]
    versions += versions[:5]
    rows = [(i, rng.choice([1, 1, 1, 2, 4, None]), rng.choice([None, *range(40)])) for i in range(200)]
    rows += rows[:3]

    def valid(key, day):
        begun = [(d, n, v is not None, v or 0) for k, d, n, v in versions if None not in (k, d, key, day) and k == key and d <= day]
        d, _, known, v = max(begun, default=(None, 0, False, 0))
        return (v if known else None), on(d)
    got = join_latest_version(
        spark.createDataFrame([(i, k, on(d)) for i, k, d in rows], "id int, k int, at date"),
        spark.createDataFrame([(k, on(d), n, v) for k, d, n, v in versions], "k int, since date, n int, v int"),
        "k", "at", "since", ["v"], ["n"])
    want = sorted((i, k or 0, *map(str, valid(k, d))) for i, k, d in rows)
    assert sorted((r.id, r.k or 0, str(r.v), str(r.since)) for r in got.collect()) == want


def test_metrics_of_order_loads_equal_a_second_scan(spark):
    scale, root = "odd", new_run_dir(spark, "observed-test")
    out = load_metrics.bronze_load_metrics(spark, data_dir(scale), root)
    got = spark_rows(out.where("table_name = 'bronze.orders_raw'")
                     .select("load_day", "total_rows", "null_pct", "validation_passed"))
    want = duck_rows(duck(data_dir(scale)), load_metrics.ORDER_LOAD_METRICS_SQL)
    assert got == want, diff(got, want)
    for source, table, _ in load_metrics.FEEDS:
        feed = spark.read.parquet(f"{data_dir(scale)}/{source}.parquet")
        loaded = load_metrics.read_loaded(spark, table, root)
        assert loaded.exceptAll(feed).isEmpty() and loaded.count() == feed.count()


def test_a_load_is_measured_once(spark):
    root = new_run_dir(spark, "observed-test")
    first = spark.createDataFrame([(on(0), 1, None), (on(0), 1, "x"), (on(1), None, "y")], "d date, `a.b` int, c string")
    load_metrics.load_feed(first, "t", "d", root)
    load_metrics.load_feed(first.union(spark.createDataFrame([(on(2), 3, "z")], first.schema)), "t", "d", root)
    rows = {r.load_day: r for r in spark.read.parquet(f"{root}/audit").collect()}
    assert [(rows[on(i)].total_rows, rows[on(i)].validation_passed) for i in range(3)] == [(2, False), (1, False), (1, True)]
    assert rows[on(0)].null_pct_by_column == {"d": 0.0, "a.b": 0.0, "c": 0.5} and math.isclose(rows[on(0)].null_pct, 1 / 6)
    assert load_metrics.read_loaded(spark, "t", root).count() == 4


def test_period_percentiles_from_daily_summaries(spark):
    rng = random.Random(3)
    events = [(dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=d), rng.choice([1.0, 2.5, rng.expovariate(0.1)]))
              for d in (0, 1, 2, 5, 40) for _ in range(rng.randint(1, 3000))]
    df = spark.createDataFrame(events, "at timestamp, seconds double")
    store = new_run_dir(spark, "latency-test")
    latency.summarise_days(df, "at", "seconds", store, before=on(2))
    latency.summarise_days(df, "at", "seconds", store)
    for days in (1, 3, 30):
        got = {r.day: r for r in latency.latency_trend(spark.read.parquet(store), days).collect()}
        assert set(got) == {on(d) for d in (0, 1, 2, 5, 40)}
        for day, row in got.items():
            own = sorted(s for t, s in events if day - dt.timedelta(days=days) < t.date() <= day)
            assert row.events == len(own) and row.passed == (row.p99_seconds < 60)
            for share, value in ((0.5, row.p50_seconds), (0.99, row.p99_seconds)):
                rank, off = math.ceil(share * len(own)), 0.001 * len(own)
                assert own.index(value) + 1 - off <= rank <= len(own) - own[::-1].index(value) + off
