"""Gates, order items, stored price updates, raw schemas, the full load and the order history stream.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, spark_rows
from tierwright.operators import scd
from tierwright.plans import full_load, gates, order_items, orders, products, raw_schema
from tierwright.session import new_run_dir
from tierwright.streaming import changes, history


def day(text):
    return dt.date.fromisoformat(text)


def test_load_without_rows_or_with_an_empty_column_fails(spark):
    rows = [(1, day("2025-01-01"), D(5), "new", None, day("2025-01-01")),
            (None, day("2025-01-01"), D(5), "new", None, day("2025-01-01")),
            (None, day("2025-01-01"), None, "new", None, day("2025-01-03"))]
    feed = spark.createDataFrame(rows, "customer_id bigint, order_date date, order_amount decimal(10,2), "
                                       "status string, order_time_local timestamp_ntz, load_date date")
    types = {c: t for c, t in gates.LOAD_COLUMNS.items() if c != "order_time_local"}
    got = {r["load_date"]: tuple(r)[1:] for r in gates.judge_loads(feed, types).collect()}
    assert got == {day("2025-01-01"): (2, "", True), day("2025-01-02"): (0, "", False),
                   day("2025-01-03"): (1, "customer_id,order_amount", False)}
    with pytest.raises(ValueError, match="status: missing"):
        gates.judge_loads(feed.drop("status"))


def test_damaged_gold_table_fails_its_checks(spark):
    schema = "month_year date, customer_id bigint, total_amount decimal(15,2)"
    jan, feb = day("2025-01-01"), day("2025-02-01")
    source = spark.createDataFrame([(jan, D(30)), (feb, None)], "month_year date, total decimal(25,2)")
    good = spark.createDataFrame([(jan, 1, D(10)), (jan, 2, D(20)), (feb, 1, None)], schema)
    twice = good.unionByName(good.filter("customer_id = 2"))

    def check(table):
        return {c: (seen, ok) for c, seen, ok in gates.check_gold_table(table, "agg_monthly_sales", source)}
    assert check(good) == {"grain": (0, True), "totals": (0, True)}
    assert check(twice) == {"grain": (1, False), "totals": (1, False)}
    assert check(good.filter("customer_id = 2")) == {"grain": (0, True), "totals": (2, False)}
    people = spark.createDataFrame([], "customer_id bigint")
    assert gates.check_gold_table(people, "dim_customers", source)[1] == ("complete", None, False)


def test_order_lines_get_all_reasons(spark):
    lines = [(1, 1, 7, 1, D(2)), (1, 1, 7, 1, D(2)), (1, 2, 7, 1, D(2)), (1, 2, 7, 3, D(2)), (1, 3, 7, 1, D(2)),
             (1, 3, 7, 0, D(2)), (2, 1, None, 0, D(0)), (9, 1, 8, 1, D(2))]
    got = order_items.judge_items(
        spark.createDataFrame(lines, "order_id bigint, line_no int, product_id bigint, quantity int, "
                                     "unit_price decimal(10,2)"),
        spark.createDataFrame([(1,), (2,)], "order_id bigint"), spark.createDataFrame([(7,), (7,)], "product_id bigint"))
    assert {(r[0], r[1], r[3]): r["reasons"] for r in got.collect()} == {
        (1, 1, 1): [], (1, 2, 1): ["conflicting_lines"], (1, 2, 3): ["conflicting_lines"], (1, 3, 1): [],
        (1, 3, 0): ["quantity_not_positive"],
        (2, 1, 0): ["missing_product", "quantity_not_positive", "price_not_positive"],
        (9, 1, 1): ["unknown_product", "unknown_order"]}
    assert got.count() == 7


def test_price_update_equals_a_walk(spark):
    rng = random.Random(3)
    start = day("2025-01-01")
    stored = {p: (rng.randint(1, 3), rng.choice([None, 4]), start + dt.timedelta(rng.randint(0, 6)))
              for p in range(0, 40)}
    batch = [(p, rng.choice([None, 1, 2, 3]), start + dt.timedelta(rng.randint(0, 9)), rng.randint(0, 3))
             for p in range(20, 60) for _ in range(rng.randint(0, 5))]
    want = dict(stored)
    for p, price, on, at in sorted((r for r in batch if r[1] is not None), key=lambda r: (r[0], r[2], r[3], r[1])):
        if p not in want:
            want[p] = (price, None, on)
        elif on >= want[p][2] and price != want[p][0]:
            want[p] = (price, want[p][0], on)
    table = spark.createDataFrame([(p, *v) for p, v in stored.items()],
                                  "product_id bigint, current_price int, previous_price int, price_changed_date date")
    rows = spark.createDataFrame(batch, "product_id bigint, price int, price_date date, at int")

    def update(df):
        return scd.scd3_update(df, rows, "product_id", "price", "price_date", ["price_date", "at"],
                               **products.PRICE_COLUMNS)
    once = update(table)
    assert {r[0]: tuple(r)[1:] for r in once.collect()} == want
    assert spark_rows(update(once)) == spark_rows(once)


def test_raw_schema_history_finds_nested_and_changed_fields(spark):
    texts = [('{"a": 1, "b": {"c": "x"}}', 1), ('{"b": {"c": null}, "a": 2.5}', 2), ('{"A": true, "b": [1]}', 3),
             ('{"a": ', 3), ('[1]', 4)]
    rows = [("f", i, day(f"2025-01-0{d}"), t) for i, (t, d) in enumerate(texts)]
    feed = spark.createDataFrame(rows + rows[:1], "_source_file string, _row_number bigint, load_date date, raw_json string")
    got = {(r[0], r[1]): (r[2].day, r[3].day, r[4]) for r in raw_schema.schema_history(feed).collect()}
    assert got == {("a", "number"): (1, 2, 2), ("b", "object"): (1, 2, 2), ("b.c", "string"): (1, 1, 1),
                   ("b.c", "null"): (2, 2, 1), ("A", "boolean"): (3, 3, 1), ("b", "array"): (3, 3, 1),
                   ("", "invalid"): (3, 4, 2)}


def test_second_full_load_changes_nothing(spark):
    sources = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in full_load.SOURCES}
    warehouse = new_run_dir(spark, "full-load-test")
    first = {n: spark_rows(df) for n, df in full_load.run_full_load(sources, warehouse).items()}
    assert {n: spark_rows(df) for n, df in full_load.run_full_load(sources, warehouse).items()} == first
    assert spark.read.parquet(f"{warehouse}/bronze/order_feed").count() == sources["order_feed"].count()
    assert first["gold.fact_orders"] == spark_rows(orders.fact_orders_build(spark, data_dir("sf0.001")))
    assert first["gold.dim_customers"] == spark_rows(orders.dim_customers_build(spark, data_dir("sf0.001")))


def walk_history(events):
    """Versions of each order, one day at a time."""
    last = {}
    for order, ms, offset, op, amount in sorted(events, key=lambda e: (e[1], e[2])):
        last[order, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()] = (op, amount)
    versions = {}
    for (order, on), (op, amount) in sorted(last.items()):
        rows = versions.setdefault(order, [])
        is_open = bool(rows) and rows[-1][2] is None
        if op != "d" and is_open and rows[-1][0] == amount:
            continue
        if is_open:
            rows[-1][2] = on - dt.timedelta(1)
        if op != "d":
            rows.append([amount, on, None])
    return {(order, *row) for order, rows in versions.items() for row in rows}


def test_order_history_stream_equals_a_walk(spark):
    rng = random.Random(5)
    events = [(rng.randint(1, 12), 1735689600000 + rng.randint(0, 8 * 86400) * 1000, i, rng.choice("cuud"),
               rng.choice([None, 1, 2])) for i in range(150)]
    landing, base = new_run_dir(spark, "changes"), new_run_dir(spark, "history-test")
    bad = (999, b'{"op": "c", "after": {"order_id": 3}}')

    def land(part):
        rows = [("t", 0, e[2], None, json.dumps({
            "op": e[3], "ts_ms": e[1], "before": {"order_id": e[0]},
            "after": None if e[3] == "d" else {"order_id": e[0], "amount": e[4]}}).encode(), None) for e in part]
        rows.append(("t", 0, bad[0], None, bad[1], None))
        spark.createDataFrame(rows, changes.CHANGE_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    # late events, redeliveries and a restart
    for part in (events[:60], events[40:110], events[100:]):
        land(part)
        history.run_history_stream(changes.read_change_stream(spark, landing), base, base + "/checkpoint")
        seen = events[:part[-1][2] + 1]
        got = {(r["order_id"], None if r["order_amount"] is None else int(r["order_amount"]), r["effective_date"],
                r["end_date"]) for r in history.order_history(spark, base).collect()}
        assert got == walk_history(seen)
    assert {r["reason"] for r in spark.read.parquet(f"{base}/rejects").collect()} == {"missing_ts_ms"}
    # a replayed batch leaves the table as it was
    before = spark_rows(history.order_history(spark, base))
    history.history_batch(base)(spark.read.parquet(landing), 2)
    assert spark_rows(history.order_history(spark, base)) == before


def test_topic_messages_become_change_records(spark):
    sent = spark.createDataFrame([(b"1", b"{}", "orders", 2, 5, dt.datetime(2025, 1, 1), 0)],
                                 "key binary, value binary, topic string, partition int, offset bigint, "
                                 "timestamp timestamp, timestampType int")
    got = changes.topic_records(sent)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in changes.CHANGE_RECORD_SCHEMA]
    assert got.select(F.struct("partition_id", "record_offset")).first()[0] == (2, 5)
