"""Stored tables that streams keep up to date, on made-up change records with late, repeated and broken ones."""

import json
import random

import pytest

from helpers import spark_rows
from tierwright.plans import streams
from tierwright.session import new_run_dir
from tierwright.streaming import changes, totals
from tierwright.streaming.buckets import BucketTable


def walk_totals(events):
    """Totals after all events, from each order's last one."""
    last = {}
    for order, at, offset, op, customer, amount in events:
        last[order] = max(last.get(order, (0, 0)), (at, offset, op, customer, amount), key=lambda e: e[:2])
    found = {}
    for _, _, op, customer, amount in last.values():
        if op != "d":
            count, amounts = found.setdefault(customer, (0, []))
            found[customer] = (count + 1, amounts + [amount] * (amount is not None))
    return {(c, n, sum(a) if a else None) for c, (n, a) in found.items()}


def test_customer_totals_equal_a_walk(spark):
    rng = random.Random(9)
    events = [(rng.randint(1, 40), 1735689600000 + rng.randint(0, 90), i, rng.choice("cuud"),
               rng.choice([None, 1, 2, 3, 4]), rng.choice([None, None, 5, 7])) for i in range(240)]
    landing, base = new_run_dir(spark, "changes"), new_run_dir(spark, "totals-test")

    def land(part):
        rows = [("t", 0, e[2], None, json.dumps({
            "op": e[3], "ts_ms": e[1], "before": {"order_id": e[0]},
            "after": None if e[3] == "d" else {"order_id": e[0], "customer_id": e[4], "amount": e[5]}}).encode(), None)
            for e in part]
        rows += [("t", 1, 0, None, b'{"op": "c", "ts_ms": 5}', None), ("t", 1, 1, None, b"{", None), ("t", 1, 2, None, None, None)]
        spark.createDataFrame(rows, changes.CHANGE_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    for part in (events[:20], events[10:150], events[120:]):
        land(part)
        totals.run_totals_stream(changes.read_change_stream(spark, landing), base, base + "/checkpoint")
        got = {(r[0], r[1], None if r[2] is None else int(r[2])) for r in totals.customer_totals(spark, base).collect()}
        assert got == walk_totals(events[:part[-1][2] + 1])
    assert {(r.record_offset, r.reason) for r in spark.read.parquet(f"{base}/rejects").collect()} == {
        (0, "missing_order_id"), (1, "bad_json")}
    before = spark_rows(totals.customer_totals(spark, base))
    totals.totals_batch(base)(spark.read.parquet(landing), 2)
    assert spark_rows(totals.customer_totals(spark, base)) == before


def test_batch_rewrites_only_its_buckets_and_can_be_replayed(spark):
    table = BucketTable(new_run_dir(spark, "buckets"), "k", "k bigint, v string", buckets=4)

    def rows(*given):
        return spark.createDataFrame(given, "k bigint, v string")

    def upsert(batch_id, new):
        old = table.read_before(batch_id, new).join(new, "k", "left_anti")
        table.write(batch_id, old.unionByName(new))

    def files():
        return {r[0] for r in spark.read.parquet(table.root).selectExpr("_metadata.file_path").distinct().collect()}
    upsert(0, rows(*[(k, "a") for k in range(50)]))
    first = files()
    upsert(1, rows((7, "b")))
    assert first < files() and len(files()) == len(first) + 1
    upsert(2, rows((7, "c")))
    for _ in range(2):
        assert dict(table.read(spark).collect()) == {k: "c" if k == 7 else "a" for k in range(50)}
        assert len(files()) == len(first) + 1
        upsert(2, rows((7, "c")))
    upsert(3, rows())
    assert table.read(spark).count() == 50


@pytest.mark.parametrize("job, columns, want", [
    (streams.change_stream_dedup, ["order_id", "record_offset"], {(1, 0), (1, 1), (2, 2)}),
    (streams.order_change_capture_stream, ["record_offset", "op"], {(0, "c"), (1, "u"), (2, "c")}),
    (streams.order_state_from_stream, ["order_id", "customer_id"], {(1, 8), (2, 8)}),
    (streams.order_scd2_stream, ["order_id", "customer_id"], {(1, 8), (2, 8)}),
    (streams.customer_totals_stream, ["customer_id", "order_count"], {(8, 2)}),
])
def test_change_table_of_several_files_is_read_whole(spark, job, columns, want):
    source = new_run_dir(spark, "change-table")
    for offset, (order, op, customer) in enumerate([(1, "c", 7), (1, "u", 8), (2, "c", 8)]):
        value = {"op": op, "ts_ms": 1735689600000 + offset, "after": {"order_id": order, "customer_id": customer, "amount": offset}}
        spark.createDataFrame([("t", 0, offset, None, json.dumps(value).encode(), None)], changes.CHANGE_RECORD_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{source}/order_changes.parquet")
    assert {tuple(r) for r in job(spark, source).select(*columns).collect()} == want
