"""Worked examples and edge cases of the operators, on small rows built here."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tierwright.functions.columns import local_to_utc, mask_email
from tierwright.operators import cdc, reconcile
from tierwright.operators import quality as q
from tierwright.operators.scd import scd1_upsert, scd2_as_of, scd2_fold, scd3_from_feed
from tierwright.operators.silver_orders import SILVER_COLUMNS, merge_loads

d = dt.date.fromisoformat


def ts(s):
    return dt.datetime.fromisoformat(s)


CUSTOMER = "customer_id bigint, name string, address string, snap date"


def test_scd2_address_change_closes_and_opens(spark):
    rows = spark.createDataFrame([(123, "John", "123 Old St", d("2024-01-01")),
                                  (123, "John", "456 New St", d("2025-10-16"))], CUSTOMER)
    out = scd2_fold(rows, ["customer_id"], ["address"], ["name", "address"], "snap")
    got = sorted((r.address, r.effective_date, r.end_date, r.is_current) for r in out.collect())
    assert got == [("123 Old St", d("2024-01-01"), d("2025-10-15"), False),
                   ("456 New St", d("2025-10-16"), None, True)]
    hist = out.drop("_old", "_closed_by")
    assert [r.address for r in scd2_as_of(hist, "2025-10-15").collect()] == ["123 Old St"]
    assert [r.address for r in scd2_as_of(hist, "2025-10-16").collect()] == ["456 New St"]


def test_scd2_tracks_changes_to_and_from_null_and_ignores_repeats(spark):
    rows = spark.createDataFrame([(1, "a", "x", d("2025-01-01")), (1, "a", None, d("2025-01-02")),
                                  (1, "b", None, d("2025-01-03")), (1, "b", "x", d("2025-01-04"))],
                                 CUSTOMER)
    out = scd2_fold(rows, ["customer_id"], ["address"], ["name", "address"], "snap")
    got = sorted((r.effective_date, r.address) for r in out.collect())
    assert got == [(d("2025-01-01"), "x"), (d("2025-01-02"), None), (d("2025-01-04"), "x")]


FEED = ("order_id bigint, customer_id bigint, order_date date, order_amount decimal(10,2), "
        "status string, updated_at timestamp, _loaded_at timestamp, _source_file string, "
        "_row_number bigint, load_date date")


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def _line(oid, amt, load, loaded, row=1, cust=7, od="2025-01-01", status="pending"):
    return (oid, cust, d(od) if od else None, None if amt is None else D(amt), status,
            ts(loaded), ts(loaded), f"f-{load}", row, d(load))


def test_daily_merge_equals_backfill_and_replay_changes_nothing(spark):
    lines = [_line(1, "10.00", "2025-01-01", "2025-01-01 02:00:00"),
             _line(1, "10.00", "2025-01-02", "2025-01-02 02:00:00"),   # resend: no version
             _line(1, "12.00", "2025-01-03", "2025-01-03 02:00:00"),
             _line(1, "15.00", "2025-01-03", "2025-01-03 03:00:00", 2),  # same-day correction wins
             _line(2, None, "2025-01-01", "2025-01-01 02:00:00"),       # NULL amount is valid
             _line(2, "5.00", "2025-01-02", "2025-01-02 02:00:00"),
             _line(3, "-1.00", "2025-01-02", "2025-01-02 02:00:00"),    # rejected
             _line(4, "9.00", "2025-01-03", "2025-01-03 02:00:00", od="2030-01-01")]  # future date
    feed = _feed(spark, lines)
    full = merge_loads(feed).select(*SILVER_COLUMNS)
    step = None
    for day in ["2025-01-01", "2025-01-02", "2025-01-03"]:
        batch = feed.filter(F.col("load_date") == d(day))
        merged = merge_loads(batch, step).select(*SILVER_COLUMNS)
        step = spark.createDataFrame(merged.collect(), merged.schema)
    assert spark_rows(full) == spark_rows(step)
    by_key = {(r.order_id, r.effective_date): r for r in full.collect()}
    assert by_key[(1, d("2025-01-03"))].order_amount == D("15.00")
    assert by_key[(1, d("2025-01-01"))].end_date == d("2025-01-02")
    assert by_key[(1, d("2025-01-03"))].created_at == ts("2025-01-03 03:00:00")
    assert by_key[(1, d("2025-01-01"))].updated_at == ts("2025-01-03 03:00:00")
    assert (2, d("2025-01-02")) in by_key and 3 not in {k[0] for k in by_key} and 4 not in {
        k[0] for k in by_key}
    replay = merge_loads(feed.filter(F.col("load_date") == d("2025-01-03")), step) \
        .select(*SILVER_COLUMNS)
    assert spark_rows(replay) == spark_rows(step)


def test_scd3_worked_example_and_repeat(spark):
    schema = "product_id bigint, price decimal(10,2), price_date date, _loaded_at timestamp"
    rows = [(999, D("89.99"), d("2025-01-01"), ts("2025-01-01 01:00:00")),
            (999, D("99.99"), d("2025-02-01"), ts("2025-02-01 01:00:00")),
            (999, D("79.99"), d("2025-03-01"), ts("2025-03-01 01:00:00")),
            (999, D("79.99"), d("2025-03-05"), ts("2025-03-05 01:00:00")),
            (5, None, d("2025-01-01"), ts("2025-01-01 01:00:00")),
            (6, D("1.00"), d("2025-01-01"), ts("2025-01-01 01:00:00"))]
    out = {r.product_id: r for r in scd3_from_feed(
        spark.createDataFrame(rows, schema), "product_id", "price", "price_date",
        ["price_date", "_loaded_at"]).collect()}
    assert (out[999].current_value, out[999].previous_value, out[999].changed_date) == (
        D("79.99"), D("99.99"), d("2025-03-01"))
    assert (out[6].current_value, out[6].previous_value) == (D("1.00"), None)
    assert 5 not in out


def test_scd1_upsert_is_idempotent(spark):
    schema = "customer_id bigint, email string"
    target = spark.createDataFrame([(123, "john@old.com"), (7, "x@y")], schema)
    source = spark.createDataFrame([(123, "john@new.com")], schema)
    once = scd1_upsert(target, source, ["customer_id"])
    twice = scd1_upsert(once, source, ["customer_id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(7, "x@y"), (123, "john@new.com")]


def test_mask_email_by_role(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([("john@example.com",), ("noatsign",), (None,), ("a@b@c",)], "e string")
    bi = [r[0] for r in df.select(mask_email("e", F.lit("BI_USER"))).collect()]
    admin = [r[0] for r in df.select(mask_email("e", F.lit("SYSADMIN"))).collect()]
    assert bi == ["MASKED: jo****@example.com", "MASKED: no****@", None, "MASKED: a@****@b"]
    assert admin == ["john@example.com", "noatsign", None, "a@b@c"]


def test_change_event_parse_worked_example(spark):
    value = ('{"before": {"order_id": 123, "amount": 100}, "after": {"order_id": 123, '
             '"amount": 150}, "op": "u", "ts_ms": 1677345600000}')
    recs = spark.createDataFrame(
        [("t", 0, 1, bytearray(value, "utf-8")), ("t", 0, 2, None),
         ("t", 0, 3, bytearray('{"op": "u", "after": {"order_id": 1', "utf-8")),
         ("t", 0, 4, bytearray('{"op": "r", "after": {"order_id": 2}, "ts_ms": 1}', "utf-8"))],
        "topic string, partition_id int, record_offset bigint, record_value binary")
    out = {r.record_offset: r for r in cdc.parse_changes(recs).withColumn(
        "t", F.timestamp_millis("ts_ms")).collect()}
    assert out[1].kind == "valid" and out[1].after.amount == D("150.00")
    assert out[1].t == ts("2023-02-25 17:20:00") and out[1].order_id == 123
    assert (out[2].kind, out[2].reason) == ("tombstone", None)
    assert (out[3].kind, out[3].reason) == ("reject", "bad_json")
    assert (out[4].kind, out[4].reason) == ("reject", "unknown_op")


def test_apply_changes_last_event_wins_and_late_update_does_not_revive(spark):
    target = spark.createDataFrame([(1, 10), (2, 20)], "order_id bigint, amount bigint")
    ev = spark.createDataFrame(
        [(1, "d", 5, 0, 1, None), (1, "u", 3, 0, 2, (1, 11)), (3, "c", 1, 0, 3, (3, 30)),
         (2, "u", 1, 0, 4, (2, 21))],
        "order_id bigint, op string, ts_ms bigint, partition_id int, record_offset bigint, "
        "after struct<order_id:bigint, amount:bigint>")
    out = sorted(cdc.apply_changes(target, ev, "order_id", {"amount": "amount"}).collect())
    assert out == [(2, 21), (3, 30)]


def test_table_changes_round_trip(spark):
    schema = "k bigint, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "y", "z"), (3, "q", "q")], schema)
    new = spark.createDataFrame([(1, "x", "now"), (3, "q", "q"), (4, None, None)], schema)
    ch = cdc.table_changes(old, new, ["k"], ["a", "b"])
    got = {r.k: (r.action, r.is_update) for r in ch.collect()}
    assert got == {1: ("UPDATE", True), 2: ("DELETE", False), 4: ("INSERT", False)}
    applied = (old.join(ch.select("k"), "k", "left_anti")
               .unionByName(ch.filter(F.col("action") != "DELETE").select("k", "a", "b")))
    assert sorted(applied.collect()) == sorted(new.collect())


def test_row_count_ratio_boundary(spark):
    days = [(d("2025-01-01"),)] * 10500 + [(d("2025-01-02"),)] * 8400 + [(d("2025-01-03"),)] * 6719
    out = {r.load_date: r for r in q.row_count_by_day(
        spark.createDataFrame(days, "load_date date"), "load_date").collect()}
    assert out[d("2025-01-01")].passed and out[d("2025-01-01")].observed is None
    assert out[d("2025-01-02")].passed and out[d("2025-01-02")].observed == 0.8
    assert not out[d("2025-01-03")].passed


def test_reconcile_counts_tolerance_is_strict(spark):
    a = spark.range(1000).toDF("x")
    assert reconcile.reconcile_counts(a, spark.range(901).toDF("x")).first().passed
    assert not reconcile.reconcile_counts(a, spark.range(900).toDF("x")).first().passed


def test_reconcile_hashes_keeps_null_positions_apart(spark):
    schema = "a string, b string"
    legacy = spark.createDataFrame([("x", None), ("x", "y")], schema)
    migrated = spark.createDataFrame([(None, "x"), ("x", "y"), ("x", "y")], schema)
    out = spark_rows(reconcile.reconcile_hashes(legacy, migrated, ["a", "b"]))
    assert out == Counter([("x", None, 1, 0), (None, "x", 0, 1), ("x", "y", 1, 2)])


def test_local_time_to_utc_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 15, 12, 0), "Europe/Lisbon"), (dt.datetime(2025, 7, 15, 12, 0),
                                                              "Europe/Lisbon"),
         (dt.datetime(2025, 7, 15, 12, 0), "America/Sao_Paulo"), (None, "UTC")],
        "t timestamp_ntz, tz string")
    got = [r[0] for r in df.select(local_to_utc("t", "tz")).collect()]
    assert got == [ts("2025-01-15 12:00:00"), ts("2025-07-15 11:00:00"), ts("2025-07-15 15:00:00"),
                   None]


def test_latency_percentile_is_within_rank_tolerance(spark):
    import random
    rnd = random.Random(3)
    lat = [rnd.expovariate(1 / 20.0) for _ in range(5000)]
    base = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(int(base.timestamp() * 1000) - int(x * 1000), base.replace(tzinfo=None)) for x in lat]
    out = q.latency_p99(spark.createDataFrame(rows, "ts_ms bigint, arrived timestamp"),
                        "ts_ms", "arrived").first()
    exact = sorted(int(x * 1000) / 1000 for x in lat)
    rank = exact.index(min(exact, key=lambda v: abs(v - out.p99_seconds)))
    want = next(i for i, v in enumerate(exact) if (i + 1) >= 0.99 * len(exact))
    assert abs(rank - want) <= 0.001 * len(exact) + 1


@pytest.mark.parametrize("empty", [True, False])
def test_completeness_fails_on_empty_table(spark, empty):
    rows = [] if empty else [(1,), (None,)]
    df = spark.createDataFrame(rows, "x bigint")
    res = q.run_checks(df, [q.completeness("x", 0.5), q.populated(["x"])])
    assert [r.passed for r in res] == ([False, False] if empty else [True, True])
