"""Coverage of histories, hashes of extracts, retention by partition and shared mapping targets, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import counted, spark_rows
from tierwright.operators.cdc import sync_hashes
from tierwright.operators.scd import coverage_faults
from tierwright.plans import mappings, retention
from tierwright.session import new_run_dir

DAY = dt.date(2025, 1, 1)


def on(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_faults_equal_a_count_of_each_day(spark):
    rng = random.Random(4)
    rows = []
    for key in range(40):
        for _ in range(rng.randint(1, 5)):
            a = rng.randint(0, 20)
            rows.append((key, a, rng.choice([None, a + rng.randint(-1, 8), a + rng.randint(0, 8)])))
    rows += [(99, None, 4), (99, 2, 4), (99, 5, None)]
    want = set()
    for key in {r[0] for r in rows}:
        own = [(a, 60 if b is None else b, b) for k, a, b in rows if k == key and a is not None]
        count = [sum(a <= d <= b for a, b, _ in own) for d in range(61)]
        kinds = ["overlap" if c > 1 else "gap" if not c and any(count[:d]) and any(count[d:]) else None
                 for d, c in enumerate(count)]
        for d, kind in enumerate(kinds):
            if kind and (not d or kinds[d - 1] != kind):
                end = next((e for e in range(d, 61) if kinds[e] != kind), None)
                want.add((key, kind, on(d), on(end and end - 1)))
    history = spark.createDataFrame([(k, on(a), on(b)) for k, a, b in rows], "id int, effective_date date, end_date date")
    assert {tuple(r) for r in coverage_faults(history, "id").collect()} == want
    assert any(w[1] == "gap" for w in want) and any(w[3] is None for w in want)


def test_faults_are_found_in_one_pass(spark):
    rows = [(1, on(0), on(4)), (1, on(5), on(9)), (1, on(10), None), (2, on(0), on(4)), (2, on(6), None)]
    history, built = counted(spark.createDataFrame(rows, "id int, effective_date date, end_date date"))
    assert [tuple(r) for r in coverage_faults(history, "id").collect()] == [(2, "gap", on(5), on(5))]
    assert built.value == len(rows)


def test_hashes_tell_changes_from_copies(spark):
    def extract(*rows):
        return spark.createDataFrame(rows, "id int, a string, b string")
    known = None
    for day, rows in enumerate([[(1, "x", None), (2, "y", "z")], [(1, None, "x"), (2, "y", "z")], [(1, None, "x")],
                                [(1, None, "x"), (2, "y", "z"), (3, "", None)]]):
        known = sync_hashes(known, extract(*rows), "id", ["a", "b"], F.lit(on(day)))
    assert {(r.id, r.first_seen, r.last_changed, r.change_count, r.is_deleted) for r in known.collect()} == {
        (1, on(0), on(1), 2, False), (2, on(0), on(3), 3, False), (3, on(3), on(3), 1, False)}


def test_retention_rewrites_only_the_month_of_the_cutoff(spark):
    name = "retention_test_" + dt.datetime.now().strftime("%H%M%S%f")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, name)}'")
    table, days = f"{name}.history", [0, 10, 35, 36, 50, 70, None]
    retention.store_partitioned(spark.createDataFrame([(i, on(d)) for i, d in enumerate(days)], "id int, end_date date"),
                                table, "end_date", "end_month")

    def files():
        return {r[0]: r[1] for r in spark.table(table).select("id", F.input_file_name()).collect()}
    before, cutoff = files(), on(36)
    assert retention.drop_expired(spark, table, "end_date", "end_month", cutoff) == 3
    after = files()
    assert set(after) == {3, 4, 5, 6} and all(after[i] == before[i] for i in (5, 6))
    assert retention.drop_expired(spark, table, "end_date", "end_month", cutoff) == 0 and files() == after


def test_mappings_of_one_target_keep_all_rows(spark):
    config = spark.createDataFrame([("one", "t", {"a": "x"}, True), ("two", "t", {"b": "x"}, True), ("one", "t", {"no": "x"}, True)],
                                   "source_table string, target_table string, column_mappings map<string,string>, is_active boolean")
    tables = {"one": spark.createDataFrame([(1,), (2,), (2,)], "a int"), "two": spark.createDataFrame([(5,), (6,)], "b int")}
    root = new_run_dir(spark, "mapped-test")
    report = mappings.apply_mappings(spark, config, tables.get, root)
    assert sorted(tuple(r)[:4] for r in report.collect()) == [
        ("one", "t", "applied", 3), ("one", "t", "rejected", 0), ("two", "t", "applied", 2)]
    assert spark_rows(spark.read.parquet(f"{root}/t")) == {(1,): 1, (2,): 2, (5,): 1, (6,): 1}
