"""Checksums of key ranges and repair of a stored table, on made-up rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import spark_rows
from tierwright.plans import repair
from tierwright.session import new_run_dir

SCHEMA = ("order_id bigint, customer_id bigint, order_date date, order_amount decimal(10,2), status string, "
          "run_date date")
DAY = dt.date(2025, 1, 1)


def order(key, customer=1, status="new"):
    return (key, customer, DAY, Decimal(5), status, None)


def test_repair_changes_only_what_differs(spark):
    rng = random.Random(5)
    shared = [order(rng.randint(-200, 2000), rng.choice([None, 1])) for _ in range(900)]
    legacy = shared + [order(7), order(7), order(None), order(41, None, "a"), order(5000)]
    migrated = shared + [order(7), order(41, None, "a "), order(-9000), order(-9000)]
    rng.shuffle(migrated)
    name = "repair_test_" + dt.datetime.now().strftime("%H%M%S%f")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, name)}'")
    table = f"{name}.migrated"
    repair.store_in_blocks(spark.createDataFrame(migrated, SCHEMA), table)

    def files():
        return {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}
    before, truth = files(), spark.createDataFrame(legacy, SCHEMA)

    want = {}
    a, b = Counter(legacy), Counter(migrated)
    for row in a | b:
        start = None if row[0] is None else row[0] // 20 * 20
        sums = want.setdefault(start, [0, 0, 0, 0])
        for i, n in enumerate((a[row], b[row], max(a[row] - b[row], 0), max(b[row] - a[row], 0))):
            sums[i] += n
    report = repair.repair_table(spark, truth, table)
    assert {r[0]: list(r)[1:] for r in report.collect()} == {k: v for k, v in want.items() if v[2] or v[3]}
    assert spark_rows(spark.table(table).drop("block")) == spark_rows(truth)
    assert len(before & files()) >= len(before) - 5
    after = files()
    assert repair.repair_table(spark, truth, table).count() == 0 and files() == after


def test_values_that_move_between_columns_differ(spark):
    from tierwright.operators.checksums import differing_ranges, in_ranges, range_checksums
    sides = [range_checksums(in_ranges(spark.createDataFrame(rows, "k bigint, a string, b string"), "k", 20, 8), ["k", "a", "b"])
             for rows in ([(1, "x", None), (21, "x", "x"), (40, None, None)], [(1, None, "x"), (21, "x", "x")])]
    assert {r.range_start for r in differing_ranges(*sides).collect()} == {0, 40}
    assert differing_ranges(sides[0], sides[0]).count() == 0
