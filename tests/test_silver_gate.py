"""Bitmaps of known ids and the gate of the silver tables, on made-up rows with one fault of each kind."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierwright.operators.known_ids import id_bitmaps, merge_bitmaps, unknown_ids
from tierwright.plans import silver_gate
from tierwright.session import new_run_dir
from tierwright.sources.files import read_published

DAY, FIVE = dt.date(2025, 1, 1), Decimal(5)


def test_bitmaps_know_exactly_their_ids(spark):
    ids = [-40000, -1, 0, 1, 7, 8, 32767, 32768, 32769, 5_000_000_001, 2**62]
    near = sorted({i + d for i in ids for d in range(-9, 10)})

    def frame(keys):
        return spark.createDataFrame([(k,) for k in keys], "k bigint")
    known = merge_bitmaps(id_bitmaps(frame(ids[:6] + [None]), "k"), id_bitmaps(frame(ids[5:]), "k"))
    found = {r.k: r.rows for r in unknown_ids(frame(near + near + [None]), "k", known).collect()}
    assert found == {**{k: 2 for k in near if k not in ids}, None: 1}


def tables(spark, faulty):
    end = DAY + dt.timedelta(9)
    orders = [(1, 1, DAY, FIVE, "new", DAY, end, False, None, None), (1, 1, DAY, None, "new", end + dt.timedelta(1), None, True, None, None),
              (2, 1, DAY, FIVE, "new", DAY, None, True, None, None)]
    customers = [(1, "a", "b", "c", "d", "e", DAY, None, True)]
    items = [(1, 1, 7, 1, FIVE), (1, 2, 7, 1, FIVE)]
    if faulty:
        orders += [(1, 1, DAY, FIVE, "new", end, end, False, None, None), (3, None, DAY, Decimal(0), "new", DAY, None, True, None, None),
                   (4, 9, DAY, FIVE, "new", DAY, None, True, None, None)]
        items += [(9, 1, 7, 1, FIVE), (9, 2, 8, 1, FIVE), (1, 3, None, 0, FIVE), (1, 1, 7, 1, Decimal(0)), (None, 1, 7, 1, FIVE)]
    rows = {"silver.orders": orders, "silver.customers": customers, "silver.products": [(7, FIVE, None, DAY)][faulty:],
            "silver.order_items": items}
    return {name: spark.createDataFrame(rows[name], ", ".join(f"{c} {t}" for c, t in columns.items()))
            for name, columns in silver_gate.COLUMNS.items()}


def test_faulty_tables_keep_their_previous_version(spark):
    base = new_run_dir(spark, "silver-gate-test")
    good = silver_gate.publish_sound(spark, tables(spark, False), base).collect()
    assert len(good) == 14 and all(r.passed and r.publish and r.failed_rows == 0 for r in good)
    report = silver_gate.publish_sound(spark, tables(spark, True), base)
    assert {(r.table_name, r.check): r.failed_rows for r in report.where("not passed").collect()} == {
        ("silver.orders", "references"): 2, ("silver.orders", "history"): 1, ("silver.orders", "values"): 1,
        ("silver.products", "populated"): 1, ("silver.order_items", "unique"): 1,
        ("silver.order_items", "references"): 7, ("silver.order_items", "values"): 2}
    assert {r[0] for r in report.where("publish").collect()} == {"silver.customers"}
    assert read_published(spark, f"{base}/silver/orders").count() == 3
    assert spark.read.parquet(f"{base}/audit/silver_alerts").where(F.col("severity") == "critical").count() == 7
