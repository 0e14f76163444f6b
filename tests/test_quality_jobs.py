"""Quality checks with one sound and one faulty table each, and exact counts of what fails; all rows are made up."""

import datetime as dt
from decimal import Decimal

from tierwright.operators import quality as q
from tierwright.plans import quality
from tierwright.session import new_run_dir
from tierwright.sources.files import read_published

DAY = dt.date(2025, 1, 1)
ORDERS = "order_id bigint, customer_id bigint, order_date date, order_amount decimal(10,2), status string, " \
         "effective_date date, end_date date, is_current boolean"


def versions(spark, *extra):
    rows = [(i, 1, DAY, Decimal(5), status, DAY, None, True) for i, status in enumerate(quality.ORDER_STATUSES)]
    return spark.createDataFrame(rows + list(extra), ORDERS)


def test_a_failed_gate_keeps_the_previous_table(spark):
    root = new_run_dir(spark, "gated-orders")
    assert [r.failed_rows for r in quality.gate(versions(spark), root)] == [0, 0, 0, 0, 0]
    end = DAY - dt.timedelta(1)
    faulty = versions(spark, (0, 1, DAY, Decimal(-1), "pending", DAY, None, True), (8, None, DAY, None, None, DAY, end, False),
                      (9, None, None, Decimal(-1), None, DAY, None, False))
    found = {r.check: r.failed_rows for r in quality.gate(faulty, root)}
    assert found == {"single_current": 1, "key_not_null": 2, "scd2_dates": 2, "amount_positive": 1, "gate": 4}
    assert read_published(spark, root).count() == len(quality.ORDER_STATUSES)


def test_value_rules_count_their_failures(spark):
    def run(rows):
        return {r.check: r.failed_rows for r in q.run_checks(rows, [
            q.positive("order_amount"), q.not_future("order_date", DAY), q.accepted("status"), q.categories_present("status"),
            q.in_range("order_amount", 0, 5)])}
    assert set(run(versions(spark)).values()) == {0}
    late = (9, 1, DAY + dt.timedelta(1), Decimal(0), "Pending", DAY, None, True)
    bad = versions(spark, late, (9, 1, None, Decimal(6), None, DAY, None, True)).where("status is null or status <> 'shipped'")
    assert run(bad) == {"amount_positive": 1, "not_future": 1, "accepted": 2, "categories_present": 1, "range": 1}


def test_schema_check_tells_missing_columns_from_other_types(spark):
    folder = new_run_dir(spark, "landed")
    types = {c: allowed[0] for c, allowed in quality.EXPECTED_ORDER_TYPES.items()}

    def check(name, columns):
        spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items())).write.parquet(f"{folder}/{name}/order_feed.parquet")
        return {r.column: (r.actual_type, r.present, r.passed) for r in quality.schema_check(spark, f"{folder}/{name}").collect()
                if not (r.present and r.passed)}
    assert check("sound", {**types, "more": "int"}) == {}
    drifted = {**types, "order_amount": "string"}
    del drifted["channel"]
    found = check("drifted", drifted)
    assert found["order_amount"] == ("string", True, False) and found["channel"][:2] == (None, False) and len(found) == 2
