"""Reading raw files and simple source queries, on small files written by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import data_dir, spark_rows
from tierwright.operators.transform import extract, recent_if_newer, rename_columns
from tierwright.plans import landing
from tierwright.plans.orders import retention_cutoff
from tierwright.session import new_run_dir
from tierwright.sources.files import read_raw
from tierwright.sources.tables import read_table


def test_raw_csv_with_and_without_schema(spark):
    path = new_run_dir(spark, "raw-test")
    spark.createDataFrame([(1, "a"), (2, None)], "id int, name string").write.option("header", "true").csv(path)
    typed = read_raw(spark, path, "csv", "id bigint, name string", {"header": "true"})
    assert spark_rows(typed) == {(1, "a"): 1, (2, None): 1}
    assert read_raw(spark, path, "csv").columns == ["id", "name"]


def test_extract_and_rename(spark):
    df = extract(spark.range(5), "id > 2", ["id", "twice"], {"twice": F.col("id") * 2})
    assert spark_rows(rename_columns(df, {"id": "order_id"})) == {(3, 6): 1, (4, 8): 1}


def test_recent_rows_only_from_newer_source(spark):
    rows = spark.createDataFrame([(i, dt.datetime(2025, 1, 1, i)) for i in range(4)], "id int, at timestamp")
    mark = F.lit("2025-01-01 02:30:00").cast("timestamp")
    assert {r.id for r in recent_if_newer(rows, "at", mark, "2025-01-01 03:30:00", "2 hours").collect()} == {2, 3}
    assert recent_if_newer(rows.filter("id < 3"), "at", mark, "2025-01-01 03:30:00", "2 hours").count() == 0


def test_recent_bronze_for_both_silver_states(spark):
    got = landing.recent_bronze_if_newer(spark, data_dir("odd"))
    feed = read_table(spark, data_dir("odd"), "order_feed").distinct() \
        .filter("_loaded_at between '2025-06-30 02:12:11' and '2025-06-30 03:12:11'")
    days = {r[0] for r in got.select("silver_through").distinct().collect()}
    assert got.count() == feed.count() * len(days)


def test_retention_years():
    assert retention_cutoff("bronze", dt.date(2024, 2, 29)) == dt.date(2022, 2, 28)
    assert retention_cutoff("gold", dt.date(2025, 6, 30)) == dt.date(2015, 6, 30)
