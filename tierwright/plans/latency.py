"""Delivery latency over any period, from mergeable summaries of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.plans.quality import timed_changes
from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import exists

#: Size of a day's quantile sketch: ranks are off by less than 0.0003 of the events in 99 of 100 cases, and a
#: sketch takes half a megabyte at most.
SKETCH_SIZE = 20_000


def summarise_days(events: DataFrame, arrived: str, seconds: str, store: str, before: dt.date | None = None) -> None:
    """Append one row for each UTC day of ``arrived`` to ``store``: events and a sketch of their ``seconds``.

    Only days after the last stored one are read. Days from ``before`` on, such as one that is
    still open, are left for a later call.
    """
    spark = events.sparkSession
    if exists(spark, store):
        last = spark.read.parquet(store).agg(F.max("day")).first()[0]
        if last is not None:
            events = events.where(F.col(arrived) >= F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    if before is not None:
        events = events.where(F.col(arrived) < F.lit(before).cast("timestamp"))
    (events.groupBy(F.to_date(arrived).alias("day"))
     .agg(F.count(seconds).alias("events"), F.kll_sketch_agg_double(seconds, SKETCH_SIZE).alias("latencies"))
     .write.mode("append").parquet(store))


def latency_trend(summaries: DataFrame, days: int = 30, max_seconds: float = 60.0) -> DataFrame:
    """Median and 99th percentile over the period of ``days`` that ends on each summarised day."""
    periods = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "events", "latencies")
    merged = (periods.join(summaries.select("day"), "day", "left_semi").groupBy("day")
              .agg(F.sum("events").alias("events"), F.kll_merge_agg_double("latencies", SKETCH_SIZE).alias("latencies")))
    return (merged.select("day", "events", F.kll_sketch_get_quantile_double("latencies", F.lit(0.5)).alias("p50_seconds"),
                          F.kll_sketch_get_quantile_double("latencies", F.lit(0.99)).alias("p99_seconds"))
            .withColumn("passed", F.col("p99_seconds") < max_seconds))


def change_latency_trend(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Summarise the days of change events that ``store`` lacks, and report every 30-day period from it."""
    ensure_utc(spark)
    store = store or new_run_dir(spark, "latency-by-day")
    seconds = (F.unix_micros("broker_time") - F.col("ts_ms") * 1000).cast("double") / 1e6
    summarise_days(timed_changes(spark, source_dir).withColumn("seconds", seconds), "broker_time", "seconds", store)
    return latency_trend(spark.read.parquet(store))
