"""Silver orders: deduplicate, validate and merge landed order rows into SCD2.

Each load (one ``load_date`` of landed rows) keeps one row per order, the
latest by load time, source change time, file and line; that row is rejected
when the customer or order date is missing, the amount is not positive (a NULL
amount is valid) or the order date is after the load. Accepted rows are merged
on ``order_id`` tracking ``order_amount`` (NULL equal to NULL).

``created_at`` of a version is the finish time (greatest ``_loaded_at``) of
the load that opened it; ``updated_at`` that of the load that last opened or
closed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.operators.dedup import latest_per_key
from tierwright.operators.scd import scd2_closed, scd2_current, scd2_fold
from tierwright.operators.transform import order_rules, split_valid

ORDER_KEY = "order_id"
ORDER_PAYLOAD = ("customer_id", "order_date", "order_amount", "status")
TRACKED = ("order_amount",)
LOAD_ORDER = ("_loaded_at", "updated_at", "_source_file", "_row_number")
SILVER_COLUMNS = ("order_id", "customer_id", "order_date", "order_amount", "status",
                  "effective_date", "end_date", "is_current", "created_at", "updated_at")


def load_finish_times(feed: DataFrame) -> DataFrame:
    """One row per load date with its greatest ``_loaded_at``.

    Bounded by the number of load dates (one per day), so it is broadcast.
    """
    return F.broadcast(feed.groupBy("load_date")
                       .agg(F.max("_loaded_at").alias("_finished_at")))


def latest_in_load(feed: DataFrame) -> DataFrame:
    """Each order's latest row within each load."""
    return latest_per_key(feed, [ORDER_KEY, "load_date"], list(LOAD_ORDER))


def tag_order_rows(rows: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid`` by the silver order rules."""
    return split_valid(rows, order_rules())


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Per order and load, the latest row if it passes the rules."""
    latest = latest_in_load(feed.select(ORDER_KEY, *ORDER_PAYLOAD, "load_date", *LOAD_ORDER))
    return tag_order_rows(latest).filter(F.col("valid"))


def merge_loads(feed: DataFrame, silver: DataFrame | None = None) -> DataFrame:
    """Merge every load of ``feed`` into ``silver`` (or build it from nothing).

    The result equals merging the loads one ``load_date`` at a time in
    ascending order: a new order opens a version from its load date; a changed
    amount closes the current version the day before and opens a new one;
    anything else leaves the table alone. Loads older than an order's current
    version are ignored. Closed history of ``silver`` is passed through
    without entering the merge shuffle.
    """
    current = scd2_current(silver) if silver is not None else None
    versions = scd2_fold(accepted_rows(feed), [ORDER_KEY], TRACKED, ORDER_PAYLOAD,
                         "load_date", current=current)
    times = load_finish_times(feed)
    opened = times.select(F.col("load_date").alias("_o_date"), F.col("_finished_at").alias("_o_at"))
    closed = times.select(F.col("load_date").alias("_c_date"), F.col("_finished_at").alias("_c_at"))
    v = (versions
         .join(opened, F.col("effective_date") == F.col("_o_date"), "left")
         .join(closed, F.col("_closed_by") == F.col("_c_date"), "left"))
    if current is not None:
        old_created = F.col("_old").getField("created_at")
        old_updated = F.col("_old").getField("updated_at")
    else:
        old_created = old_updated = F.lit(None).cast("timestamp")
    created = F.coalesce(old_created, F.col("_o_at"))
    updated = F.when(F.col("_closed_by").isNotNull(), F.col("_c_at")) \
               .otherwise(F.coalesce(old_updated, F.col("_o_at")))
    merged = v.select(ORDER_KEY, *ORDER_PAYLOAD, "effective_date", "end_date", "is_current",
                      created.alias("created_at"), updated.alias("updated_at"))
    if silver is None:
        return merged
    return scd2_closed(silver).select(*SILVER_COLUMNS).unionByName(merged)


def stamp_versions(silver: DataFrame, times: DataFrame) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` from the loads' finish times.

    ``times`` comes from :func:`load_finish_times` over all of bronze. A later file
    of a day moves that load's finish time for every version it opened or closed.
    """
    opened = times.select(F.col("load_date").alias("effective_date"), F.col("_finished_at").alias("_o"))
    closed = times.select(F.date_sub("load_date", 1).alias("_end"), F.col("_finished_at").alias("_c"))
    return (silver.drop("created_at", "updated_at")
            .join(F.broadcast(opened), "effective_date", "left")
            .join(F.broadcast(closed), F.col("end_date") == F.col("_end"), "left")
            .withColumns({"created_at": F.col("_o"), "updated_at": F.coalesce("_c", "_o")})
            .select(*SILVER_COLUMNS))


def repair_orders(silver: DataFrame, bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Rebuild the whole history of ``orders`` (one column) from ``bronze``.

    An order's history depends on its own rows only, so the versions of all other
    orders are kept as they are. Late rows may add, change or undo versions.
    """
    again = merge_loads(bronze.join(orders, ORDER_KEY, "left_semi")).select(*SILVER_COLUMNS)
    return silver.join(orders, ORDER_KEY, "left_anti").select(*SILVER_COLUMNS).unionByName(again)
