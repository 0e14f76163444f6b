"""Silver customers: monthly full extracts of the customer master into SCD2.

In each extract a customer's row with the latest ``_loaded_at`` counts (a
corrected reload of an extract wins); among tied rows that differ, the one with
the greatest address, NULL lowest. ``cust_id`` and ``cust_name`` become
``customer_id`` and ``name``; text is kept exactly as given. Address changes
open versions; other changes, and customers missing from an extract, leave the
table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.operators.dedup import latest_per_key
from tierwright.operators.scd import scd2_closed, scd2_current, scd2_fold

SNAPSHOT_VALUES = ("cust_name", "email", "address", "country", "segment")
CUSTOMER_PAYLOAD = ("name", "address", "email", "country", "segment")
SILVER_CUSTOMER_COLUMNS = ("customer_id", "name", "address", "email", "country", "segment",
                           "effective_date", "end_date", "is_current")


def latest_in_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per customer and extract: the latest loaded, ties by greatest address."""
    order = [F.col("_loaded_at").desc(), F.col("address").desc_nulls_last(),
             F.col("cust_name").desc_nulls_last(), F.col("email").desc_nulls_last(),
             F.col("country").desc_nulls_last(), F.col("segment").desc_nulls_last()]
    return latest_per_key(snapshots, ["cust_id", "snapshot_date"], order)


def as_customer_rows(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("cust_id").alias("customer_id"), F.col("cust_name").alias("name"),
                       "address", "email", "country", "segment", "snapshot_date")


def merge_snapshots(snapshots: DataFrame, silver: DataFrame | None = None) -> DataFrame:
    """Apply extracts in date order to the SCD2 customers table, tracking address."""
    rows = as_customer_rows(latest_in_snapshot(snapshots))
    current = scd2_current(silver) if silver is not None else None
    versions = scd2_fold(rows, ["customer_id"], ["address"], CUSTOMER_PAYLOAD,
                         "snapshot_date", current=current)
    merged = versions.select(*SILVER_CUSTOMER_COLUMNS)
    if silver is None:
        return merged
    return scd2_closed(silver).select(*SILVER_CUSTOMER_COLUMNS).unionByName(merged)


def snapshot_of(snapshots: DataFrame, snapshot_date) -> DataFrame:
    """One extract, a customer's latest-loaded row each."""
    one = snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return latest_in_snapshot(one)
