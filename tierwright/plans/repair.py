"""Repair of the migrated order output where it differs from the legacy one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators.checksums import differing_ranges, in_ranges, range_checksums, range_start
from tierwright.operators.reconcile import content_copies
from tierwright.plans.migration import CONTENT, CONTENT_COPIES_SQL, both_outputs
from tierwright.session import new_run_dir
from tierwright.sources.files import persisted

RANGE_WIDTH = 20
#: Partitions of the stored table; each holds the ranges of one block.
BLOCKS = 64


def store_in_blocks(rows: DataFrame, table: str, width: int = RANGE_WIDTH, blocks: int = BLOCKS) -> None:
    """Save order rows as a catalog table with one partition for each block of order-id ranges."""
    (in_ranges(rows, "order_id", width, blocks).drop("range_start").repartition("block")
     .write.partitionBy("block").format("parquet").saveAsTable(table))


def repair_table(spark: SparkSession, legacy: DataFrame, table: str, width: int = RANGE_WIDTH,
                 blocks: int = BLOCKS) -> DataFrame:
    """Make a table of :func:`store_in_blocks` hold exactly the legacy rows, and report what differed.

    Only rows of differing ranges are compared with each other, and only partitions that hold such a
    range are written anew; in those, the rows of other ranges are copied as they are. A repair that
    stopped half-way is completed by the next one, since what it left still differs. Returns one row for
    each repaired range: the rows of both sides, and the copies to add to and remove from the table.
    """
    cols = list(CONTENT)
    stored = spark.table(table)
    if [stored.schema[c].dataType for c in cols] != [legacy.schema[c].dataType for c in cols]:
        raise ValueError(f"{table} and the legacy rows have different column types")
    old = in_ranges(legacy.select(*cols), "order_id", width, blocks)
    new = stored.withColumn("range_start", range_start("order_id", width))
    sums = [persisted(range_checksums(side, cols), "range-checksums") for side in (old, new)]
    differing = persisted(differing_ranges(*sums), "differing-ranges")
    # bounded: one number for each block
    touched = [r[0] for r in differing.select("block").distinct().collect()]

    def rows_of(side: DataFrame, how: str) -> DataFrame:
        ranges = differing.select(F.col("range_start").alias("_start"))
        return side.where(F.col("block").isin(touched)).join(ranges, F.col("range_start").eqNullSafe(F.col("_start")), how)

    wanted = persisted(rows_of(old, "left_semi"), "legacy-rows")
    copies = content_copies(wanted, rows_of(new, "left_semi"), ["range_start", *cols])
    beyond = F.col("legacy_copies") - F.col("migrated_copies")
    report = persisted(copies.groupBy("range_start").agg(
        F.sum("legacy_copies").alias("legacy_rows"), F.sum("migrated_copies").alias("migrated_rows"),
        F.sum(F.greatest(beyond, F.lit(0))).alias("rows_to_add"),
        F.sum(F.greatest(-beyond, F.lit(0))).alias("rows_to_remove")), "repaired-ranges")
    content = persisted(wanted.unionByName(rows_of(new, "left_anti")).select(*cols, "block").repartition("block"), "repaired-blocks")
    _replace_blocks(spark, content, table, touched)
    return report


def _replace_blocks(spark: SparkSession, content: DataFrame, table: str, touched: list[int]) -> None:
    """Make ``content`` all that the ``touched`` partitions of the table hold."""
    filled = {r[0] for r in content.select("block").distinct().collect()}
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        content.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(setting, before)
    emptied = ", ".join(f"PARTITION (block = {b})" for b in touched if b not in filled)
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP {emptied}")


def migrated_orders_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the migrated output in blocks, repair it from the legacy output and report the repaired ranges."""
    legacy, migrated = both_outputs(spark, source_dir)
    database = f"repair_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_run_dir(spark, database)}'")
    table = f"{database}.migrated_orders"
    store_in_blocks(migrated, table)
    return repair_table(spark, legacy, table)


# DuckDB statement of the report, comparing the copies of every content.
MIGRATED_ORDERS_REPAIR_SQL = f"""
SELECT order_id - ((order_id % {RANGE_WIDTH}) + {RANGE_WIDTH}) % {RANGE_WIDTH} AS range_start,
       sum(legacy_copies) AS legacy_rows, sum(migrated_copies) AS migrated_rows,
       sum(greatest(legacy_copies - migrated_copies, 0)) AS rows_to_add,
       sum(greatest(migrated_copies - legacy_copies, 0)) AS rows_to_remove
FROM ({CONTENT_COPIES_SQL}) GROUP BY 1 HAVING rows_to_add + rows_to_remove > 0
"""
