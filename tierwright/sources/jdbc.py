"""Extracts from an operational source database over JDBC.

A table or a filtered query is read in parallel ranges of a numeric column,
so each executor pulls one slice and the predicate runs in the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              where: str | None = None) -> DataFrame:
    """Read a table, or a query given as ``(SELECT ...) AS q``, for the bronze load.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` ranges; the bounds only set the range width, no row is
    filtered out by them. ``where`` is a filter passed to the database as a
    subquery so that only changed rows cross the network.
    """
    source = table_or_query
    if where:
        source = f"(SELECT * FROM {table_or_query} WHERE {where}) AS src"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Write a result to a warehouse table over JDBC."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
