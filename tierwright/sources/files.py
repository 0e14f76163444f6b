"""Raw files in, layer tables out.

Bronze is append-only and partitioned by ``load_date``: earlier partitions
never change, and a batch that was already appended is not appended again.
Tables that are replaced as a whole are written to a new version folder first
and only then published, so readers never see a half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tierwright.session import new_run_dir

LINEAGE_COLUMNS = ("raw_json", "_loaded_at", "_source_system", "_source_file",
                   "_row_number", "load_date")


def read_raw(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None,
             options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV or JSON; types are inferred only when no schema is given,
    which is for exploration: at scale always pass the declared schema."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("inferSchema", "true").option("header", "true")
    return reader.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def line_numbers(lines: DataFrame, file_col: str = "_file", out_col: str = "_row_number") -> DataFrame:
    """Number the lines of each file from 1, in file order, across file splits.

    ``lines`` must come straight from a text scan with ``_file`` and
    ``_block`` (the split's start offset) taken from ``_metadata``. Within a
    split, rows keep file order; the lines of earlier splits of the same file
    are added as an offset, computed from one row per split.
    """
    ordered = lines.withColumn("_seq", F.monotonically_increasing_id())
    in_split = Window.partitionBy(file_col, "_block").orderBy("_seq")
    numbered = ordered.withColumn("_pos", F.row_number().over(in_split))
    splits = numbered.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(offsets.select(file_col, "_block", "_offset"), [file_col, "_block"])
                    .withColumn(out_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
                    .drop("_seq", "_pos", "_offset"))


def parse_declared(lines: DataFrame, schema: T.StructType, json_col: str = "raw_json") -> DataFrame:
    """Parse each JSON line with a declared schema.

    Every field is read as text and then converted with a try-cast, so a value
    that does not convert (such as "N/A" for an amount) becomes NULL and the
    rest of the line stays; unknown fields are ignored.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = F.from_json(F.col(json_col), as_text)
    cols = []
    for f in schema.fields:
        text = parsed.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(text, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.try_to_timestamp(text).alias(f.name))
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols, *[c for c in lines.columns])


def write_clustered(df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str]) -> str:
    """Partition by date and sort rows by key inside each file.

    Rows are range-partitioned on (date, key) and sorted by ``cluster_by``
    inside each task, so each file holds one date and a narrow key range, and
    Parquet min/max statistics let readers skip files and row groups. A large
    date is spread over several tasks by the sampled range boundaries.
    """
    (df.repartitionByRange(partition_by, *cluster_by)
       .sortWithinPartitions(partition_by, *cluster_by)
       .write.mode("errorifexists").partitionBy(partition_by).parquet(path))
    return path


def stage(df: DataFrame, root: str) -> str:
    """Write ``df`` as a version of the table at ``root`` that its readers do not see yet."""
    version = f"{root}/versions/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    return version


def release(spark: SparkSession, root: str, version: str) -> None:
    """Make a version written by :func:`stage` the one that readers of ``root`` see.

    One row with the next number is added to the list of versions at
    ``root/_current``; nothing is replaced or removed, so at every moment the
    last published version is readable.
    """
    pointer = f"{root}/_current"
    last = spark.read.parquet(pointer).agg(F.max("number")).first()[0] if exists(spark, pointer) else 0
    spark.createDataFrame([(last + 1, version)], "number bigint, path string") \
        .coalesce(1).write.mode("append").parquet(pointer)


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` completely as a new version of the table at ``root``, then let readers see it."""
    version = stage(df, root)
    release(df.sparkSession, root, version)
    return version


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest published version of a table written by :func:`publish`."""
    path = spark.read.parquet(f"{root}/_current").orderBy(F.desc("number")).first()["path"]
    return spark.read.parquet(path)


def publish_partitions(df: DataFrame, root: str, partition_col: str,
                       replaced: DataFrame | None = None) -> None:
    """Publish ``df`` as the new content of some partitions of the table at ``root``.

    ``replaced`` lists the partitions (one date column) whose content ``df``
    is; one without rows in ``df`` becomes empty. Without it these are the
    partitions of ``df``. All others stay as they are and are not rewritten.
    The number of partitions must be small, such as one a month.
    """
    spark = df.sparkSession
    version, listing = f"{root}/versions/{uuid.uuid4().hex}", f"{root}/_partitions"
    names = None if replaced is None else {r[0] for r in replaced.distinct().collect()}
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(version)
    filled = {r[0] for r in spark.read.schema(df.schema).parquet(version)
              .select(partition_col).distinct().collect()}
    last = spark.read.parquet(listing).agg(F.max("number")).first()[0] if exists(spark, listing) else 0
    rows = [((last or 0) + 1, name, version if name in filled else None)
            for name in (filled if names is None else names | filled)]
    spark.createDataFrame(rows, "number bigint, name date, path string") \
        .coalesce(1).write.mode("append").parquet(listing)


def read_partitions(spark: SparkSession, root: str, partition_col: str,
                    schema: T.StructType) -> DataFrame:
    """Read the newest content of every partition written by :func:`publish_partitions`."""
    newest = (spark.read.parquet(f"{root}/_partitions").groupBy("name")
              .agg(F.max(F.struct("number", "path")).alias("last"))
              .where("last.path is not null").groupBy("last.path")
              .agg(F.collect_list("name").alias("names"), F.count_if(F.col("name").isNull()).alias("none")))
    out = spark.createDataFrame([], schema)
    for r in newest.collect():
        wanted = F.col(partition_col).isin(r["names"])
        if r["none"]:
            wanted = wanted | F.col(partition_col).isNull()
        out = out.unionByName(spark.read.schema(schema).parquet(r["path"]).where(wanted))
    return out


def persisted(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of this run and read it back.

    A table that several steps use is then built once, and a join with it can
    split a skewed key, which adaptive execution does only when both sides
    come straight from a shuffle.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, target: str) -> str:
    """Write a result as CSV files with a header, replacing an earlier export.

    Decimals keep their scale, dates are ISO, text keeps its spaces, NULL is
    written as nothing and an empty string as "" so the two stay apart when
    read back.
    """
    (df.write.mode("overwrite")
       .option("header", "true").option("encoding", "UTF-8")
       .option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(target))
    return target


def read_exported_csv(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """Read an export back as text, every column a string.

    An unquoted empty field is NULL and a quoted empty field ("") is the
    empty string: the NULL marker is set to a character that never occurs
    unquoted, so only truly empty fields map to NULL.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.option("header", "true").option("encoding", "UTF-8")
                 .option("nullValue", "\u0001").option("emptyValue", "")
                 .option("ignoreLeadingWhiteSpace", "false")
                 .option("ignoreTrailingWhiteSpace", "false")
                 .schema(schema).csv(target))


def apply_retention(df: DataFrame, date_col: str, cutoff, keep: Column | None = None) -> DataFrame:
    """Rows dated on or after ``cutoff``, plus any row matching ``keep``."""
    cond = F.col(date_col) >= F.lit(cutoff).cast("date")
    if keep is not None:
        cond = cond | keep
    return df.filter(cond)
