"""How the schema of raw source records changes over the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.files import persisted
from tierwright.sources.tables import read_table


def _json_type(shape):
    """JSON name of a type as Spark describes it."""
    return (F.when(shape.startswith("OBJECT<"), "object").when(shape.startswith("ARRAY<"), "array")
             .when(shape == "STRING", "string").when(shape == "BOOLEAN", "boolean")
             .when(shape == "VOID", "null").otherwise("number"))


def fields_of(examples: DataFrame) -> DataFrame:
    """The fields of one example record (``raw_json``) for each ``shape``, nested ones included.

    Takes one pass for each level of nesting. Names of nested fields follow those above them,
    joined by dots; a text that is no JSON object has the one field "" of type invalid.
    """
    spark = examples.sparkSession
    level = examples.select("shape", F.lit("").alias("field"), F.try_parse_json("raw_json").alias("_v"))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT<"), F.lit(False))
    found = level.filter(~is_object).select("shape", "field", F.lit("invalid").alias("json_type"))
    level = level.filter(is_object)
    while not level.isEmpty():
        name = F.when(F.col("field") == "", F.col("key")).otherwise(F.concat_ws(".", "field", "key"))
        members = level.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer())) \
            .select("shape", name.alias("field"), F.col("value").alias("_v"))
        found = found.unionByName(members.select("shape", "field",
                                                 _json_type(F.schema_of_variant("_v")).alias("json_type")))
        level = members.filter(is_object)
    return found.distinct()


def schema_history(records: DataFrame) -> DataFrame:
    """Per field and JSON type: first and last load that hold it, and in how many records.

    Records are first counted by their shape, which hardly ever changes, so that only one
    example of each shape is taken apart. Rows of the same file and line count once.
    """
    shape = F.coalesce(F.schema_of_variant(F.try_parse_json("raw_json")), F.lit("invalid"))
    shaped = records.select("_source_file", "_row_number", "load_date", "raw_json", shape.alias("shape"))
    counts = (shaped.groupBy("_source_file", "_row_number", "shape").agg(F.min("load_date").alias("load_date"))
              .groupBy("shape").agg(F.min("load_date").alias("_first"), F.max("load_date").alias("_last"),
                                    F.count(F.lit(1)).alias("_records")))
    examples = persisted(shaped.groupBy("shape").agg(F.first("raw_json").alias("raw_json")), "record-shapes")
    return (fields_of(examples).join(counts, "shape").groupBy("field", "json_type")
            .agg(F.min("_first").alias("first_load_date"), F.max("_last").alias("last_load_date"),
                 F.sum("_records").alias("record_count")))


def raw_schema_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the schema history of raw order records, and a report of what came after the first load."""
    ensure_utc(spark)
    base = target or new_run_dir(spark, "raw-schema")
    feed = read_table(spark, source_dir, "order_feed")
    schema_history(feed).write.parquet(f"{base}/audit/schema_history")
    history = spark.read.parquet(f"{base}/audit/schema_history")
    first = feed.agg(F.min("load_date")).first()[0]
    history.filter(F.col("first_load_date") > F.lit(first)).write.parquet(f"{base}/audit/schema_changes")
    return history
