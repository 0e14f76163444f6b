"""Config-driven loads: project source tables into targets by a mapping table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.session import ensure_utc, new_run_dir
from tierwright.sources.tables import read_table

RESULT_SCHEMA = ("source_table string, target_table string, status string, "
                 "rows_written bigint, target_columns string")


def active_mappings(config: DataFrame) -> list[tuple[str, str, dict[str, str]]]:
    """Applicable mapping rows: active with a map. The config is a small
    table (one row per mapping), so it is read on the driver."""
    rows = (config.filter(F.col("is_active") & F.col("column_mappings").isNotNull())
                  .select("source_table", "target_table", "column_mappings").collect())
    return [(r["source_table"], r["target_table"], dict(r["column_mappings"])) for r in rows]


def apply_mapping(source: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Exactly the mapped columns, each renamed to its target name. Column
    names are used as identifiers, never spliced into SQL text."""
    return source.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def apply_mappings(spark: SparkSession, config: DataFrame, read_source, target_root: str) -> DataFrame:
    """Apply every active mapping; reject mappings naming missing columns.

    ``read_source(name)`` returns a source table; each applied target is
    written under ``target_root``, a new folder of this run, and holds the rows of
    all its mappings. The report gives the rows written and the target columns
    (or the missing source columns) in code-point order.
    """
    report, held = [], Counter()
    for source_table, target_table, mapping in active_mappings(config):
        src = read_source(source_table)
        missing = sorted(c for c in mapping if c not in src.columns)
        if missing:
            report.append((source_table, target_table, "rejected", 0, ",".join(missing)))
            continue
        path = f"{target_root}/{target_table}"
        apply_mapping(src, mapping).write.mode("append" if held[path] else "overwrite").parquet(path)
        written = spark.read.parquet(path).count() - held[path]
        held[path] += written
        report.append((source_table, target_table, "applied", written,
                       ",".join(sorted(mapping.values()))))
    return spark.createDataFrame(report, RESULT_SCHEMA)


def config_mapping_load(spark: SparkSession, source_dir: str,
                        target_root: str | None = None) -> DataFrame:
    """Run the config-driven load over the warehouse tables and report it."""
    ensure_utc(spark)
    root = target_root or new_run_dir(spark, "mapped")
    return apply_mappings(spark, read_table(spark, source_dir, "table_mappings"),
                          lambda name: read_table(spark, source_dir, name), root)
