"""Row-wise silver transforms: extract, cast, validate, window and prune.

Each operator is a projection or a filter, so Catalyst pushes predicates and
column selections into the Parquet scan and everything runs in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwright.functions.columns import col_of, reasons


def extract(df: DataFrame, where: Column | str | None = None,
            columns: Sequence[str | Column] | None = None,
            derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Filter, select and derive columns, as a source query would."""
    if where is not None:
        df = df.filter(where)
    if derived:
        df = df.withColumns(dict(derived))
    if columns:
        df = df.select(*columns)
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to their domain names."""
    return df.withColumnsRenamed(dict(mapping))


def extract_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``: a half-open window, so consecutive
    windows never share a row and NULLs fall outside."""
    c = F.col(column)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


def scan_since(df: DataFrame, partition_col: str, since, where: Column | None = None) -> DataFrame:
    """Rows of recent partitions only, with an optional row predicate.

    The filter is on the bare partition column, so a partitioned table is
    pruned to the matching folders before any file is opened.
    """
    out = df.filter(F.col(partition_col) >= F.lit(since))
    return out.filter(where) if where is not None else out


def recent_if_newer(df: DataFrame, loaded_col: str, target_mark: Column, now, span: str = "1 hour") -> DataFrame:
    """Rows loaded within ``span`` before ``now``, but none unless the newest row of
    ``df`` is newer than ``target_mark``, the time up to which the target was updated."""
    newest = df.agg(F.max(loaded_col).alias("_newest")).filter(F.col("_newest") > target_mark)
    recent = df.filter(F.col(loaded_col) >= F.lit(now).cast("timestamp") - F.expr(f"interval {span}"))
    # one row or none
    return recent.join(F.broadcast(newest), F.col(loaded_col) <= F.col("_newest")).drop("_newest")


# How each typed field is read from its JSON text, and the silver type.
def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(text)
    return text.try_cast(dtype)


def conform_json(df: DataFrame, json_col: str, schema: T.StructType,
                 flag_col: str = "failed_fields") -> DataFrame:
    """Cast the fields of a JSON text column to ``schema`` and flag failures.

    Every field is first read as text, then converted. A JSON null or a
    missing field gives NULL without a flag; a present value that does not
    convert gives NULL and its name is listed in ``flag_col`` (schema order,
    comma-joined, '' when none). Other fields are ignored.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = F.from_json(F.col(json_col), as_text)
    raw = {f.name: parsed.getField(f.name) for f in schema.fields}
    typed = {f.name: (raw[f.name] if isinstance(f.dataType, T.StringType)
                      else _convert(raw[f.name], f.dataType)) for f in schema.fields}
    fails = [(f.name, raw[f.name].isNotNull() & typed[f.name].isNull()) for f in schema.fields]
    return df.withColumns({**{k: v for k, v in typed.items()}, flag_col: reasons(fails)})


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]],
                reasons_col: str = "reasons", valid_col: str = "valid") -> DataFrame:
    """Tag each row with the names of the rules it fails and a valid flag.

    A rule is ``(name, failing_condition)``; a NULL condition does not fail.
    Use :func:`valid_rows` and :func:`rejected_rows` to route the two sides.
    """
    return (df.withColumn(reasons_col, reasons(rules))
              .withColumn(valid_col, F.col(reasons_col) == F.lit("")))


def valid_rows(tagged: DataFrame, valid_col: str = "valid") -> DataFrame:
    return tagged.filter(F.col(valid_col))


def rejected_rows(tagged: DataFrame, valid_col: str = "valid") -> DataFrame:
    return tagged.filter(~F.col(valid_col))


def order_rules(load_date_col: str = "load_date") -> list[tuple[str, Column]]:
    """The silver order rules, in reporting order: customer and order date
    present, amount positive (NULL passes), order date not after the load."""
    return [
        ("customer_id_null", F.col("customer_id").isNull()),
        ("order_date_null", F.col("order_date").isNull()),
        ("amount_not_positive", F.col("order_amount") <= 0),
        ("order_date_future", F.col("order_date") > F.col(load_date_col)),
    ]


def lit_ts(ts: str) -> Column:
    """A UTC timestamp literal, independent of the session zone."""
    text = ts if ts.endswith("Z") or "+" in ts[10:] else ts + "Z"
    return F.lit(text.replace(" ", "T")).cast("timestamp")
