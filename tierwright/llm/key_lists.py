"""Shuffles of very many small keys, sent as lists.

A task sorts what it has gathered by part of the key space and sends one row for each part, with
its keys and their counts as lists. Spark brings the rows of a part together, and the task that
gets them merges the lists. A key that is everywhere is one entry of each task's list, so no part
grows by it, and moving a list costs far less than moving a row for each key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys of one kind that a part should hold about, before equal ones are merged.
PART_KEYS = 1 << 21


def part_count(keys: int) -> int:
    """Parts to cut a shuffle of about ``keys`` keys into, a power of two."""
    return 1 << max(3, (keys // PART_KEYS).bit_length())


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each 64-bit hash: ranges of equal width, in ascending order."""
    return (hashes >> np.uint64(64 - (parts.bit_length() - 1))).astype(np.int32)


def list_rows(part: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row for each run of equal ``part``, which must be sorted, with the columns as lists."""
    at = np.flatnonzero(np.diff(part, prepend=part[:1] - 1)) if len(part) else np.zeros(0, int)
    ends = pa.array(np.append(at, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, c if isinstance(c, pa.Array) else pa.array(c))
             for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[at]), *lists], names=["part", *columns])


def flat(table: pa.Table, column: str) -> pa.Array:
    """All entries of a list column, in order."""
    return table[column].combine_chunks().flatten()


def merge_parts(rows: DataFrame, merge: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``merge`` to the rows of each part."""
    return rows.groupBy("part").applyInArrow(merge, schema)
