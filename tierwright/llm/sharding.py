"""Shards along a Hilbert curve, so that readers can prune files on several columns.

Each chosen column is quantised by its quantiles; the cell that a row falls into has a place
on the Hilbert curve through all cells. Rows sorted by that place and cut into runs give
shards that are narrow in every column at once, so minimum and maximum statistics exclude
most files for a filter on any of them. Runs hold equal numbers of rows.

Everything is DataFrame work: the curve is a small state table that an aggregate function
walks once per bit, and global row numbers come from a range-partitioned sort plus one
count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import free_name, stored

BITS = 5


def curve_table(dims: int) -> tuple[list[int], list[int]]:
    """Hilbert curve as a machine: digit and next state for each state and quadrant.

    A state is the corner at which the curve enters a cube and the axis along which it
    leaves; entry ``state * 2**dims + quadrant`` of each list belongs to the quadrant whose
    bit j says which half of axis j it lies in. State 0 is the whole cube.
    """
    size = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (size - 1)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def axis(i: int) -> int:  # along which the curve crosses quadrant i
        if not i:
            return 0
        i -= 1 - (i & 1)
        return ((~i & (i + 1)).bit_length() - 1) % dims

    order = {gray(i): i for i in range(size)}
    digits, states = [], []
    for state in range(dims * size):
        corner, along = state % size, state // size
        for quadrant in range(size):
            i = order[turn(quadrant ^ corner, -(along + 1))]
            inner = gray(2 * ((i - 1) // 2)) if i else 0
            digits.append(i)
            states.append((along + axis(i) + 1) % dims * size + (corner ^ turn(inner, along + 1)))
    return digits, states


def curve_index(cells: Sequence[Column], bits: int) -> Column:
    """Column: place on the Hilbert curve of a cell with the given integer coordinates."""
    dims = len(cells)
    digits, states = curve_table(dims)

    def step(at: Column, level: Column) -> Column:
        quadrant = reduce(lambda a, b: a + b, [
            F.call_function("shiftright", at["cell"][j], level).bitwiseAND(F.lit(1)) * (1 << j)
            for j in range(dims)])
        entry = at["state"] * (1 << dims) + quadrant
        return F.struct(F.get(F.lit(states), entry).alias("state"),
                        (at["index"] * (1 << dims) + F.get(F.lit(digits), entry)).alias("index"),
                        at["cell"].alias("cell"))

    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)),
                       F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"),
                                F.array(*cells).alias("cell")),
                       step, lambda at: at["index"])


def _ordered_number(df: DataFrame, name: str) -> Column:
    """Column: a number in the order of the values; text goes by its first seven bytes."""
    if isinstance(df.schema[name].dataType, (T.StringType, T.BinaryType)):
        digits = F.substring(F.hex(F.col(name).cast("binary")), 1, 14)
        return F.conv(F.rpad(digits, 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def _cell(value: Column, limits: Sequence[float]) -> Column:
    """Column: how many limits lie below the value, which is computed once for all of them."""
    return F.transform(F.array(value), lambda v: reduce(
        lambda a, b: a + b, [F.when(v > e, 1).otherwise(0) for e in limits], F.lit(0)))[0]


def shard_by_curve(rows: DataFrame, columns: Sequence[str], shards: int, tie_breakers: Sequence[str],
                   bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard from 0) to every row.

    Shards follow the Hilbert curve over ``columns``; their row counts differ by one at most.
    ``tie_breakers`` order rows of one cell, and spread a cell that holds much of the table
    over many tasks. A null counts as the smallest value. Equal rows are interchangeable.
    Existing columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = rows.agg(*[F.percentile_approx(_ordered_number(rows, c), steps, 10_000).alias(f"e{i}")
                       for i, c in enumerate(columns)]).first()
    cells = []
    for c, limits in zip(columns, edges):
        cells.append(_cell(_ordered_number(rows, c), limits or []))
    curve, number = free_name(rows, "_curve"), free_name(rows, "_number")
    order = [curve, *tie_breakers]
    placed = stored(rows.withColumn(curve, curve_index(cells, bits))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(number, F.monotonically_increasing_id()), "curve-order")
    # the number holds the partition above bit 33 and the row's place in it below
    part = F.shiftright(F.col(number), 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy()).alias("_total"))
    place = F.col("_before") + F.col(number).bitwiseAND(F.lit((1 << 33) - 1))
    exact = F.expr(f"(_place * {shards}) div _total")
    first = F.expr(f"(_shard * _total + {shards - 1}) div {shards}")
    # bounded: one row for each partition of the sort
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("_place", place).withColumn("_shard", exact)
            .withColumn("slot", F.col("_place") - first).withColumn("shard", F.col("_shard").cast("int"))
            .select(*rows.columns, "shard", "slot"))
