"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored

SALTS = 16


def _smallest(edges: DataFrame, with_self: bool) -> DataFrame:
    """Each edge (u, v) with m, the smallest neighbour of u (or u itself).

    A node can have as many edges as its component has nodes; its edges are
    spread over ``SALTS`` tasks and the one-row minimum is repeated for each.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    if with_self:
        low = low.withColumn("m", F.least("u", "m"))
    low = low.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    return salted.join(low, ["u", "salt"]).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose columns are two node ids.

    The component is its smallest node id. Rounds of the large-star and small-star
    steps hang each node on ever smaller neighbours until every component is one
    star; the number of rounds grows with the logarithm of the graph, and each
    round is a written table. Null ids and self-loops link nothing.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
    state = stored(pairs.distinct(), "component-edges")
    mark = None
    while True:
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_smallest(both, with_self=True).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        near = _smallest(large, with_self=False)
        small = (near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(near.select("u", F.col("m").alias("v"))).distinct())
        state = stored(small, "component-edges")
        now = tuple(state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                    .first())
        if now == mark:
            break
        mark = now
    stars = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(state.select(F.col("v").alias("node"), F.col("v").alias("component"))
                       .distinct())
