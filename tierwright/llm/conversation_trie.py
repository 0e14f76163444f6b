"""A trie of conversations that begin alike, and totals of every subtree.

A node is a sequence of turns with which at least one conversation begins. It is named by its
smallest conversation and its depth, since a conversation passes one node of each depth. Training on
the trie instead of the conversations reads each shared beginning once.

Totals are rolled up by centroid decomposition, which stays balanced however deep the trie is. A
component of the forest of parent edges is cut at its centroid: the deepest node that has more than
half of the component's weight below it. The total below the centroid is added to all nodes on the
path from there to the top, the subtrees below the centroid and what is left above it become
components of their own, and so on. The weight of a node is the number of turns that its
conversations have from there on, which grouping the turns gives at once.

Large components are cut on the whole cluster, one level at a time. Once they are small they are
dealt to tasks, each of which cuts its own further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

#: Weight up to which a component is left to one task.
IN_TASK = 1 << 14
#: Conversation ids that may stand in one string.
IDS_TOGETHER = 4096
_NODE, _TOP = ["conv_id", "depth"], ["top_conv", "top_depth"]
_SUMS = ["n_leaves", "saved_tokens"]


def _turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its place, the length of its conversation and hashes of the turns up to it."""
    own = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (turns.withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumns({"o1": own[0], "o2": own[1], "words": F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))})
            .drop("role", "text", "turn")
            .withColumn("length", F.count(F.lit(1)).over(Window.partitionBy("conv_id")))
            .withColumns({f"h{k}": F.bit_xor(f"o{k}").over(Window.partitionBy("conv_id").orderBy("depth")) for k in (1, 2)})
            .select("conv_id", "depth", "length", "h1", "h2", F.col("h1").bitwiseXOR(F.col("o1")).alias("p1"),
                    F.col("h2").bitwiseXOR(F.col("o2")).alias("p2"), F.col("words").cast("long").alias("words")))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each node, whose strings of ids follow each other."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "h1", "h2", "ids"))):
            if key != node:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(rows)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "h1": pa.int64(), "h2": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())],
                                      names=list(kinds))


def _decompose(rows: pa.Table) -> pa.Table:
    """Roll the sums up within the components of one task, cutting each at its centroid again and again."""
    data = rows.to_pydict()
    names = list(zip(data["conv_id"], data["depth"]))
    place = {name: i for i, name in enumerate(names)}
    weight, below = data["weight"], [{} for _ in names]
    tops = []
    for i, ((_, depth), parent, top) in enumerate(zip(names, data["parent_conv_id"], zip(*(data[c] for c in _TOP)))):
        if names[i] == top:
            tops.append(i)
        else:
            below[place[parent, depth - 1]][i] = None
    own = list(zip(*(data[c] for c in _SUMS)))
    found = [list(x) for x in zip(*(data[f"above_{c}"] for c in _SUMS))]
    while tops:
        top = centroid = tops.pop()
        path = []
        while heavy := next((c for c in below[centroid] if 2 * weight[c] > weight[top]), None):
            path.append(centroid)
            centroid = heavy
        total, part = [0, 0], [centroid]
        for i in part:
            part.extend(below[i])
            total[0] += own[i][0]
            total[1] += own[i][1]
        for i in [*path, centroid]:
            found[i][0] += total[0]
            found[i][1] += total[1]
        if path:
            for i in path:
                weight[i] -= weight[centroid]
            del below[path[-1]][centroid]
            tops.append(top)
        tops.extend(below[centroid])
        below[centroid] = {}
    return pa.table({"conv_id": data["conv_id"], "depth": data["depth"],
                     **{c: [x[k] for x in found] for k, c in enumerate(_SUMS)}}, schema=_ROLLED)


_ROLLED = pa.schema([(c, pa.int64()) for c in [*_NODE, *_SUMS]])


def _cut_large(rest: DataFrame, passed: DataFrame, in_task: int) -> DataFrame | None:
    """Cut every component heavier than ``in_task`` at its centroid; none if there is no such component.

    Centroids are finished and belong to no component afterwards.
    """
    tops = rest.where((F.col("conv_id") == F.col("top_conv")) & (F.col("depth") == F.col("top_depth"))
                      & (F.col("weight") > in_task)).select(*_TOP, F.col("weight").alias("whole"))
    if tops.isEmpty():
        return None
    on_path, depth = 2 * F.col("weight") > F.col("whole"), F.col("depth")
    cuts = (rest.join(tops, _TOP).where(on_path)
            .groupBy(*_TOP).agg(F.max("whole").alias("whole"), F.max("depth").alias("cut_depth"),
                                F.min("weight").alias("cut_weight"),
                                F.max_by("conv_id", "depth").alias("cut_conv")))
    is_cut = (F.col("conv_id") == F.col("cut_conv")) & (depth == F.col("cut_depth"))
    marked = (rest.join(cuts, _TOP, "left")
              .withColumn("at", F.when(depth > F.col("cut_depth"), F.col("cut_depth") + 1))
              .join(passed, ["conv_id", "at"], "left")
              .withColumn("below", F.coalesce(F.col("came_from") == F.col("cut_conv"), F.lit(False)))
              .withColumn("is_cut", F.coalesce(is_cut, F.lit(False))))
    marked = stored(marked, "marked-nodes")
    totals = marked.where("below or is_cut").groupBy(*_TOP).agg(*(F.sum(c).alias(f"total_{c}") for c in _SUMS))
    above = F.coalesce(on_path, F.lit(False))
    return stored(marked.join(totals, _TOP, "left").select(
        *_NODE, "parent_conv_id",
        F.when(above & ~F.col("is_cut"), F.col("weight") - F.col("cut_weight")).otherwise(F.col("weight")).alias("weight"),
        *_SUMS, *(F.when(above, F.col(f"above_{c}") + F.col(f"total_{c}")).otherwise(F.col(f"above_{c}")).alias(f"above_{c}")
                  for c in _SUMS),
        F.when(F.col("below"), F.col("node")).when(~F.col("is_cut"), F.col("top_conv")).alias("top_conv"),
        F.when(F.col("below"), F.col("at")).when(~F.col("is_cut"), F.col("top_depth")).alias("top_depth")), "cut-nodes")


def _roll_up(nodes: DataFrame, passed: DataFrame, in_task: int) -> DataFrame:
    """(conv_id, depth, n_leaves, saved_tokens), summed over the subtree of each node.

    ``nodes`` has conv_id, depth, parent_conv_id, weight and each node's own sums. ``passed`` says for
    each conversation and depth (at) which node it passes (node), and the conversation that names the
    node before it (came_from).
    """
    root = nodes.where("depth = 0").first()
    rest = stored(nodes.select(
        *_NODE, "parent_conv_id", "weight", *_SUMS, *(F.lit(0).cast("long").alias(f"above_{c}") for c in _SUMS),
        F.lit(root and root.conv_id).cast("long").alias("top_conv"), F.lit(0).cast("long").alias("top_depth")), "open-nodes")
    finished = []
    while (cut := _cut_large(rest, passed, in_task)) is not None:
        finished.append(cut.where("top_conv is null").select(*_NODE, *(F.col(f"above_{c}").alias(c) for c in _SUMS)))
        rest = cut.where("top_conv is not null")
    parts = rest.count() // in_task + 8
    done = (rest.withColumn("part", F.pmod(F.xxhash64(*_TOP), F.lit(parts)))
            .groupBy("part").applyInArrow(_decompose, ", ".join(f"{c} long" for c in [*_NODE, *_SUMS])))
    return reduce(DataFrame.union, finished, done)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
               turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
               in_task: int = IN_TASK) -> DataFrame:
    """One row for each node of the trie of all conversations.

    conv_id        smallest conversation that begins with the node's turns
    depth          number of these turns; the root has none
    parent_conv_id conv_id of the node without the last turn; null at the root
    n_convs        conversations that begin so
    n_children     nodes with one turn more
    n_leaves       nodes without children in the subtree, itself included
    saved_tokens   words that the subtree reads once instead of once for each conversation
    ends_sha256    SHA-256 of the ids of the conversations that end here, ascending, joined by commas

    Turns are ordered by ``turn_col``, null first, and equal ones by role and text. Null roles and
    texts are empty ones. Repeated rows are turns of their own. Conversation ids are whole numbers;
    rows without one are left out. ``conversations`` may name conversations without turns, which only
    the root holds. Without any conversation there is no node. Turns are compared by 128-bit hashes.
    """
    own = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    prefixes = stored(_turn_prefixes(own), "turn-prefixes")
    lengths = prefixes.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        every = conversations.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        lengths = lengths.union(every.join(lengths, "conv_id", "left_anti").withColumn("length", F.lit(0).cast("long")))
    none = F.lit(0).cast("long")
    passes = stored(prefixes.unionByName(lengths.select(
        "conv_id", none.alias("depth"), "length", *(none.alias(c) for c in ("h1", "h2", "p1", "p2", "words")))), "passes")
    turn = ["depth", "h1", "h2"]
    grouped = stored(passes.groupBy(*turn).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        *(F.max(c).alias(c) for c in ("p1", "p2", "words"))), "trie-nodes")
    parents = grouped.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"),
                             F.col("conv_id").alias("parent_conv_id"))
    children = (grouped.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(grouped.join(parents, ["depth", "p1", "p2"], "left").join(children, turn, "left").select(
        *turn, "conv_id", "parent_conv_id", "n_convs", "weight", F.coalesce("n_children", none).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")
    passed = stored(passes.select(*turn, F.col("conv_id").alias("_conv")).join(nodes, turn)
                    .select(F.col("_conv").alias("conv_id"), F.col("depth").alias("at"), F.col("conv_id").alias("node"),
                            F.col("parent_conv_id").alias("came_from")), "passed-nodes")
    ids = (passes.where("depth = length").groupBy(*turn, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range"))
           .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    ends = (ids.repartition(*turn).sortWithinPartitions(*turn, "range")
            .mapInArrow(_ends, "depth long, h1 long, h2 long, ends_sha256 string"))
    return (nodes.drop(*_SUMS).join(_roll_up(nodes, passed, in_task), _NODE).join(ends, turn, "left")
            .select(*_NODE, "parent_conv_id", "n_convs", "n_children", *_SUMS,
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
