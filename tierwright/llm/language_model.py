"""A probabilistic suffix tree over words, counted and applied on the whole corpus.

The tree's states are contexts: the empty one, single words, pairs of words and so on. A
context is kept if the words that follow it diverge from those that follow its own suffix,
tested by a likelihood ratio. A word is predicted from the longest suffix of its history that
is a state.

Counts are exact and cover every training text. A run of words is in the tree when it occurs
``LEAST_COUNT`` times, whatever the size of the corpus, so the tree grows with the corpus.
Words and runs are known by 64-bit hashes and stay in Spark tables.

The root gives word w the probability (c + 1) / (N + V + 1). A state gives its frequent
followers their discounted share of its count, and leaves the rest to the words of its suffix
in proportion, so the probabilities of every state sum to 1. In logarithms each context adds
one term to all that follows it and each frequent run adds another, so a text's score is a sum
over its own words and runs, found by one join.

Two things of bounded size go to every task. Both save work and change no result: the values of
the most common runs, and a bitmap that rules out most runs that are not in the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bitmaps import Bitmap, bitmap_of
from .key_lists import flat, list_rows, merge_parts, part_count, part_of
from .store import discard, stored
from .words import NOT_SPACE, Words, blocks, mix

#: Occurrences that a run needs to be in the tree, in a corpus of any size.
LEAST_COUNT = 5
#: Longest context in words.
DEPTH = 4
#: Likelihood ratio for each follower from which a context diverges from its suffix.
DIVERGENCE = 8.0
DISCOUNT = 0.75
#: Share of all tokens from which a run's values are looked up in the task and not joined.
COMMON_SHARE = 2e-6
#: Texts are scored in up to so many turns, each of so many training tokens or more, so that the
#: disk holds what one turn looks up and not what all texts do.
TURNS, TURN_TOKENS = 2, 1 << 22
#: Stands for the end of a text, which is a token too.
END = np.uint64(0x656E64206F662074)
_TURN = np.uint64(0x9E3779B97F4A7C15)
_LN10 = float(np.log(10))
#: Parts that a hash can play in the tree.
WORD, RUN, CONTEXT = 0, 1, 2


@dataclass
class Tree:
    """Sizes of the training texts, and what each word, run and context adds to a score.

    ``values`` has h, n (occurrences), part and v, one row for each part that a hash plays: v is
    log10 (n + 1) of a ``WORD``, what a ``CONTEXT`` adds to the log10 probability of any word
    after it, and what a ``RUN`` adds to that of its last word.
    """

    tokens: int
    distinct: int
    values: DataFrame


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, each text followed by its end, and first positions."""
    n = len(words.first) - 1
    first = words.first + np.arange(n + 1)
    out = np.full(len(words) + n, END, np.uint64)
    out[np.arange(len(words)) + words.text_of] = words.hashes()
    return out, first


def _longer_runs(tokens: np.ndarray, first: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Hash of each run with the token after it, at that token; 0 where the text has fewer before."""
    out = np.zeros(len(tokens), np.uint64)
    out[1:] = mix(runs[:-1] * _TURN + tokens[1:]) * (runs[:-1] != 0)
    out[first[:-1]] = 0
    return out


def _run_hashes(tokens: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` tokens that end at each token; 0 where the text has fewer before."""
    runs = tokens
    for _ in range(size - 1):
        runs = _longer_runs(tokens, first, runs)
    return runs


def _equal(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of hashes, and where in it each different one begins."""
    order = np.argsort(h)
    h = h[order]
    return order, np.flatnonzero(np.append(True, h[1:] != h[:-1])[:len(h)])


#: Tokens that a task gathers before it sends their counts on.
GATHERED = 1 << 20


def _short(h: np.ndarray, parts: int) -> np.ndarray:
    """32 bits of each hash: its last six and the 26 that follow those that name its part."""
    after = (h << np.uint64(parts.bit_length() - 1)) >> np.uint64(38)
    return (after << np.uint64(6) | h & np.uint64(63)).astype(np.uint32)


def _long(short: np.ndarray, part: int, parts: int) -> np.ndarray:
    """A hash of ``part`` with these 32 bits, alike to a bitmap."""
    bits = parts.bit_length() - 1
    after = short.astype(np.uint64)
    return np.uint64(part << (64 - bits)) | after >> np.uint64(6) << np.uint64(38 - bits) | after & np.uint64(63)


def _gathered(found: Iterator[tuple[np.ndarray, ...]], parts: int, short: bool) -> Iterator[pa.RecordBatch]:
    """Count equal hashes, the first of each array tuple; the other arrays follow from them."""
    def sent(held):
        h, *more = (np.concatenate(c) for c in zip(*held))
        if short:
            own, n = np.unique(part_of(h, parts).astype(np.uint64) << np.uint64(32) | _short(h, parts), return_counts=True)
            return list_rows((own >> np.uint64(32)).astype(np.int32), h=own.astype(np.uint32).view(np.int32),
                             n=n.astype(np.int32))
        order, first = _equal(h)
        at, n = order[first], np.diff(np.append(first, len(h)))
        return list_rows(part_of(h[at], parts), h=h[at].view(np.int64), n=n.astype(np.int32),
                         **{name: m[at].view(np.int64) for name, m in zip(("context", "tail"), more)})

    held, size = [], 0
    for arrays in found:
        held.append(arrays)
        size += len(arrays[0])
        if size >= GATHERED:
            yield sent(held)
            held, size = [], 0
    if size:
        yield sent(held)


def _merged(rows: pa.Table, least: int, parts: int, short: bool) -> pa.Table:
    """Sum the counts of a part of the hashes and keep those that occur often enough."""
    h = flat(rows, "h").to_numpy()
    order, first = _equal(h)
    n = np.add.reduceat(flat(rows, "n").to_numpy()[order], first, dtype=np.int64)
    at = order[first]
    h, kept = h[at], n >= least
    if short:
        h = _long(h.view(np.uint32), rows["part"][0].as_py(), parts).view(np.int64)
    return pa.table({"h": h[kept], "n": n[kept],
                     **{c: flat(rows, c).take(pa.array(at[kept])) for c in rows.column_names[3:]}})


def _counted(texts: DataFrame, find: Callable[[Words], tuple[np.ndarray, ...]], parts: int, least: int,
             name: str, columns: int = 0, short: bool = False) -> DataFrame:
    """Table of h, n and further columns of the hashes that ``find`` gives for the words of all texts.

    With ``short`` half of each hash is sent. The few that this makes equal are counted together, so the
    table serves only for a bitmap, which may hold too much but never too little.
    """
    more = ["context", "tail"][:columns]
    rows = texts.mapInArrow(
        lambda batches: _gathered((find(w) for b in batches for _, _, w in blocks(b.column(0), NOT_SPACE)), parts, short),
        f"part int, h array<{'int' if short else 'long'}>, n array<int>" + "".join(f", {c} array<long>" for c in more))
    return stored(merge_parts(rows, lambda t: _merged(t, least, parts, short),
                              "h long, n long" + "".join(f", {c} long" for c in more)), name)


def _find_runs(words: Words, size: int, shorter: Bitmap, own: Bitmap | None, parted: bool) -> tuple[np.ndarray, ...]:
    """Runs whose first and last ``size - 1`` tokens may both be frequent.

    ``own`` leaves out runs that are known to be rare. With ``parted`` each run comes with the
    hashes of those first tokens (its context) and last tokens (its tail).
    """
    tokens, first = _tokens(words)
    ends = _run_hashes(tokens, first, size - 1)
    known = shorter.may_hold(ends) & (ends != 0)
    follows = known & np.append(False, known[:-1])
    follows[first[:-1]] = False
    at = np.flatnonzero(follows)
    run = mix(ends[at - 1] * _TURN + tokens[at])
    if own:
        kept = own.may_hold(run)
        at, run = at[kept], run[kept]
    return (run, ends[at - 1], ends[at]) if parted else (run,)


def _frequent_runs(texts: DataFrame, size: int, shorter: Bitmap, parts: int) -> DataFrame:
    """(h, n, context, tail) of all runs of ``size`` tokens that occur often enough."""
    own = None
    if size <= 3:  # most short runs are rare: their hashes alone are counted first
        frequent = _counted(texts, lambda w: _find_runs(w, size, shorter, None, False), parts, LEAST_COUNT,
                            "frequent-runs", short=True)
        own = bitmap_of(frequent)
        discard(frequent)
    return _counted(texts, lambda w: _find_runs(w, size, shorter, own, True), parts, LEAST_COUNT, "run-counts", 2)


def fit_tree(texts: DataFrame, depth: int = DEPTH, text_col: str = "text") -> Tree:
    """Count ``texts`` and grow the tree, one length of context after the other."""
    source = texts.select(text_col)
    parts = part_count((source.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // 8)
    counts = _counted(source, lambda w: (_tokens(w)[0],), parts, 1, "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = total.tokens or 0, total.distinct
    logs = F.log10(F.col("n") + 1)
    values = [counts.select("h", "n", F.lit(WORD).alias("part"), logs.alias("v"))]
    # p: log10 probability of a run's last token after the others
    shorter = counts.where(F.col("n") >= LEAST_COUNT).select(
        "h", "n", (logs - float(np.log10(tokens + distinct + 1))).alias("p"))
    for size in range(2, depth + 2):
        runs = _frequent_runs(source, size, bitmap_of(shorter), parts)
        shares = stored(
            runs.join(shorter.select(F.col("h").alias("tail"), F.col("p").alias("usual")), "tail")
            .join(shorter.select(F.col("h").alias("context"), F.col("n").alias("whole")), "context")
            .select("h", "n", "context", "whole", "usual",
                    F.log10((F.col("n") - DISCOUNT) / F.col("whole")).alias("share")), "run-shares")
        discard(runs)
        left, usual = (F.greatest(1 - F.sum(F.pow(F.lit(10.0), F.col(c))), F.lit(1e-9)) for c in ("share", "usual"))
        # divergence from the words that usually follow, summed over the frequent followers and the rest
        states = stored(
            shares.groupBy("context").agg(
                F.max("whole").alias("n"), F.count(F.lit(1)).alias("followers"), F.sum("n").alias("followed"),
                F.sum(F.col("n") * (F.col("share") - F.col("usual"))).alias("told"),
                F.log10(left / usual).alias("rest"))
            .where(2 * _LN10 * (F.col("told") + (F.col("n") - F.col("followed")) * F.col("rest"))
                   >= DIVERGENCE * F.col("followers")).select("context", "n", "rest"), "states")
        shorter = stored(
            shares.join(states.select("context", "rest"), "context", "left")
            .select("h", "n", F.when(F.col("rest").isNull(), F.col("usual")).otherwise(F.col("share")).alias("p"),
                    (F.col("share") - F.col("usual") - F.col("rest")).alias("v")), "run-values")
        discard(shares)
        values += [states.select(F.col("context").alias("h"), "n", F.lit(CONTEXT), F.col("rest")),
                   shorter.where("v is not null").select("h", "n", F.lit(RUN), "v")]
        if shorter.isEmpty():
            break
    return Tree(tokens, distinct, reduce(DataFrame.union, values))


@dataclass
class Common:
    """Values of the most common words and runs by their sorted hashes, and a bitmap of all runs' values."""

    keys: np.ndarray
    values: np.ndarray
    runs: Bitmap

    def look_up(self, words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1: hashes that may have values, their texts, whether and where they are in ``keys``."""
        tokens, first = _tokens(words)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for size in range(1, longest + 1):
            h = tokens if size == 1 else _longer_runs(tokens, first, h)
            at = np.arange(len(h)) if size == 1 else np.flatnonzero((h != 0) & self.runs.may_hold(h))
            place = np.minimum(np.searchsorted(self.keys, h[at]), max(len(self.keys) - 1, 0))
            known = self.keys[place] == h[at] if len(self.keys) else np.zeros(len(at), bool)
            yield h[at], text[at], known, place


def _common(tree: Tree) -> Common:
    # bounded: at most 1 / COMMON_SHARE words, or runs of one length, reach this count
    rows = (tree.values.where(F.col("n") >= max(LEAST_COUNT, int(COMMON_SHARE * tree.tokens)))
            .select("h", "part", "v").toArrow())
    keys, own = np.unique(rows["h"].to_numpy().view(np.uint64), return_inverse=True)
    is_word, v = rows["part"].to_numpy() == WORD, rows["v"].to_numpy()
    values = np.stack([np.bincount(own, x, minlength=len(keys)) for x in (is_word, v * is_word, v * ~is_word)])
    return Common(keys, values, bitmap_of(tree.values.where(F.col("part") != WORD)))


def _text_sums(words: Words, common: Common, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """What the common words and runs of each text add up to, and (hash, text) of the others.

    The sums are rows of tokens, known tokens, their log10 (n + 1) and the corrections of runs.
    """
    sums, others = np.zeros((4, len(words.counts))), []
    sums[0] = words.counts + 1
    for h, text, known, place in common.look_up(words, longest):
        for total, values in zip(sums[1:], common.values):
            total += np.bincount(text[known], values[place[known]], minlength=len(total))
        others.append((h[~known], text[~known]))
    return sums, others


_SUMS = ("tokens", "known", "logs", "more")
_SUM_LISTS = ", ".join(f"{c} array<double>" for c in _SUMS)


def _text_lists(batches: Iterator[pa.RecordBatch], common: Common, longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Hashes that a block of texts has in each part, and the sums of its texts so far.

    ``text`` counts the texts of the block and ``size`` the hashes of each. The row of sums says how
    many ``lists`` of hashes the block has, and lies in a part of its own, which is negative.
    """
    task = TaskContext.get().partitionId()

    def sent(held, number):
        ids, keys = (pa.concat_arrays([x[k] for x in held]) for k in (0, 1))
        block = f"{task}-{number}-{crc32(keys.to_numpy().tobytes())}"
        starts = np.cumsum([0] + [len(x[0]) for x in held])
        h = np.concatenate([h for x in held for h, _ in x[3]])
        text = np.concatenate([at + start for x, start in zip(held, starts) for _, at in x[3]])
        # small numbers are sorted by their digits, in far less time than large ones
        order = np.argsort(text.astype(np.min_scalar_type(len(ids))), kind="stable")
        order = order[np.argsort(part_of(h, parts).astype(np.min_scalar_type(parts))[order], kind="stable")]
        h, text = h[order], text[order]
        part = part_of(h, parts)
        head = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        hashes = list_rows(part, h=h.view(np.int64))
        own = list_rows(part[head], text=text[head].astype(np.int32),
                        size=np.diff(np.append(head, len(h))).astype(np.int32))
        n = len(own)
        names = ["part", "block", "lists", "id", "text", "size", "h", *_SUMS]
        yield pa.RecordBatch.from_arrays(
            [own.column("part"), pa.array([block] * n, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(ids.type)),
             own.column("text"), own.column("size"), hashes.column("h"), *[pa.nulls(n, pa.list_(pa.float64()))] * 4], names)
        row = list_rows(np.full(len(ids), -1 - crc32(block.encode()) % parts, np.int32), id=ids,
                        **dict(zip(_SUMS, np.concatenate([x[2] for x in held], axis=1))))
        yield pa.RecordBatch.from_arrays(
            [row.column("part"), pa.array([block]), pa.array([n], pa.int32()), row.column("id"),
             *[pa.nulls(1, pa.list_(t)) for t in (pa.int32(), pa.int32(), pa.int64())], *row.columns[2:]], names)

    held, size, number = [], 0, 0
    for batch in batches:
        for a, b, words in blocks(batch.column(2), NOT_SPACE):
            held.append((batch.column(0)[a:b], batch.column(1)[a:b], *_text_sums(words, common, longest)))
            size += len(words) + b - a
            if size >= GATHERED:
                yield from sent(held, number)
                held, size, number = [], 0, number + 1
    if held:
        yield from sent(held, number)


def _value_lists(values: pa.Table) -> pa.Table:
    """One row for a part of the hashes: what each adds to the known tokens, their logarithms and the corrections."""
    keys, own = np.unique(values["h"].to_numpy(), return_inverse=True)
    is_word, v = values["role"].to_numpy() == WORD, values["v"].to_numpy()
    sums = (np.bincount(own, x, len(keys)) for x in (is_word, v * is_word, v * ~is_word))
    return pa.Table.from_batches([list_rows(np.full(len(keys), values["part"][0].as_py(), np.int32), h=keys,
                                            **dict(zip(_SUMS[1:], sums)))])


def _add_values(rows: pa.Table, values: pa.Table) -> pa.Table:
    """Sums of the texts of each block over the hashes of one part, whose values are given: a row for each block."""
    kept = ["block", "lists", "id", "text", *_SUMS]
    if not len(rows) or rows["part"][0].as_py() < 0:
        return rows.select(kept)
    size, h, keys = flat(rows, "size").to_numpy(), flat(rows, "h").to_numpy(), flat(values, "h").to_numpy()
    own = np.repeat(np.arange(len(size)), size)
    place = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
    found = keys[place] == h if len(keys) else np.zeros(len(h), bool)
    own, place = own[found], place[found]
    ends = rows["text"].combine_chunks().value_lengths().to_numpy().cumsum()
    ends = pa.array(np.append(0, ends).astype(np.int32))
    for c in _SUMS[1:]:
        sums = np.bincount(own, flat(values, c).to_numpy()[place], len(size)).astype(float)
        rows = rows.set_column(rows.column_names.index(c), c, pa.ListArray.from_arrays(ends, pa.array(sums)))
    return rows.select(kept)


def _text_totals(rows: pa.Table) -> pa.Table:
    """Sums of each text of a block over all parts."""
    is_own = rows["lists"].is_valid()
    own, lists = rows.filter(is_own), rows.filter(pc.invert(is_own))
    if len(own) != 1 or own["lists"][0].as_py() != len(lists):
        raise ValueError("a task that ran again read its texts in another order; store them before they are scored")
    ids, text = flat(own, "id"), flat(lists, "text").to_numpy()
    return pa.table({"id": ids, "tokens": flat(own, "tokens"), **{
        c: flat(own, c).to_numpy() + np.bincount(text, flat(lists, c).to_numpy(), len(ids)) for c in _SUMS[1:]}})


def score_texts(docs: DataFrame, train: Column, depth: int = DEPTH, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """log10 probability of every text of ``docs`` under the tree and under its root.

    The tree learns from the rows where ``train`` holds. Returns the id, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, base_score (root) and score (tree).
    Words end at ASCII white space, with A-Z in lower case. A null text is an empty one: its end
    is its only token. Every row gets a row, also if its id is missing or repeated. An empty
    training set knows no token.
    """
    tree = fit_tree(docs.where(train), depth, text_col)
    common = _common(tree)
    kind = docs.schema[id_col].dataType.simpleString()
    parts = part_count(tree.tokens // 2)
    values = stored(merge_parts(
        tree.values.select("h", F.col("part").alias("role"), "v",
                           F.shiftrightunsigned("h", 65 - parts.bit_length()).cast("int").alias("part")),
        _value_lists, "part int, h array<long>, " + ", ".join(f"{c} array<double>" for c in _SUMS[1:])), "tree-values")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("whole"))
    turns = min(TURNS, tree.tokens // TURN_TOKENS + 1)
    scored = []
    for turn in range(turns):
        lists = texts.where(F.pmod("key", F.lit(turns)) == turn).mapInArrow(
            lambda b: _text_lists(b, common, depth + 1, parts),
            f"part int, block string, lists int, id array<{kind}>, text array<int>, size array<int>, h array<long>, {_SUM_LISTS}")
        sums = lists.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(
            _add_values, f"block string, lists int, id array<{kind}>, text array<int>, {_SUM_LISTS}")
        scored.append(stored(sums.groupBy("block").applyInArrow(
            _text_totals, f"id {kind}, " + ", ".join(f"{c} double" for c in _SUMS)), "text-sums"))
    discard(values)
    base = F.col("logs") - F.col("tokens") * float(np.log10(tree.tokens + tree.distinct + 1))
    return reduce(DataFrame.union, scored).select(
        F.col("id").alias(id_col), F.round("tokens").cast("long").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"), F.lit(tree.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("more")).alias("score"))
