"""Benchmark passages in training documents, found with suffix arrays.

Each block of training texts gets a suffix array over its words: the suffixes that can
match, in sorted order. Every suffix of the test items is looked up by binary search,
which gives all places where it stands verbatim for a window's length; consecutive
places merge into the longest match and its location.

A suffix can only match if its next words all occur in the test items, so the array
holds just those suffixes. This changes no result and keeps the array small. The texts
are not shuffled.

Test items are sent to every task in groups of at most ``ITEM_BYTES``; a larger
benchmark is searched group by group over the same documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, blocks, covered

ITEM_BYTES = 32 << 20

_MATCH = "array<struct<item_id: string, doc_start: long, item_start: long, n_words: long>>"
_MATCH_ARROW = pa.list_(pa.struct([("item_id", pa.string()), ("doc_start", pa.int64()),
                                   ("item_start", pa.int64()), ("n_words", pa.int64())]))


class _Items:
    """The test items as numbered words, and their distinct windows."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        texts, hashes, lengths = [t for _, t in items], [], []
        for _, _, words in blocks(pa.array(texts, pa.string()), ALPHANUMERIC):
            hashes.append(words.hashes())
            lengths.extend(words.counts)
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.vocabulary = np.unique(flat)
        codes = np.searchsorted(self.vocabulary, flat).astype(">u4") + 1
        #: window as bytes -> (item, place in the item) of each occurrence
        self.windows: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        #: least length of a window that begins with each word; none: longer than any text
        self.needed = np.full(len(self.vocabulary) + 1, 1 << 40, np.int64)
        self.names, self.sizes, at = [n for n, _ in items], [], 0
        for k, n in enumerate(lengths):
            size, own = min(window, int(n)), codes[at:at + n].astype(">u4")
            at += n
            self.sizes.append(size)
            for j in range(n - size + 1 if size else 0):
                self.windows[own[j:j + size].tobytes()].append((k, j))
                self.needed[own[j]] = min(self.needed[own[j]], size)
        self.longest = max(self.sizes, default=0)


def _suffixes(codes: np.ndarray, stop: np.ndarray, needed: np.ndarray,
              longest: int) -> tuple[list[bytes], np.ndarray]:
    """Suffix array of the positions that can match: sorted suffixes, their places.

    A suffix ends before the first word that no test item has, at the end of its text,
    or at a window's length, beyond which the order does not matter to a search.
    """
    n = len(codes)
    limit = np.minimum.accumulate(np.where(codes == 0, np.arange(n), n)[::-1])[::-1]
    run = np.minimum(limit, stop) - np.arange(n)
    at = np.flatnonzero((codes > 0) & (run >= needed[codes]))
    data = codes.astype(">u4").tobytes()
    keys = [data[4 * i:4 * (i + min(r, longest))] for i, r in zip(at.tolist(), run[at].tolist())]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return [keys[i] for i in order], at[order] if order else at


def _search(texts: pa.Array, earlier: pa.Array, items: _Items) -> pa.Array:
    n_words, matches = [], []
    for a, b, words in blocks(texts, ALPHANUMERIC):
        found: list[list[dict]] = [earlier[a + i].as_py() or [] for i in range(b - a)]
        n_words.extend(words.counts)
        matches.extend(found)
        if not len(words) or not len(items.vocabulary):
            continue
        hashes = words.hashes()
        place = np.searchsorted(items.vocabulary, hashes)
        place[place == len(items.vocabulary)] = 0
        codes = np.where(items.vocabulary[place] == hashes, place + 1, 0)
        stop = np.repeat(words.first[1:], words.counts)
        suffixes, at = _suffixes(codes, stop, items.needed, items.longest)
        if not suffixes:
            continue
        spots = defaultdict(list)  # places on one diagonal of a text and an item belong together
        for key, owners in items.windows.items():
            lo = bisect_left(suffixes, key)
            if lo == len(suffixes) or not suffixes[lo].startswith(key):
                continue
            hi = bisect_right(suffixes, key + b"\xff" * 4, lo)
            for i in at[lo:hi].tolist():
                for k, j in owners:
                    spots[k, i - j].append(i)
        for (k, diagonal), starts in spots.items():
            starts = np.sort(starts)
            text = np.searchsorted(words.first, starts, "right") - 1
            breaks = np.flatnonzero((np.diff(starts) > 1) | (np.diff(text) > 0)) + 1
            for part in np.split(np.arange(len(starts)), breaks):
                s, e, t = int(starts[part[0]]), int(starts[part[-1]]), int(text[part[0]])
                found[t].append({"item_id": items.names[k], "doc_start": s - int(words.first[t]),
                                 "item_start": s - diagonal, "n_words": e - s + items.sizes[k]})
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(matches, _MATCH_ARROW)], names=["n_words", "matches"])


def _count_hit(n_words: pa.Array, matches: pa.Array) -> pa.Array:
    out = []
    for n, found in zip(n_words, matches):
        found = found.as_py()
        out.append(int(covered(np.array([m["doc_start"] for m in found]),
                               np.array([m["n_words"] for m in found]), n.as_py()).sum())
                   if found else 0)
    return pa.array(out, pa.int64())


def find_benchmark_matches(docs: DataFrame, items: DataFrame, text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text",
                           window: int = 10, out_col: str = "benchmark") -> DataFrame:
    """Add the struct ``out_col``: n_words, n_hit and the matches of each document.

    A match is a longest run of words that stands verbatim in the document and in a test
    item, over at least ``window`` words (or the whole of a shorter item): item_id,
    doc_start and item_start as word positions from 0, n_words. ``n_hit`` counts the
    document's words inside any match. Words are ASCII letters and digits and characters
    beyond ASCII, with A-Z in lower case.

    Null texts have no words and match nothing; items without words match nothing; repeated
    items are reported under each id. Other columns of ``docs`` are kept as they are.
    """
    sized = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("t"))
    total = sized.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    groups = -(-total // ITEM_BYTES) or 1
    result = docs.withColumn(out_col, F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast(_MATCH).alias("matches")))
    for g in range(groups):
        part = sized if groups == 1 else sized.where(F.pmod(F.xxhash64("id", "t"), F.lit(groups)) == g)
        known = _Items([(r.id, r.t) for r in part.toLocalIterator()], window)
        search = F.arrow_udf(lambda t, m, known=known: _search(t, m, known),
                             f"n_words long, matches {_MATCH}").asNondeterministic()
        result = result.withColumn(out_col, search(text_col, F.col(out_col)["matches"]))
    hit = F.arrow_udf(_count_hit, "long").asNondeterministic()
    return result.withColumn(out_col, F.struct(
        F.col(out_col)["n_words"].alias("n_words"),
        hit(F.col(out_col)["n_words"], F.col(out_col)["matches"]).alias("n_hit"),
        F.col(out_col)["matches"].alias("matches")))


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their own columns."""
    name = "_benchmark"
    while name in docs.columns:
        name += "_"
    return find_benchmark_matches(docs, items, window=window, out_col=name) \
        .where(F.col(name)["n_hit"] == 0).drop(name)
