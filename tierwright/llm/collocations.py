"""Phrases whose words stand together more often than chance has it, found in every language.

Phrases are counted level by level. A phrase of three words can only be frequent if both of its
pairs are, and a pair only if both words are, so each level looks at what the one before left.

A task counts phrases in a hash trie. Its leaves are hash tables that each cover a range of
prefixes; one that grows too large bursts into two at a word boundary, first between first words
and then, below a single first word, between second words. When the trie is full, whole leaves are
spilled as sorted runs, cut by prefix. Spark brings the runs of a prefix partition together, where
they are merged. Prefixes are one word long, and two below very common words, whose phrases would
fill a partition otherwise.

Words are known by 64-bit hashes that include the language; the words themselves are joined to the
frequent phrases at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bitmaps import Bitmap, bitmap_of
from .key_lists import flat, list_rows, merge_parts, part_count, part_of
from .store import stored
from .words import Words, blocks, mix

#: Characters that end a piece of text; no phrase reaches across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~(_IS_BREAK | np.isin(np.arange(256), list(b" \t")))
#: Bits of a word's number within a trie; three words fill a 64-bit key.
WORD_BITS = 21
#: Entries of a leaf from which it bursts, and of a trie from which it spills.
BURST, FULL = 1 << 16, 3 << 19
#: Phrases added to a trie at once; their words always fit into an empty one.
ADDED = 1 << 19
#: Words that a task gathers before it sends their counts on.
GATHERED = 1 << 21
#: Share of all words from which a first word is too common to be a prefix of its own.
COMMON_SHARE = 1e-3
#: Groups in which the phrases of a language compete, one level after the other.
HEATS = (4096, 64, 1)


class PhraseTrie:
    """Exact counts of phrases of ``size`` words, given by 64-bit word hashes."""

    def __init__(self, size: int) -> None:
        self.size = size
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[int, int] = {}
        self.lowest = np.zeros(1, np.int64)  # smallest key of each leaf
        self.leaves: list[Counter] = [Counter()]

    def add(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count the rows of ``phrases``; yields what has to be spilled for it."""
        words, place = np.unique(phrases, return_inverse=True)
        if len(self.numbers) + len(words) > 1 << WORD_BITS:
            yield from self.spill(0)
        numbers = self.numbers
        own = np.array([numbers.setdefault(w, len(numbers)) for w in words.tolist()], np.int64)
        keys = reduce(lambda key, n: key << WORD_BITS | n, own[place.reshape(phrases.shape)].T)
        leaf = np.searchsorted(self.lowest, keys, "right") - 1
        keys = keys[np.argsort(leaf, kind="stable")]
        ends = np.cumsum(np.bincount(leaf, minlength=len(self.leaves)))
        for i in np.flatnonzero(np.diff(ends, prepend=0))[::-1].tolist():  # from the last: bursts move later leaves
            self.leaves[i].update(keys[ends[i - 1] if i else 0:ends[i]].tolist())
            if len(self.leaves[i]) > BURST:
                self._burst(i)
        if sum(map(len, self.leaves)) > FULL:
            yield from self.spill(FULL // 2)

    def _burst(self, i: int) -> None:
        """Split leaf i in two at the word boundary nearest to its middle."""
        keys = np.sort(np.fromiter(self.leaves[i], np.int64))
        for below in range(self.size - 1, -1, -1):  # words after the prefix
            prefix = keys >> WORD_BITS * below
            if prefix[0] != prefix[-1]:
                middle = prefix[len(keys) // 2]
                cut = int(middle if middle != prefix[0] else prefix[np.searchsorted(prefix, middle, "right")])
                cut <<= WORD_BITS * below
                break
        old = self.leaves[i]
        self.leaves[i:i + 1] = [Counter({k: n for k, n in old.items() if k < cut}),
                                Counter({k: n for k, n in old.items() if k >= cut})]
        self.lowest = np.insert(self.lowest, i + 1, cut)

    def spill(self, left: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the largest leaves until ``left`` entries remain: word hashes and counts of each."""
        held = sum(map(len, self.leaves))
        hashes = np.fromiter(self.numbers, np.uint64, len(self.numbers))
        for leaf in sorted(self.leaves, key=len, reverse=True):
            if held <= left or not leaf:
                break
            keys = np.fromiter(leaf, np.int64, len(leaf))
            counts = np.fromiter(leaf.values(), np.int64, len(leaf))
            numbers = [keys >> WORD_BITS * k & (1 << WORD_BITS) - 1 for k in range(self.size - 1, -1, -1)]
            held -= len(leaf)
            leaf.clear()
            yield hashes[np.stack(numbers, axis=1)], counts
        if not left:
            self._clear()


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _word_ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, Words, int]]:
    """Per block of texts: word ids, whether each word follows the one before it, the words, first text."""
    langs = batch.column("lang").dictionary_encode()
    own = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest())
                    for x in langs.dictionary.to_pylist()], np.uint64)
    lang = own[langs.indices.to_numpy()] if len(own) else own
    for a, _, words in blocks(batch.column("text"), _IS_WORD):
        text = words.text_of
        breaks = np.append(0, np.cumsum(_IS_BREAK[words.data]))
        joined = np.zeros(len(words), bool)
        joined[1:] = (text[1:] == text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
        yield mix(words.hashes() ^ mix(lang[a + text])), joined, words, a


def _texts_of(words: Words, at: np.ndarray) -> pa.Array:
    """The words at the given places, as an Arrow column."""
    size = words.end[at] - words.start[at]
    ends = np.append(0, np.cumsum(size))
    data = words.data[np.repeat(words.start[at] - ends[:-1], size) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _word_counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    def sent(held):
        ids, counts, langs = (np.concatenate(c) for c in list(zip(*held))[:3])
        texts = pa.concat_arrays([h[3] for h in held])
        keys, at, own = np.unique(ids, return_index=True, return_inverse=True)
        return list_rows(part_of(keys, parts), h=keys.view(np.int64), lang=pa.array(langs[at]),
                         n=np.bincount(own, counts, len(keys)).astype(np.int64), word=texts.take(pa.array(at)))

    held, size = [], 0
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for ids, _, words, a in _word_ids(batch):
            keys, at, n = np.unique(ids, return_index=True, return_counts=True)
            held.append((keys, n, langs[a + words.text_of[at]], _texts_of(words, at)))
            size += len(keys)
            if size >= GATHERED:
                yield sent(held)
                held, size = [], 0
    if size:
        yield sent(held)


def _merge_words(rows: pa.Table) -> pa.Table:
    h, n = flat(rows, "h").to_numpy(), flat(rows, "n").to_numpy()
    keys, at, own = np.unique(h, return_index=True, return_inverse=True)
    return pa.table({"h": keys, "n": np.bincount(own, n, len(keys)).astype(np.int64),
                     "lang": flat(rows, "lang").take(pa.array(at)), "word": flat(rows, "word").take(pa.array(at))})


def _phrase_counts(batches: Iterator[pa.RecordBatch], size: int, shorter: Bitmap, common: np.ndarray,
                   parts: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the phrases of ``size`` words whose shorter parts may be frequent."""
    def sent(phrases, counts):
        first = phrases[:, 0]
        prefix = np.where(np.isin(first, common), _pair_hash(first, phrases[:, 1]), mix(first))
        order = np.lexsort((*phrases.T[::-1], part_of(prefix, parts)))
        return list_rows(part_of(prefix[order], parts), n=counts[order],
                         **{f"w{k + 1}": phrases[order, k].view(np.int64) for k in range(size)})

    trie = PhraseTrie(size)
    for batch in batches:
        for ids, joined, _, _ in _word_ids(batch):
            if size == 2:
                known = shorter.may_hold(ids)
                at = np.flatnonzero(joined[1:] & known[1:] & known[:-1]) + 1
            else:
                pair = joined[1:] & shorter.may_hold(_pair_hash(ids[:-1], ids[1:]))
                at = np.flatnonzero(pair[1:] & pair[:-1]) + 2
            for some in np.split(at, range(ADDED, len(at), ADDED)):
                for run in trie.add(np.stack([ids[some - k] for k in range(size - 1, -1, -1)], axis=1)):
                    yield sent(*run)
    for run in trie.spill():
        yield sent(*run)


def _merge_phrases(rows: pa.Table, size: int, least: int) -> pa.Table:
    """Sum equal phrases of all sorted runs of a prefix partition and keep the frequent ones."""
    names = [f"w{k + 1}" for k in range(size)]
    words = [flat(rows, c).to_numpy() for c in names]
    order = np.lexsort(words[::-1])  # a merge: the runs are sorted
    words, n = [w[order] for w in words], flat(rows, "n").to_numpy()[order]
    at = np.flatnonzero(reduce(np.logical_or, (np.diff(w, prepend=~w[:1]) != 0 for w in words)))
    total = np.add.reduceat(n, at) if len(n) else n
    kept = total >= least
    found = [w[at][kept] for w in words]
    key = _pair_hash(*(w.view(np.uint64) for w in found[:2])).view(np.int64)
    return pa.table({**dict(zip(names, found)), "n": total[kept], "h": key})


def _cut(whole: Column, left: Column, right: Column, words: int) -> Column:
    """Score of a phrase cut after so many words; decimals hold products beyond 64 bits."""
    a, l, r = (c.cast("decimal(18,0)") for c in (whole, left, right))
    return F.struct(F.call_function("div", a * a * 1_000_000, l * r).alias("score"), F.lit(words).alias("words"),
                    left.alias("l"), right.alias("r"))


def mine_collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language, ranked by how firmly they hold together.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (occurrences of the two parts
    that it is cut into), n (words of the language) and score, which is a * a / (l * r) in millionths,
    rounded down. The lowest-scoring cut counts, the earlier one of equals. Only phrases that occur
    ``least`` times are ranked; a pair is left out if a longer such phrase holds it and occurs
    ``covered`` percent as often. Equal scores rank by occurrences and then by phrase.

    Words are separated by spaces and tabs, A-Z is read in lower case, and phrases end at
    punctuation and line ends. A null text is empty; a null language is ``und``. Repeated rows count
    each time. A language without frequent phrases has no rows, nor has an empty table. Words are
    told apart by 64-bit hashes.
    """
    source = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = part_count(size // 8)
    words = stored(merge_parts(source.mapInArrow(
        lambda b: _word_counts(b, parts),
        "part int, h array<long>, lang array<string>, n array<long>, word array<string>"),
        _merge_words, "h long, n long, lang string, word string"), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    n_words = words.agg(F.sum("n")).first()[0] or 0
    # bounded: at most 1 / COMMON_SHARE words are so common
    common = words.where(F.col("n") > COMMON_SHARE * n_words).select("h").toArrow()["h"].to_numpy().view(np.uint64)
    frequent = words.where(F.col("n") >= least)

    def phrases(n: int, shorter: Bitmap) -> DataFrame:
        names = [f"w{k + 1}" for k in range(n)]
        runs = source.mapInArrow(lambda b: _phrase_counts(b, n, shorter, common, parts),
                                 "part int, n array<long>, " + ", ".join(f"{c} array<long>" for c in names))
        return stored(merge_parts(runs, lambda t: _merge_phrases(t, n, least),
                                  ", ".join(f"{c} long" for c in names) + ", n long, h long"), "phrases")

    def word(k: int) -> DataFrame:
        return frequent.select(F.col("h").alias(f"w{k}"), F.col("n").alias(f"n{k}"), F.col("word").alias(f"t{k}"),
                               *([F.col("lang")] if k == 1 else []))

    pairs = stored(phrases(2, bitmap_of(frequent)).join(word(1), "w1").join(word(2), "w2"), "pairs")
    triples = phrases(3, bitmap_of(pairs))
    longer = (triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n"))
              .groupBy("w1", "w2").agg(F.max("n").alias("longest")))
    two = (pairs.join(longer, ["w1", "w2"], "left")
           .where(F.col("longest").isNull() | (100 * F.col("longest") < covered * F.col("n")))
           .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), F.col("n").alias("a"),
                   F.array(_cut(F.col("n"), F.col("n1"), F.col("n2"), 1)).alias("cuts")))
    head = pairs.select("lang", "w1", "w2", "t1", "t2", "n1", F.col("n").alias("n12"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("t2").alias("t3"),
                        F.col("n2").alias("n3"), F.col("n").alias("n23"))
    three = (triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
             .select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), F.col("n").alias("a"),
                     F.array(_cut(F.col("n"), F.col("n1"), F.col("n23"), 1),
                             _cut(F.col("n"), F.col("n12"), F.col("n3"), 2)).alias("cuts")))
    best = F.array_min("cuts")
    ranked = two.union(three).select("lang", "phrase", "a", best["l"].alias("l"), best["r"].alias("r"),
                                     best["score"].alias("score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in HEATS:  # so that few rows reach the task that ranks a language
        heat = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*order)
        ranked = ranked.withColumn("rank", F.row_number().over(heat).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
