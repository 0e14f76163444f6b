"""Removal of passages that repeat across documents.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash. Spark
brings equal hashes together and finds the smallest document id of each; every other
document that holds the window loses it. Repeated windows that touch or overlap merge
into maximal intervals, which are cut from the text.

Window rows are reduced before the shuffle: within one block of texts only the first
document of a hash is sent as a row of its own, and the others travel with it in a
list. A passage that half the corpus shares is thus one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .words import NOT_SPACE, blocks, covered, rolling

#: Windows that a task holds before it sends them on.
HELD_WINDOWS = 1 << 20


def _first_documents(hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row a hash: its smallest id, and the other ids as a list (null if none)."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
    hashes, ids = hashes[fresh], ids[fresh]
    head = np.ones(len(hashes), bool)
    head[1:] = hashes[1:] != hashes[:-1]
    at = np.flatnonzero(head)
    ends = np.append(at[1:], len(ids)) if len(at) else at
    others = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(ends - at - 1)).astype(np.int32)), pa.array(ids[~head]),
        mask=pa.array(ends - at == 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[at].view(np.int64)), pa.array(ids[at]), others], names=["h", "id", "others"])


def _window_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hashes, ids, held = [], [], 0
    for batch in batches:
        names = batch.column(0).to_numpy(zero_copy_only=False)
        for a, _, words in blocks(batch.column(1), NOT_SPACE, lower=False):
            at = words.windows(size)
            if not len(at):
                continue
            hashes.append(rolling(words.hashes(), size)[at])
            ids.append(names[a + words.text_of[at]])
            held += len(at)
            if held >= HELD_WINDOWS:
                yield _first_documents(np.concatenate(hashes), np.concatenate(ids))
                hashes, ids, held = [], [], 0
    if held:
        yield _first_documents(np.concatenate(hashes), np.concatenate(ids))


def _cut(texts: pa.Array, repeated: pa.Array, size: int) -> pa.Array:
    """Cut the windows whose hashes are listed as repeated from each text."""
    n_words, kept, spans = [], [], []
    for a, b, words in blocks(texts, NOT_SPACE, lower=False):
        counts = words.counts
        known = repeated.slice(a, b - a)
        if known.null_count < len(known):
            hashes, at = rolling(words.hashes(), size).view(np.int64), words.windows(size)
        for i in range(b - a):
            lo, hi = words.first[i], words.first[i + 1]
            n_words.append(int(counts[i]))
            if not known[i].is_valid:
                kept.append(words.bytes(i))
                spans.append([])
                continue
            mine = at[np.searchsorted(at, lo):np.searchsorted(at, hi)]
            mine = mine[np.isin(hashes[mine], known[i].values.to_numpy())] - lo
            gone = covered(mine, size, hi - lo)
            edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans.append([{"start": int(s), "stop": int(e)} for s, e in edge.reshape(-1, 2)])
            left = np.flatnonzero(~gone) + lo
            kept.append(b" ".join(words.data[s:e].tobytes()
                                  for s, e in zip(words.start[left], words.end[left])))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
        names=["n_words", "kept_text", "removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """(id, n_words, kept_text, removed) of every row of ``docs``.

    A word is removed if it lies in a window of ``window`` words whose sequence also
    starts in a document with a smaller id; windows are judged on the input texts.
    ``removed`` lists the maximal removed intervals as word positions [start, stop);
    ``kept_text`` holds the other words, joined by single spaces. Words end at ASCII
    white space and keep their case.

    A null text has no words. Texts shorter than a window are kept whole. Rows that
    repeat an id are the same document: they remove nothing from each other. A row
    without id takes no part and is kept whole.
    """
    rows = (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(lambda b: _window_rows(b, window), "h long, id long, others array<long>"))
    same = Window.partitionBy("h")
    later = (rows.withColumn("least", F.min("id").over(same))
             .where("id > least or others is not null")
             .select("h", F.explode(F.concat(
                 F.when(F.col("id") > F.col("least"), F.array("id")).otherwise(F.array().cast("array<long>")),
                 F.coalesce("others", F.array().cast("array<long>")))).alias("_id")))
    found = stored(later, "repeated-windows").groupBy("_id").agg(F.collect_list("h").alias("_h"))
    cut = F.arrow_udf(lambda t, h: _cut(t, h, window),
                      "n_words long, kept_text string, removed array<struct<start: long, stop: long>>")
    joined = docs.select(F.col(id_col), F.col(text_col)).join(
        found, F.col(id_col).cast("long") == F.col("_id"), "left")
    return (joined.select(id_col, cut.asNondeterministic()(text_col, "_h").alias("_cut"))
            .select(id_col, "_cut.*"))
