"""Quality rules on documents, and verdicts on the hosts they come from.

Rule failures are counted per host. A host's failure rate is shrunk toward the rate that is
usual among hosts by an empirical beta prior, so that a host with few documents is not judged
by chance. A host whose shrunk rate is too high loses all its documents; on other hosts each
document stands by its own rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .beta import beta_prior, shrunk
from .store import stored
from .words import NOT_SPACE, blocks, covered, mix, rolling

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
LEAST_WORDS, MOST_REPEATED = 10, 0.20
#: Most symbols a word, most lines that repeat another, least and greatest mean length of words.
MOST_SYMBOLS, MOST_DUP_LINES, WORD_LENGTH = 0.1, 0.3, (3, 10)
#: Shrunk failure rate from which a host is rejected as a whole.
REJECTED_HOST = 0.8

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = (*_COUNTS, "n_lines")


def _measure(texts: pa.Array) -> pa.Array:
    columns: list[list] = [[] for _ in _MEASURES]
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    for a, b, words in blocks(texts, NOT_SPACE, lower=False):
        hashes, size = words.hashes(), REPEAT_WINDOW
        chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        signs = np.append(0, np.cumsum(symbol[words.data]))
        in_words = np.append(0, np.cumsum(chars[words.end] - chars[words.start]))
        at = words.windows(size)
        # equal windows of one text: the text's number is part of the hash
        keys = rolling(hashes, size)[at] ^ mix(words.text_of[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
        repeated = np.append(0, np.cumsum(covered(twice, size, len(words))))
        lines, repeats = [], []
        for i in range(b - a):
            seen, n = set(), 0
            for line in words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split(b"\n"):
                if line in seen:
                    n += 1
                elif line.strip():
                    seen.add(line)
            lines.append(len(seen) + n)
            repeats.append(n)
        lo, hi = words.first[:-1], words.first[1:]
        for column, values in zip(columns, (
                words.counts, in_words[hi] - in_words[lo],
                signs[words.offsets[1:]] - signs[words.offsets[:-1]], repeats,
                repeated[hi] - repeated[lo], lines)):
            column.extend(values)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(_MEASURES))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", rejected_host: float = REJECTED_HOST) -> DataFrame:
    """Rule counts and verdicts of every row of ``docs``.

    Returns the id, the host, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    five-word windows that the text holds twice or more), base_failed (fewer than
    ``LEAST_WORDS`` words or more than ``MOST_REPEATED`` of them repeated), host_rate (the
    host's shrunk failure rate), host_failed and kept.

    A document fails if ``base_failed`` holds, or if it has too many symbols or repeated lines or
    words of unusual mean length. All these failures count for the host and for ``kept``.

    A null text has no words and fails. Rows without host form one host of their own.
    """
    measure = F.arrow_udf(_measure, ", ".join(f"{c} long" for c in _MEASURES)).asNondeterministic()
    limit = round(100 * MOST_REPEATED)
    judged = stored(
        docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                    measure(text_col).alias("m")).select("id", "host", "m.*")
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words") > limit * F.col("n_words")))
        .withColumn("failed", F.col("base_failed") | (F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"))
                    | (F.col("n_dup_lines") > MOST_DUP_LINES * F.col("n_lines"))
                    | ~F.col("word_chars").between(*(x * F.col("n_words") for x in WORD_LENGTH))),
        "judged-documents")
    hosts = stored(judged.groupBy("host").agg(
        F.sum(F.col("failed").cast("long")).alias("failures"),
        F.count(F.lit(1)).alias("documents")), "judged-hosts")
    rates = hosts.select(F.col("host").alias("_host"),
                         shrunk("failures", "documents", beta_prior(hosts, "failures", "documents"))
                         .alias("host_rate"))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("_host")))
            .withColumn("host_failed", F.col("host_rate") >= rejected_host)
            .select(F.col("id").alias(id_col), F.col("host").alias(host_col), *_COUNTS, "base_failed",
                    "host_rate", "host_failed", (~F.col("failed") & ~F.col("host_failed")).alias("kept")))
