"""Document quality from the text and from the site it came from.

A logistic classifier on the form of the text gives each document its own evidence. The
classifier's expectations are summed by host and by path within the host. A host's share of
good documents is shrunk toward the corpus, a path's toward its host; how strongly follows
from how much hosts, and paths within hosts, really differ. The document's score adds what
its path says beyond the corpus average to its own evidence.

The classifier is fitted from the features of at most ``SAMPLE`` labelled documents, those
with the smallest id hashes. Everything else covers all documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .beta import LEAST_PRIOR, MOST_PRIOR, beta_prior, shrunk
from .logistic import fit_logistic
from .store import stored
from .words import NOT_SPACE, blocks, mix

SAMPLE = 20_000
#: A document's own log odds count up to this much.
CLEAR = 12.0


def _form(texts: pa.Array) -> np.ndarray:
    """What the form of each text says: length, variety, capitals, signs, line ends."""
    rows = []
    code = np.arange(256)
    capital = (code >= 65) & (code <= 90)
    sign = np.isin(code, list(b"!#$%&*+/<=>@\\^_`|~{}[]"))
    digit = (code >= 48) & (code <= 57)
    for _, _, words in blocks(texts, NOT_SPACE, lower=False):
        n = words.counts
        keys = np.sort(words.hashes() ^ mix(words.text_of.astype(np.uint64) + np.uint64(1)))
        # distinct words of each text: first occurrence of each (text, word)
        _, at = np.unique(words.hashes() ^ mix(words.text_of.astype(np.uint64) + np.uint64(1)),
                          return_index=True)
        distinct = np.bincount(words.text_of[at], minlength=len(n)) if len(keys) else np.zeros(len(n))
        size = np.maximum(np.diff(words.offsets), 1)

        def share(table):
            sums = np.append(0, np.cumsum(table[words.data]))
            return (sums[words.offsets[1:]] - sums[words.offsets[:-1]]) / size

        least = np.maximum(n, 1)
        variety = distinct / least
        length = np.log1p(n)
        rows.append(np.stack([
            length, variety, variety ** 2, variety * length, share(capital), share(sign),
            share(digit), size / least / 10, np.minimum(size / least / 10, 3) ** 2,
            share(code == 10) * 10, np.minimum(share(sign) * 20, 1), np.minimum(share(capital) * 5, 1),
            np.ones(len(n))], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 13))


def _as_lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1],
                                    pa.array(x.reshape(-1)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, train: Column | None = None,
                  sample: int = SAMPLE) -> np.ndarray:
    """Classifier weights from ``labels`` (doc_id, quality 0 or 1); ``train`` limits its rows.

    Without labels of both classes the classifier gives every text the share of good labels.
    """
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .where("quality in (0, 1) and doc_id is not null")
    if train is not None:
        marks = marks.where(train)
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    form = F.arrow_udf(lambda t: _as_lists(_form(t)), "array<double>").asNondeterministic()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", form("text").alias("x")).orderBy("doc_id", "x").collect())
    good = np.array([r.quality for r in rows], float)
    if not 0 < good.sum() < len(good):
        share = (good.sum() + 0.5) / (len(good) + 1)
        return np.append(np.zeros(12), math.log(share / (1 - share)))
    return fit_logistic(np.array([r.x for r in rows]), good, ridge=0.1)


def _odds(p: Column | float):
    return F.log(p / (1 - p)) if isinstance(p, Column) else math.log(p / (1 - p))


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text", host_col: str = "host", path_col: str = "path") -> DataFrame:
    """(id, text_score, host_rate, path_rate, score) of every row of ``docs``.

    ``text_score`` is the classifier's probability of a good document, ``host_rate`` and
    ``path_rate`` are the shrunk shares of good documents at the site, and ``score`` is the
    combined probability. Null texts are scored as empty ones; rows without host or path
    share a group of their own.
    """
    own = F.arrow_udf(lambda t: pa.array(np.clip(_form(t) @ weights, -CLEAR, CLEAR)),
                      "double").asNondeterministic()
    scored = stored(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                                F.col(path_col).alias("path"), own(text_col).alias("odds"))
                    .withColumn("text_score", 1 / (1 + F.exp(-F.col("odds")))), "quality-evidence")
    paths = stored(scored.groupBy("host", "path").agg(F.sum("text_score").alias("good"),
                                                      F.count(F.lit(1)).alias("n")), "quality-paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")),
                   "quality-hosts")
    prior = beta_prior(hosts, "good", "n")
    rates = hosts.select(F.col("host").alias("_host"), shrunk("good", "n", prior).alias("host_rate"))
    within = paths.join(rates, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    # how much paths differ from their host beyond chance sets the weight of the host's rate
    chance = F.col("host_rate") * (1 - F.col("host_rate"))
    spread = within.agg(
        F.sum(F.pow(F.col("good") / F.col("n") - F.col("host_rate"), F.lit(2)) * F.col("n") - chance).alias("v"),
        F.sum("n").alias("n"), F.sum(chance * F.col("n")).alias("c")).first()
    weight = MOST_PRIOR if not spread.n or spread.v <= 0 else spread.c / spread.v - 1
    weight = min(max(weight, LEAST_PRIOR), MOST_PRIOR)
    sites = stored(within.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "host_rate",
        ((F.col("good") + weight * F.col("host_rate")) / (F.col("n") + weight)).alias("path_rate")),
        "quality-sites")
    usual = _odds(prior[0] / sum(prior))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("_host"))
                        & F.col("path").eqNullSafe(F.col("_path")))
            .select(F.col("id").alias(id_col), "text_score", "host_rate", "path_rate",
                    (1 / (1 + F.exp(-(F.col("odds") + _odds(F.col("path_rate")) - usual)))).alias("score")))
