"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents. A word (or word beginning) that stands in far more toxic
documents than chance allows marks the words of toxic documents, which gives labelled
tokens; documents labelled clean have only clean tokens. The chain is trained on these,
its forward-backward marginals say how likely each word belongs to a toxic span, and a
logistic function of their sum, their peak and the text's length is the document's score.

The model is fitted on the cluster's driver from a bounded number of labelled documents
(``SAMPLE`` of each class, those with the smallest id hashes). Every text is then scored
whole where it lies; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .logistic import fit_logistic, sigmoid
from .words import ALPHANUMERIC, Words, blocks

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 1000
#: Likelihood ratio from which a word or beginning marks toxic tokens.
MARKED = 20.0
PREFIXES = (4, 5)  # in bytes
SLOTS = 1 << 16
STEPS = 40
RATE = 0.5
RIDGE = 1e-4


@dataclass
class Chain:
    """Two states, clean and toxic. Scores are those of toxic against clean."""

    keys: np.ndarray  # feature hash in each slot; 0: none
    weights: np.ndarray  # its score, in log units
    bias: float
    moves: np.ndarray  # scores of (start toxic, clean to toxic, toxic to clean, toxic to toxic)
    calibration: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings, one row a word."""
    columns = [words.hashes()]
    for k, size in enumerate(PREFIXES):
        end = words.start + size
        h = words.span_hashes(words.start, np.minimum(end, words.end)) + np.uint64(k + 1)
        columns.append(np.where(end <= words.end, h, np.uint64(0)))
    return np.stack(columns, axis=1)


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """r[t] = (a[t] + b[t] r[t-1]) / (c[t] + d[t] r[t-1]) with r[-1] = 0, in square-root steps.

    The chain is cut into pieces that advance together: first each piece is reduced to one
    2 by 2 matrix, then the pieces are joined, then all are run from their true start.
    """
    n = len(a)
    steps = int(np.sqrt(n)) + 1
    pieces = -(-n // steps)
    pad = pieces * steps - n

    def split(x, fill):
        return np.ascontiguousarray(np.append(x, np.full(pad, fill)).reshape(pieces, steps).T)

    a, b, c, d = split(a, 0.0), split(b, 1.0), split(c, 1.0), split(d, 0.0)
    p, q, s, t = np.ones(pieces), np.zeros(pieces), np.zeros(pieces), np.ones(pieces)
    for k in range(steps):
        p, s = b[k] * p + a[k] * s, d[k] * p + c[k] * s
        q, t = b[k] * q + a[k] * t, d[k] * q + c[k] * t
        top = np.maximum(np.maximum(p, q), np.maximum(s, t))
        p, q, s, t = p / top, q / top, s / top, t / top
    r, begin = 0.0, np.zeros(pieces)
    for i in range(pieces):
        begin[i] = r
        r = (p[i] * r + q[i]) / (s[i] * r + t[i])
    out, r = np.empty((steps, pieces)), begin
    for k in range(steps):
        r = (a[k] + b[k] * r) / (c[k] + d[k] * r)
        out[k] = r
    return out.T.reshape(-1)[:n]


def _messages(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's own odds of being toxic, those with all words before it, and those of all words after it."""
    odds = np.exp(np.clip(scores, -30, 30))
    start, enter, leave, stay = np.exp(np.clip(moves, -30, 30))
    one = np.ones(len(odds))
    forward = _scan(np.where(starts, start, enter) * odds, np.where(starts, 0, stay) * odds,
                    one, np.where(starts, 0, leave))
    # backward: q[t] = (leave + stay x) / (1 + enter x), x = odds[t+1] q[t+1]; at a text's end 1
    last = np.append(starts[1:], True)[::-1]
    after = np.append(odds[1:], 0.0)[::-1]
    backward = _scan(np.where(last, 1, leave), np.where(last, 0, stay * after),
                     one, np.where(last, 0, enter * after))[::-1]
    return odds, forward, backward


def marginals(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward probability that each word is toxic.

    ``scores`` are the words' own scores, ``starts`` marks the first word of each text;
    texts do not influence each other.
    """
    if not len(scores):
        return np.zeros(0)
    _, forward, backward = _messages(scores, starts, moves)
    both = forward * backward
    return both / (1 + both)


def move_marginals(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probabilities that a word and the next are clean and toxic, toxic and clean, or both toxic.

    One column for each two neighbours; where a new text starts between them, it means nothing.
    """
    if not len(scores):
        return np.zeros((3, 0))
    odds, forward, backward = _messages(scores, starts, moves)
    _, enter, leave, stay = np.exp(np.clip(moves, -30, 30))
    before, after = forward[:-1], (odds * backward)[1:]
    joint = np.stack([enter * after, leave * before, stay * before * after])
    return joint / (1 + joint.sum(axis=0))


def _word_scores(chain: Chain, features: np.ndarray) -> np.ndarray:
    slot = (features >> np.uint64(48)).astype(np.int64)
    return chain.bias + np.where(chain.keys[slot] == features, chain.weights[slot], 0).sum(axis=1)


def _summary(p: np.ndarray, words: Words) -> np.ndarray:
    """What a document's score rests on: sum and peak of its marginals, and its length."""
    n, full = words.counts, words.counts > 0
    total, peak = np.zeros(len(n)), np.zeros(len(n))
    if len(p):
        total[full] = np.add.reduceat(p, words.first[:-1][full])
        peak[full] = np.maximum.reduceat(p, words.first[:-1][full])
    return np.stack([np.log1p(total), peak, np.log1p(total / np.maximum(n, 1) * 1000),
                     np.log1p(n), np.ones(len(n))], axis=1)


def _starts(words: Words) -> np.ndarray:
    out = np.zeros(len(words), bool)
    out[words.first[:-1][words.counts > 0]] = True
    return out


def fit(texts: list[str], toxic: np.ndarray, share: float) -> Chain:
    """Fit the chain and the document score; ``share`` is the toxic share to expect."""
    column, toxic = pa.array(texts, pa.string()), np.asarray(toxic, bool)
    parts = [(a, b, w, _features(w)) for a, b, w in blocks(column, ALPHANUMERIC)]
    # documents of each class that hold each feature
    seen = []
    for a, _, words, features in parts:
        text = np.repeat(words.text_of + a, features.shape[1])
        pairs = np.unique(np.stack([features.reshape(-1), text.astype(np.uint64)]), axis=1)
        seen.append(pairs[:, pairs[0] != 0])
    pairs = np.concatenate(seen, axis=1) if seen else np.zeros((2, 0), np.uint64)
    keys, index = np.unique(pairs[0], return_inverse=True)
    all_in = np.bincount(index, minlength=len(keys)).astype(float)
    toxic_in = np.bincount(index, toxic[pairs[1].astype(np.int64)], minlength=len(keys))
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    clean_in = all_in - toxic_in
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(toxic_in > 0, toxic_in * np.log(toxic_in / (all_in * rate)), 0)
                     + np.where(clean_in > 0, clean_in * np.log(clean_in / (all_in * (1 - rate))), 0))
    pointed = (ratio >= MARKED) & (toxic_in > all_in * rate)
    marked = keys[pointed & (clean_in <= 0.05 * toxic_in)]
    # the chain learns a weight for every telling feature; the strongest one takes a slot
    order = np.flatnonzero(pointed)[np.argsort(ratio[pointed])]
    chain = Chain(np.zeros(SLOTS, np.uint64), np.zeros(SLOTS), -6.0, np.array([0.0, 0.0, 0.0, 0.0]),
                  np.zeros(5))
    chain.keys[(keys[order] >> np.uint64(48)).astype(np.int64)] = keys[order]
    train = []
    for a, _, words, features in parts:
        label = np.isin(features, marked).any(axis=1) & toxic[a + words.text_of]
        known = ~toxic[a + words.text_of]
        if label.any():  # a toxic document without marks says nothing about its words
            known |= np.isin(words.text_of, np.unique(words.text_of[label]))
        slot = (features >> np.uint64(48)).astype(np.int64)
        word, column = np.nonzero((features != 0) & (chain.keys[slot] == features))
        train.append((_starts(words), word, slot[word, column], label.astype(float), known))
    if len(marked):
        _ascend(chain, train)
    summary = [_summary(marginals(_word_scores(chain, f), _starts(w), chain.moves), w)
               for _, _, w, f in parts]
    if summary and 0 < toxic.sum() < len(toxic):
        chain.calibration = fit_logistic(np.concatenate(summary), toxic)
        chain.calibration[-1] += (np.log(share) - np.log1p(-share)
                                  - np.log(toxic.sum() / (~toxic).sum()))
    else:
        chain.calibration[-1] = np.log(share) - np.log1p(-share)
    return chain


def _ascend(chain: Chain, train: list[tuple]) -> None:
    """Raise the likelihood of the token labels by adaptive gradient steps."""
    total = sum(known.sum() for *_, known in train)
    size = np.full(SLOTS + 5, 1e-8)
    for _ in range(STEPS):
        gradient = np.zeros(SLOTS + 5)
        for starts, word, slot, label, known in train:
            scores = np.bincount(word, chain.weights[slot], minlength=len(starts))
            p = marginals(chain.bias + scores, starts, chain.moves)
            error = np.where(known, label - p, 0)
            gradient[:SLOTS] += np.bincount(slot, error[word], minlength=SLOTS)
            gradient[SLOTS] += error.sum()
            # moves: labelled against expected pairs of neighbours
            inner = ~starts[1:] & known[1:]
            labelled = np.stack([(1 - label[:-1]) * label[1:], label[:-1] * (1 - label[1:]), label[:-1] * label[1:]])
            expected = move_marginals(chain.bias + scores, starts, chain.moves)
            gradient[SLOTS + 2:] += (labelled - expected)[:, inner].sum(axis=1)
            gradient[SLOTS + 1] += error[starts].sum()
        gradient /= max(total, 1)
        gradient[:SLOTS] -= RIDGE * chain.weights / max(np.count_nonzero(chain.keys), 1)
        size += gradient ** 2
        step = RATE * gradient / np.sqrt(size)
        chain.weights += np.where(chain.keys > 0, step[:SLOTS], 0)
        chain.bias += step[SLOTS]
        chain.moves = chain.moves + step[SLOTS + 1:]


_RESULT = "score double, spans array<struct<start: int, stop: int, score: double>>"


def _score(texts: pa.Array, chain: Chain) -> pa.Array:
    scores, spans = [], []
    for _, _, words in blocks(texts, ALPHANUMERIC):
        p = marginals(_word_scores(chain, _features(words)), _starts(words), chain.moves)
        scores.append(sigmoid(_summary(p, words) @ chain.calibration))
        found = [[] for _ in words.counts]
        hot = np.flatnonzero(p >= 0.5)
        if len(hot):
            text = words.text_of[hot]
            new = np.flatnonzero(np.append(True, (np.diff(hot) > 1) | (np.diff(text) > 0)))
            chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            for i, j in zip(new, np.append(new[1:], len(hot))):
                base = chars[words.offsets[text[i]]]
                found[text[i]].append({
                    "start": int(chars[words.start[hot[i]]] - base),
                    "stop": int(chars[words.end[hot[j - 1]]] - base),
                    "score": float(p[hot[i:j]].max())})
        spans.extend(found)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(scores) if scores else np.zeros(0)), pa.array(spans, kind)],
        names=["score", "spans"])


def fit_on_labels(docs: DataFrame, labels: DataFrame, train: Column | None = None,
                  sample: int = SAMPLE) -> Chain:
    """Fit on labelled documents: ``labels`` has doc_id and toxic (0 or 1).

    ``train`` limits the rows of ``labels`` that may be used. Null labels are left out.
    Without labelled documents of both classes every text gets the share of toxic labels.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .where("toxic in (0, 1) and doc_id is not null")
    if train is not None:
        marks = marks.where(train)
    count = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = (count.get(1, 0) + 0.5) / (sum(count.values()) + 1)
    chosen = None
    for c in (0, 1):
        part = marks.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return fit([r.text or "" for r in rows], np.array([r.toxic == 1 for r in rows], bool), share)


def score_toxicity(docs: DataFrame, chain: Chain, text_col: str = "text",
                   out_col: str = "toxicity") -> DataFrame:
    """Add the struct ``out_col``: score (0 to 1) and the toxic spans of each text.

    A span has the character positions [start, stop) of neighbouring words that are likelier
    toxic than not, and the highest of their probabilities. Null, empty and wordless texts
    have a score like a text without toxic words, and no spans.
    """
    score = F.arrow_udf(lambda t: _score(t, chain), _RESULT).asNondeterministic()
    return docs.withColumn(out_col, score(text_col))
