"""Collocation mining and its phrase trie, against plain Python over small made-up rows."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from samples import prose
from tierwright.llm import collocations


def ranked(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) of (lang, text) rows, counted one phrase at a time."""
    seen, n = {}, Counter()
    for lang, text in rows:
        counts = seen.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in seen.items():
        found = []
        for p, a in counts.items():
            if len(p) == 1 or a < least:
                continue
            if any(len(q) == 3 > len(p) and p in (q[:2], q[1:]) and b >= least and 2 * b >= a
                   for q, b in counts.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])}
    return out


def test_collocations_are_ranked(corpus, rng):
    few = [prose(rng, 1) for _ in range(12)]
    docs = corpus(*(rng.choice([" ", ". ", "\t", ",\n"]).join(rng.choices(few, k=60)) for _ in range(12)))
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, top in ((4, 2000), (10, 7)):
        got = [tuple(r) for r in collocations.mine_collocations(docs, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == ranked(rows, least, top)


def test_collocations_of_nothing(corpus):
    assert collocations.mine_collocations(corpus().limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    big = 9 * 10**12
    cut = collocations._cut
    row = spark.createDataFrame([(big, big + 1, big)], "a long, l long, r long")
    assert row.select(cut(F.col("a"), F.col("l"), F.col("r"), 1)["score"]).first()[0] == 10**6 * big // (big + 1)


def test_trie_counts_through_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 20)
    monkeypatch.setattr(collocations, "FULL", 300)
    rand = np.random.default_rng(3)
    for size in (2, 3):
        trie, want, got, runs = collocations.PhraseTrie(size), Counter(), Counter(), 0
        for _ in range(30):
            phrases = np.minimum(rand.geometric(0.15, (200, size)), 40).astype(np.uint64) << np.uint64(50)
            want.update(map(tuple, phrases.tolist()))
            for words, counts in trie.add(phrases):
                got.update(dict(zip(map(tuple, words.tolist()), counts.tolist())))
                runs += 1
        for words, counts in trie.spill():
            got.update(dict(zip(map(tuple, words.tolist()), counts.tolist())))
        assert got == want and (size == 2 or runs > 3)
