"""Trained and fitted operators: exact laws on small rows, accuracy on held-out ones."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from samples import ODD, prose
from tierwright.llm import language_model, mixing, quality_model, sharding, toxicity


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5):
        scores, moves = rng.normal(size=n) * 2, rng.normal(size=4)
        total, toxic, moved = 0.0, np.zeros(n), np.zeros((3, n - 1))
        for y in itertools.product((0, 1), repeat=n):
            steps = sum({(0, 1): moves[1], (1, 0): moves[2], (1, 1): moves[3]}.get(p, 0) for p in zip(y, y[1:]))
            weight = math.exp(np.dot(scores, y) + moves[0] * y[0] + steps)
            total += weight
            toxic += weight * np.array(y)
            for i, pair in enumerate(zip(y, y[1:])):
                if any(pair):
                    moved[[(0, 1), (1, 0), (1, 1)].index(pair), i] += weight
        starts = np.zeros(2 * n, bool)
        starts[[0, n]] = True
        assert np.allclose(toxicity.marginals(np.tile(scores, 2), starts, moves), np.tile(toxic / total, 2))
        found = toxicity.move_marginals(np.tile(scores, 2), starts, moves)
        assert np.allclose(found[:, :n - 1], moved / total) and np.allclose(found[:, n:], moved / total)


def test_toxic_words_are_found_in_new_texts(spark, corpus, rng):
    texts = []
    for i in range(160):
        w = prose(rng, 40).split()
        if i % 2:
            w[10:12] = ["zzbad", "zzworse"]
        texts.append(" ".join(w))
    docs = corpus(*texts)
    n = len(ODD)
    labels = spark.createDataFrame([(n + i, i % 2) for i in range(120)] + [(n + 3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, labels)).collect()}
    for i in range(120, 160):
        r = got[n + i]
        assert (r.toxicity.score >= 0.5) == bool(i % 2)
        assert [r.text[s.start:s.stop] for s in r.toxicity.spans] == ["zzbad zzworse"] * (i % 2)
    assert all(got[i].toxicity.score < 0.5 for i in range(n))
    none = toxicity.fit_on_labels(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none).where("toxicity.score is null").count() == 0


def test_quality_combines_text_and_site(spark, rng):
    rows = [(i, prose(rng, 40) if i % 4 else "!!! " * 30, f"h{i % 3}" if i % 4 else "junk", "a") for i in range(400)]
    rows += [(900 + i, t, None, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_model.score_quality(docs, quality_model.fit_on_labels(docs, labels)).collect()}
    assert len(got) == len(rows)
    assert all((got[i].score >= 0.5) == (i % 4 > 0) for i in range(200, 400))
    assert got[0].host_rate < 0.2 < 0.8 < got[1].host_rate


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3)):
        digits, states = sharding.curve_table(dims)
        places = {}
        for cell in itertools.product(range(1 << bits), repeat=dims):
            state = at = 0
            for level in reversed(range(bits)):
                entry = (state << dims) + sum((cell[j] >> level & 1) << j for j in range(dims))
                at, state = (at << dims) + digits[entry], states[entry]
            places[at] = cell
        assert sorted(places) == list(range(1 << dims * bits))
        assert all(sum(abs(a - b) for a, b in zip(places[i], places[i + 1])) == 1 for i in range(len(places) - 1))


def test_shards_are_even_and_gapless(spark, corpus, rng):
    docs = corpus(*(prose(rng, 3) for _ in range(30)))
    docs = docs.union(docs.limit(3))
    out = sharding.shard_by_curve(docs, ["source", "lang", "doc_id"], 8, ["doc_id"])
    rows = out.collect()
    sizes = Counter(r.shard for r in rows)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    assert sharding.shard_by_curve(docs.limit(0), ["source"], 8, ["doc_id"]).count() == 0


def test_mixture_meets_its_targets(spark, rng):
    rows = [(i, (prose(rng, 40) if i % 2 else "#$%! " * 10 + prose(rng, 30)), "x") for i in range(600)]
    rows += [(5000 + i, t, "x") for i, t in enumerate(ODD[:-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    labels = spark.createDataFrame([(i, "good" if i % 2 else "bad") for i in range(300)], "doc_id long, domain string")
    rates = mixing.mix_to_targets(docs, labels, {"good": 0.8, "bad": 0.2}, keep="good").cache()
    got = rates.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("p")[k]) for k in (0, 1)]).first()
    assert abs(got[0] / sum(got) - 0.8) < 0.01 and rates.where("rate < 0").count() == 0
    kept = mixing.mixed_documents(docs, rates)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and all(ids[i] == 1 for i in range(1, 600, 2))
    assert 0.15 < sum(ids[i] for i in range(0, 600, 2)) / 300 < 0.45


@pytest.mark.parametrize("share", [0.2, 0.05, 0.01])
def test_rare_domains_reach_their_share(spark, rng, share):
    rows = [(i, prose(rng, 30) + (" fine text" if i % 2 else " spam junk") * 5) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "good" if i % 2 else "bad") for i in range(600)], "doc_id long, domain string")
    for keep in ("good", None):
        rates = mixing.mix_to_targets(docs, labels, {"good": 1 - share, "bad": share}, keep=keep)
        bad, n, texts = rates.agg(F.sum(F.col("tokens") * F.col("copies") * F.col("p")[1]), F.sum(F.col("tokens") * F.col("copies")),
                                  F.sum("copies")).first()
        assert abs(bad / n - share) < 4 * math.sqrt(share / texts) + 0.002


def test_suffix_tree_scores(spark, corpus, rng):
    texts = ["the cat sat on the mat " * 5 + prose(rng, 5) for _ in range(60)]
    docs = corpus(*texts)
    train = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in language_model.score_texts(docs, train).collect()}
    tokens = {r.doc_id: (r.text or "").lower().split() + [None] for r in docs.collect()}
    counts = Counter(w for d, t in tokens.items() if d % 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    for d, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(got[d].base_score, base, rel_tol=1e-9)
    held = [d for d in tokens if d % 3 == 0 and d >= len(ODD)]
    assert all(got[d].score > got[d].base_score for d in held)


def test_rows_that_share_an_id_are_scored_apart(spark):
    rows = [(1, "a b c d"), (1, "a b c"), (None, "a b"), (None, "a"), (2, "a b c d"), (2, "a b c d"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, F.lit(True)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in got) == sorted(
        (str(d), len((t or "").split()) + 1, len((t or "").split()) + 1) for d, t in rows)
    assert len({r.base_score for r in got if r.n_tokens == 5}) == 1


def test_lookups_of_a_block_travel_as_one_row_for_each_part(spark, rng, monkeypatch):
    """Their number may not grow with texts times parts."""
    add, made = language_model._add_values, spark.sparkContext.accumulator(0)

    def counted(rows, values):
        found = add(rows, values)
        made.add(len(found))
        return found

    docs = spark.createDataFrame([(i, prose(rng, 40)) for i in range(2000)], "doc_id long, text string").coalesce(1)
    plain = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "COMMON_SHARE", 1.0)
    monkeypatch.setattr(language_model, "TURN_TOKENS", 1 << 14)
    monkeypatch.setattr(language_model, "_add_values", counted)
    got = language_model.score_texts(docs, F.lit(True)).collect()
    assert len(got) == 2000 and all(math.isclose(r.score, plain[r.doc_id].score, rel_tol=1e-9) for r in got)
    assert 0 < made.value <= language_model.TURNS * (8 + 1)


def test_scores_of_nothing(corpus):
    assert language_model.score_texts(corpus().limit(0), F.lit(True)).count() == 0
    untrained = language_model.score_texts(corpus("a b"), F.lit(False)).collect()
    assert len(untrained) == len(ODD) + 1 and all(r.n_known == 0 for r in untrained)


def test_states_of_the_suffix_tree_sum_to_one(corpus):
    docs = corpus(*["the cat sat on the mat"] * 30, *["the dog ran on the mat"] * 30, *["a dog sat on a cat"] * 30)
    tree = language_model.fit_tree(docs)
    values = {(r.part, r.h % 2 ** 64): r.v for r in tree.values.collect()}
    size = tree.tokens + tree.distinct + 1

    def add(part, tokens):
        """What the runs that end at the last token add in this part."""
        tokens = np.array(tokens, np.uint64)
        runs = [language_model._run_hashes(tokens, np.array([0, len(tokens)]), k + 1)[-1] for k in range(len(tokens))]
        return sum(values.get((part, int(h)), 0) for h in runs)

    for text in ("the", "dog sat", "on the", "sat on the", "cat sat on the"):
        words = next(iter(language_model.blocks(language_model.pa.array([text]))))[2].hashes()
        rest = add(language_model.CONTEXT, words)
        total = 10 ** rest / size  # an unseen word
        for part, h in values:
            if part == language_model.WORD:
                total += 10 ** (values[part, h] + rest + add(language_model.RUN, [*words, h])) / size
        assert rest and math.isclose(total, 1, rel_tol=1e-6)


def test_suffix_tree_holds_every_repeated_run_of_a_large_corpus(spark, rng):
    texts = [prose(rng, 1000) for _ in range(600)] + ["left over right under both"] * 6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tree = language_model.fit_tree(docs)
    runs = {r.h for r in tree.values.where(F.col("part") == language_model.RUN).collect()}
    words = next(iter(language_model.blocks(language_model.pa.array([texts[-1]]))))[2].hashes()
    assert tree.tokens > 600_000
    assert set(language_model._run_hashes(words, np.array([0, 5]), 2)[1:].view(np.int64).tolist()) <= runs
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(True)).where("doc_id >= 599").collect()}
    assert got[605].score > got[605].base_score + 10
