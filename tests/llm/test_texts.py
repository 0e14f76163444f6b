"""Operators that read whole texts, against plain Python over small made-up rows."""

import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from samples import ODD, prose
from tierwright.llm import decontaminate, host_rules, licenses, simhash, substrings
from tierwright.llm.components import connected_components
from tierwright.llm.words import ALPHANUMERIC, NOT_SPACE, blocks


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text, lower=False, alphanumeric=False):
    text = text or ""
    if lower or alphanumeric:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+" if alphanumeric else r"[^\x20\x09-\x0D]+", text)


@pytest.mark.parametrize("alphanumeric", [False, True])
def test_blocks_find_the_words(rng, alphanumeric):
    texts = [*ODD, "Tab\x0bend\x1c x", *(prose(rng, 50) for _ in range(30))]
    got = []
    for _, _, w in blocks(pa.array(texts), ALPHANUMERIC if alphanumeric else NOT_SPACE):
        for a, b in zip(w.first, w.first[1:]):
            got.append([w.data[s:e].tobytes().decode() for s, e in zip(w.start[a:b], w.end[a:b])])
    assert got == [words(t, True, alphanumeric) for t in texts]


def test_repeated_passages_are_cut(corpus, rng):
    shared = prose(rng, 20)
    docs = corpus(*(f"{prose(rng, 9)}\n{shared} {prose(rng, 7)}" for _ in range(5)), shared, prose(rng, 40))
    first = {}
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 12):
            first.setdefault(tuple(texts[d][i:i + 13]), d)
    got = by_id(substrings.remove_repeated_passages(docs))
    assert len(got) == len(texts)
    for d, own in texts.items():
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < d:
                gone[i:i + 13] = [True] * 13
        assert got[d].kept_text == " ".join(w for w, g in zip(own, gone) if not g)
        assert sum(r.stop - r.start for r in got[d].removed) == sum(gone)


def test_benchmark_matches(spark, corpus, rng):
    item, short = prose(rng, 15), "just three Words"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, item)],
                                  "item_id long, text string")
    docs = corpus(f"{prose(rng, 5)} {item.upper()} {prose(rng, 5)}", " ".join(item.split()[2:13]),
                  " ".join(item.split()[:9]), f"x, {short}! just three words")
    got = by_id(decontaminate.find_benchmark_matches(docs, items))
    n = len(ODD)
    match = [{(m.item_id, m.doc_start, m.item_start, m.n_words) for m in got[n + i].benchmark.matches}
             for i in range(4)]
    assert match == [{("1", 5, 0, 15), ("5", 5, 0, 15)}, {("1", 0, 2, 11), ("5", 0, 2, 11)}, set(),
                     {("2", 1, 0, 3), ("2", 4, 0, 3)}]
    assert [got[n + i].benchmark.n_hit for i in range(4)] == [15, 11, 0, 6]
    clean = decontaminate.remove_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == n + 1


def test_large_benchmark_is_searched_in_groups(spark, corpus, rng, monkeypatch):
    texts = [prose(rng, 12) for _ in range(6)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = corpus(" ".join(texts))
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 150)
    got = by_id(decontaminate.find_benchmark_matches(docs, items))[len(ODD)]
    assert {m.item_id for m in got.benchmark.matches} == set("012345") and got.benchmark.n_hit == 72


def test_near_duplicates_equal_all_pairs(corpus, rng):
    base = prose(rng, 300).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 12)]
    docs = corpus(*near, *(prose(rng, 60) for _ in range(10)), near[0])
    got = by_id(simhash.near_duplicates(docs))
    prints = {}
    for r in docs.collect():
        w = words(r.text, lower=True)
        grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: r.fingerprint % 2 ** 64 for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == group


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (None, 3), (3, 2)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100} | {200 + i: 100 for i in range(50)}


def test_rule_counts_and_host_verdicts(spark, corpus, rng):
    docs = corpus("same line\nsame line\n \n \n### a|b", "a b c d e " * 5, *(prose(rng, 30) for _ in range(8)))
    got = by_id(host_rules.judge_documents(docs))
    for r in docs.collect():
        w, text = words(r.text), r.text or ""
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        twice = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        x = got[r.doc_id]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert x.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w))
    bad = spark.createDataFrame([(i, "x" if i % 50 else prose(rng, 20), "bad") for i in range(200)]
                                + [(1000 + i, prose(rng, 20), f"good{i % 4}") for i in range(200)],
                                "doc_id long, text string, source string")
    kept = {r.source for r in host_rules.judge_documents(bad).where("kept").collect()}
    assert kept == {f"good{i}" for i in range(4)}


def test_symbols_lines_and_word_lengths_fail_documents_and_hosts(spark, rng):
    line = prose(rng, 12)
    bad = {"symbols": f"{prose(rng, 30)} ### $$$ | |", "lines": "\n".join([prose(rng, 60), "so it is", *["so it is"] * 2]),
           "short": " ".join(rng.choices("abcdefgh", k=40)), "long": " ".join(prose(rng, 60).replace(" ", "")[i:i + 12]
                                                                               for i in range(0, 180, 12))}
    rows = [(i, t, f"{k}{i % 2}") for k, t in bad.items() for i in range(2)]
    rows += [(i, f"{line} {prose(rng, 20)}", f"good{i % 9}") for i in range(300)]
    rows += [(i, f"{prose(rng, 30)} {'# ' * 9}" if i % 50 else line, "junk") for i in range(200)]
    got = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    fine = got.where("not base_failed").groupBy("source").agg({"kept": "max"}).collect()
    assert {r[0] for r in fine if r[1]} == {f"good{i}" for i in range(9)}
    assert got.where("source = 'junk' and host_failed").count() == 200


def test_license_phrases_and_changed_notices(corpus, rng):
    grant = licenses.TEMPLATES["mit-notice"][1].split()
    docs = corpus("x Apache License, and CC-BY here; apache license", " ".join(grant[:8] + ["new"] + grant[8:]),
                  "This is licensed under the GNU General Public License, version 3.", prose(rng, 50))
    got, n = by_id(licenses.scan_licenses(docs)), len(ODD)
    a = got[n]
    assert (a.n_base, a.first_word, a.last_word, a.base_labels) == (3, 1, 7, ["apache", "cc-by"])
    assert got[n + 1].labels == ["mit-notice"] and got[n + 1].n_base == 0 and 0.7 <= got[n + 1].score < 1
    assert got[n + 2].labels == ["gpl", "gpl-3.0"]
    assert all(not got[i].labels and got[i].score == 0 for i in [*range(n), n + 3])


def test_notices_of_other_versions_and_terms_are_told_apart(corpus):
    gpl = ("under the terms of the GNU {}General Public License as published by the Free Software Foundation; "
           "either version {} of the License, or any later version")
    cc = "This work is licensed under a Creative Commons Attribution{} {} International License. 2 files"
    texts = {gpl.format("", 3): ["gpl", "gpl-3.0"], gpl.format("", 2): ["gpl"], gpl.format("Affero ", 3): [],
             "licensed under the GNU General Public License, version 2": ["gpl"],
             "licensed under the GNU General Public License v3": ["gpl", "gpl-3.0"],
             cc.format("", "4.0"): ["cc-by-4.0"], cc.format("", "3.0"): [],
             cc.format("-NonCommercial", "4.0"): ["cc-by-nc-4.0"], cc.format("-ShareAlike", "4.0"): ["cc-by-sa-4.0"],
             cc.format("-NonCommercial-ShareAlike", "4.0"): []}
    got = by_id(licenses.scan_licenses(corpus(*texts)))
    assert [got[len(ODD) + i].labels for i in range(len(texts))] == list(texts.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (substrings.remove_repeated_passages(docs), simhash.near_duplicates(docs),
                decontaminate.find_benchmark_matches(docs, items), host_rules.judge_documents(docs),
                licenses.scan_licenses(docs)):
        assert out.count() == 0
