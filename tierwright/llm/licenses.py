"""License notices in documents, by phrases and by alignment with notice templates.

Every run of ``GRAM`` consecutive words of every document is hashed and joined to the
places where the templates have the same words. A hit votes for the diagonal of its
document position less its template position: a notice that stands in the text, even
with words changed, added or left out, gathers its votes on one diagonal or on close
ones. Votes are counted per diagonal, neighbouring diagonals are merged into a span, and
a span counts when it holds enough of the template and is not stretched far beyond it.
Versions and terms such as NonCommercial tell licenses apart, so a span must have exactly
those of its template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, Words, blocks, rolling

GRAM = 3
#: Diagonals this close belong to one span: so many words may be added or left out at once.
SLACK = 2
#: Share of a template's word runs that a span must hold, and its greatest length in template lengths.
COVERAGE, STRETCH = 0.7, 1.5

#: Words that tell licenses apart, by what they say. Numbers do so too.
TERMS = {
    "nc": "nc", "noncommercial": "nc", "commercial": "nc",
    "sa": "sa", "sharealike": "sa", "alike": "sa",
    "nd": "nd", "noderivatives": "nd", "derivatives": "nd", "noderivs": "nd", "derivs": "nd",
    "lesser": "lesser", "library": "lesser", "affero": "affero",
}

#: Phrases that name a license by themselves, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as licensors publish them, by the label of the exact license.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"],
    "cc-by-4.0": ["Licensed under CC BY 4.0",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License"],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free "
                "Software Foundation, either version 3 of the License"],
    "mit-notice": ["Released under the MIT License",
                   "Permission is hereby granted, free of charge, to any person obtaining a copy "
                   "of this software and associated documentation files"],
}


def _hashes(text: str) -> np.ndarray:
    found = [w.hashes() for _, _, w in blocks(pa.array([text]), ALPHANUMERIC)]
    return found[0]


def _deciding(words: Words) -> tuple[np.ndarray, list[str]]:
    """Which words are numbers (also after a v) or ``TERMS``, and what they say."""
    digits = np.append(0, np.cumsum((words.data >= 48) & (words.data <= 57)))
    n, size = digits[words.end] - digits[words.start], words.end - words.start
    number = (n > 0) & ((n == size) | ((n == size - 1) & (words.data[words.start] == ord("v"))))
    at = np.flatnonzero(number | np.isin(words.hashes(), _TERM_HASHES))
    texts = [words.data[a:b].tobytes().decode() for a, b in zip(words.start[at], words.end[at])]
    return at, [TERMS.get(t) or t.removeprefix("v") for t in texts]


_TERM_HASHES = _hashes(" ".join(TERMS))


def template_table(spark: SparkSession, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                   gram: int = GRAM) -> DataFrame:
    """One row for each run of ``gram`` words of each template: hash, place, sizes and deciding words."""
    rows, number = [], 0
    for label, texts in templates.items():
        for text in texts:
            words = _hashes(text)
            grams = rolling(words, gram).view(np.int64)
            deciding = [x for _, _, w in blocks(pa.array([text]), ALPHANUMERIC) for x in _deciding(w)[1]]
            rows += [(int(h), number, label, k, len(grams), len(words), deciding) for k, h in enumerate(grams)]
            number += 1
    return spark.createDataFrame(
        rows, "h long, template int, label string, place long, n_grams long, size long, deciding array<string>")


def _grams(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for a, _, words in blocks(batch.column(1), ALPHANUMERIC):
            at = words.windows(gram)
            text = words.text_of[at]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(a + text)), pa.array(at - words.first[text]),
                 pa.array(rolling(words.hashes(), gram)[at].view(np.int64))], names=["id", "at", "h"])


def _deciding_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, _, words in blocks(batch.column(1), ALPHANUMERIC):
            at, said = _deciding(words)
            text = words.text_of[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(a + text)), pa.array(at - words.first[text]),
                 pa.array(said, pa.string())], names=["id", "at", "word"])


def license_spans(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", gram: int = GRAM) -> DataFrame:
    """(id, label, start, stop, coverage) of every notice found, in words from 0.

    ``templates`` comes from :func:`template_table` and is as large as the notices given.
    Null texts and texts of fewer than ``gram`` words have no spans; rows that repeat an
    id count as one document.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # bounded: the rows are the word runs of the notices passed in, not of the corpus
    hits = (docs.select(id_col, text_col)
            .mapInArrow(lambda b: _grams(b, gram), f"id {kind}, at long, h long")
            .join(F.broadcast(templates), "h"))
    notice = ["id", "template", "label", "n_grams", "size", "deciding"]
    votes = (hits.groupBy(*notice,
                          (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.min("at").alias("start"), (F.max("at") + gram).alias("stop"),
                  F.countDistinct("place").alias("votes")))
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    merged = (votes.withColumn("new", F.when(gap <= SLACK, 0).otherwise(1))
              .withColumn("span", F.sum("new").over(along))
              .groupBy(*notice, "span")
              .agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                   F.sum("votes").alias("votes"),
                   # where the whole template begins and ends, by its first and last run in the text
                   F.min_by("diagonal", "start").alias("begin"),
                   (F.max_by("diagonal", "stop") + F.col("size")).alias("end")))
    spans = (merged.withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
            .where((F.col("coverage") >= COVERAGE)
                   & (F.col("stop") - F.col("start") <= F.greatest(F.col("size") * STRETCH,
                                                                   F.col("size") + SLACK))))
    said = (docs.select(id_col, text_col).mapInArrow(_deciding_words, f"id {kind}, at long, word string")
            .groupBy(F.col("id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("at", "word"))).alias("said")))
    own = F.filter(F.coalesce("said", F.array()), lambda w: (w["at"] >= F.col("begin")) & (w["at"] < F.col("end")))
    return (spans.join(said, F.col("id").eqNullSafe(F.col("_id")), "left")
            .where((F.size("deciding") == 0) | (F.transform(own, lambda w: w["word"]) == F.col("deciding")))
            .select(F.col("id").alias(id_col), "label", "start", "stop", "coverage"))


def _phrases(texts: pa.Array, phrases: list[tuple[np.ndarray, str]]) -> pa.Array:
    n_words, n_base, first, last, labels = [], [], [], [], []
    for a, b, words in blocks(texts, ALPHANUMERIC):
        hashes, places, names = words.hashes(), [], [set() for _ in range(b - a)]
        for phrase, label in phrases:
            at = words.windows(len(phrase))
            for j, h in enumerate(phrase):
                at = at[hashes[at + j] == h]
            places.append(at)
            for t in words.text_of[at]:
                names[t].add(label)
        places = np.sort(np.concatenate(places))
        cut = np.searchsorted(places, words.first)
        for i, (lo, hi) in enumerate(zip(cut, cut[1:])):
            n_base.append(hi - lo)
            first.append(int(places[lo] - words.first[i]) if hi > lo else None)
            last.append(int(places[hi - 1] - words.first[i]) if hi > lo else None)
        n_words.extend(words.counts)
        labels.extend(sorted(x) for x in names)
    return pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (n_words, n_base, first, last)]
        + [pa.array(labels, pa.list_(pa.string()))],
        names=["n_words", "n_base", "first_word", "last_word", "base_labels"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """License labels of every row of ``docs``, from phrases and from aligned notices.

    Returns the id, n_words, n_base (places where a phrase stands), first_word and last_word
    (the smallest and largest start of a phrase, null without one), base_labels and labels
    (sorted arrays; the second holds those of the notices too), score (1 with a phrase, else
    the best notice's coverage, else 0) and the notices' spans. Null texts have no words.
    """
    known = [(_hashes(p), label) for p, label in phrases.items()]
    base = F.arrow_udf(lambda t: _phrases(t, known),
                       "n_words long, n_base long, first_word long, last_word long, "
                       "base_labels array<string>").asNondeterministic()
    spans = (license_spans(docs, template_table(docs.sparkSession, templates), id_col, text_col)
             .groupBy(F.col(id_col).alias("_id"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "stop", "label", "coverage")))
                  .alias("spans"), F.max("coverage").alias("best")))
    out = (docs.select(F.col(id_col), base(text_col).alias("_base")).select(id_col, "_base.*")
           .join(spans, F.col(id_col).eqNullSafe(F.col("_id")), "left"))
    found = F.coalesce(F.col("spans.label"), F.array().cast("array<string>"))
    return out.select(
        id_col, "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.array_distinct(F.concat("base_labels", found))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        "spans")
