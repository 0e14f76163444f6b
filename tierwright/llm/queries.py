"""Jobs over the stored corpus tables: each takes (spark, folder) and returns a table.

``documents`` has doc_id, text, lang and source; ``benchmark`` has item_id and text;
``labels`` marks some documents as good or bad and as toxic or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (collocations, decontaminate, host_rules, language_model, licenses, mixing, quality_model, sharding,
               simhash, substrings, toxicity)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document loses as repeats of earlier documents, and a digest of the rest."""
    cut = substrings.remove_repeated_passages(read_table(spark, sf_dir, "documents"), window=13)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cut.select("doc_id", "n_words", gone.alias("n_removed"),
                      F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"), "removed")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in each document: words hit, items and places."""
    found = decontaminate.find_benchmark_matches(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.col("benchmark.matches.item_id")))
    return (found.select("doc_id", "benchmark.n_words", "benchmark.n_hit", items.alias("items"),
                         F.col("benchmark.matches").alias("matches"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "matches"))


def _held_out(parts: int, part: int):
    """Column: whether a document's id falls into the share that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"), ~_held_out(5, 0))
    return (toxicity.score_toxicity(docs, chain)
            .select("doc_id", _held_out(5, 0).alias("held_out"), "toxicity.score",
                    F.col("toxicity.spans").alias("spans"))
            .select("doc_id", "held_out", "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "spans"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    return found.withColumns({c: F.concat_ws(",", c) for c in ("base_labels", "labels")})


def host_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules of every document together with the verdict on its source."""
    return host_rules.judge_documents(read_table(spark, sf_dir, "documents"), host_col="source")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language within the source."""
    docs = read_table(spark, sf_dir, "documents")
    weights = quality_model.fit_on_labels(docs, read_table(spark, sf_dir, "labels"), ~_held_out(5, 0))
    found = quality_model.score_quality(docs, weights, host_col="source", path_col="lang")
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
                        (F.col("score") >= 0.5).alias("kept"), "text_score", "host_rate", "path_rate")


SHARDS = 8


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, close together in source, language and size."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        "source", "lang")
    placed = sharding.shard_by_curve(docs, ["source", "lang", "size"], SHARDS,
                                     tie_breakers=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


#: Shares of tokens that a training corpus should take from each kind of document.
DOMAIN_TARGETS = {"clean": 0.97, "low_quality": 0.03}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from the quality labels; unlabelled rows have no domain."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, "low_quality")
                         .when(F.col("quality") == 1, "clean").alias("domain"))


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate at which each document enters a corpus with the target shares of its domains."""
    return mixing.mix_to_targets(read_table(spark, sf_dir, "documents"),
                                 labelled_domains(read_table(spark, sf_dir, "labels")),
                                 DOMAIN_TARGETS, keep="clean")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held = _held_out(7, 2)
    found = language_model.score_texts(read_table(spark, sf_dir, "documents"), ~held)
    return found.select("doc_id", held.alias("held_out"), *found.columns[1:])


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words most firmly stand together."""
    return collocations.mine_collocations(read_table(spark, sf_dir, "documents"))
