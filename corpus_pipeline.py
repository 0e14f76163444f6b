"""From raw documents to a sharded training corpus.

Each stage is a function of (spark, docs, folder of the raw tables); its result is written as
Parquet and read back as the next stage's ``docs``. All stages but the last return the columns
of ``documents``; the last adds each document's shard and its place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.llm import decontaminate, mixing, queries, sharding, simhash, toxicity
from tierwright.llm.store import free_name, stored
from tierwright.sources.tables import read_table

#: Probability from which a document is rejected as toxic.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    chain = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    name = free_name(docs, "_toxicity")
    return toxicity.score_toxicity(docs, chain, out_col=name) \
        .where(F.col(name)["score"] < TOXIC).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Texts are compared whatever their ids, so documents that lack an id or share one are lost
    only to near duplicates. One without id stays only if its whole group has none. Of rows
    that repeat id and text, one stays.
    """
    text, unnamed, number = own = [free_name(docs, c) for c in ("_text", "_unnamed", "_number")]
    marked = docs.withColumns({text: F.xxhash64("text"), unnamed: F.col("doc_id").isNull(),
                               number: F.coalesce("doc_id", F.lit(0))})
    groups = simhash.near_duplicates(marked, id_col=text, text_col="text", shingle=3, distance=2) \
        .select(text, "component_id").distinct()
    first = marked.groupBy(text).agg(F.min(F.struct(unnamed, number)).alias("_first"))
    kept = groups.join(first, text).groupBy("component_id").agg(F.min(F.struct("_first", text)).alias("_kept")) \
        .select(f"_kept.{text}", "_kept._first.*")
    return marked.join(kept, own, "left_semi").dropDuplicates(own).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Clean documents whole, and as many of low quality as the target shares allow."""
    rates = mixing.mix_to_targets(docs, queries.labelled_domains(read_table(spark, sf_dir, "labels")),
                                  queries.DOMAIN_TARGETS, keep="clean")
    return mixing.mixed_documents(docs, rates)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and place, near others of its source, language and length."""
    return sharding.shard_by_curve(docs, ["source", "lang", "n_chars"], queries.SHARDS,
                                   tie_breakers=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("domain mixture", mix_domains),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table of its own."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
