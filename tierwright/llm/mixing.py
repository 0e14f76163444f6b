"""Document rates that bring a corpus to target shares of its domains.

Domains are soft. A word classifier, fitted on a labelled table, gives every document a
probability for each domain, and a document counts toward each domain's tokens by that
probability. Rates, one for each document and never negative, are then fitted by projected
gradient steps on the squared distance between the domains' expected token totals and their
targets. Each step is one aggregation over all documents; a document's rate follows from its
own probabilities and the few numbers of each step, so no table of rates is passed around.

All of it is DataFrame work without Python on the executors.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import free_name, stored

#: Labelled documents that the classifier learns from, at most, and words that it keeps.
SAMPLE, VOCABULARY = 10_000, 8_000
LEAST_DOCUMENTS = 5
#: Weight of a word's usual share against what its domain says, in words, and for the marks of a text's form in texts.
PULL = 1_000
PULL_TEXTS = 5
#: Likelihood ratio from which a word's difference between domains is taken for real.
REAL = 15.0
STEPS, CLOSE = 40, 1e-3
#: All words of a text together weigh as much as so many, since they don't speak independently.
VOICES = 8
#: A document of the domain that is kept whole goes in once if its rate is this close to 1, so that
#: none is lost or repeated for small doubts about its domain.
ROUNDING = 0.1


def _words(text: Column) -> Column:
    """Struct: number of words between blanks, and the distinct ones in lower case.

    The distinct words include three marks of the text's form: how varied its words are, how
    many there are and how many signs stand among them.
    """
    plain = F.coalesce(text, F.lit(""))
    words = F.split(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\n\r\t.,", F.lower(plain)), " ")
    bare = reduce(lambda t, c: F.replace(t, F.lit(c)), "!#$%&*|=", plain)
    signs = (F.octet_length(plain) - F.octet_length(bare)) * 1000 / (F.octet_length(plain) + 1)
    # within transform each array is computed once
    counted = F.transform(F.array(F.array_remove(words, "")), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.array_distinct(w).alias("words")))
    return F.transform(counted, lambda w: F.struct(w["n"].alias("n"), F.concat(w["words"], F.array(
        F.concat(F.lit("#variety "), F.floor(F.size(w["words"]) * 10 / (w["n"] + 1))),
        F.concat(F.lit("#length "), F.floor(F.log2(w["n"] + 1))),
        F.concat(F.lit("#signs "), F.floor(F.log2(1 + signs))))).alias("words")))[0]


def _is_mark(word: str) -> Column:
    return F.contains(F.col(word), F.lit(" "))  # no word between blanks has one


def fit_word_weights(docs: DataFrame, labelled: DataFrame, domains: Sequence[str],
                     id_col: str = "doc_id", text_col: str = "text",
                     domain_col: str = "domain") -> tuple[DataFrame, list[float]]:
    """Log weights of telling words for each domain, and the domains' log shares.

    ``labelled`` has an id and one of ``domains``. The words that tell domains apart best are
    kept, ``VOCABULARY`` at most. A word counts once a document, so that no word said often decides.
    """
    marks = labelled.select(F.col(id_col).alias("_id"), F.col(domain_col).alias("_domain")) \
        .where(F.col("_domain").isin(list(domains)) & F.col("_id").isNotNull())
    chosen = marks.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    # bounded: at most SAMPLE rows
    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    found = {r["_domain"]: r["count"] for r in marks.groupBy("_domain").count().collect()}
    total = sum(found.values())
    shares = [F.log(F.lit((found.get(d, 0) + 0.1) / (total + 0.1 * len(domains)))) for d in domains]
    seen = stored(sample.select("_domain", F.explode(_words(F.col(text_col))["words"]).alias("word"))
                  .groupBy("word").agg(*[F.sum((F.col("_domain") == d).cast("long")).alias(f"n{k}")
                                         for k, d in enumerate(domains)])
                  .where(reduce(lambda a, b: a + b, [F.col(f"n{k}") for k in range(len(domains))])
                         >= LEAST_DOCUMENTS), "domain-words")
    n, mark = len(domains), _is_mark("word")
    # a mark is measured against its domain's texts, a word against its domain's words
    sums = {r["mark"]: r for r in seen.groupBy(mark.alias("mark")).agg(
        *[F.sum(f"n{k}").alias(f"n{k}") for k in range(n)]).collect()}
    sizes = [F.when(mark, (sums[True][f"n{k}"] if True in sums else 0) / 3 + 1e-9)
             .otherwise((sums[False][f"n{k}"] if False in sums else 0) + 1e-9) for k in range(n)]
    usual = reduce(lambda a, b: a + b, [F.col(f"n{k}") for k in range(n)]) / reduce(lambda a, b: a + b, sizes)
    pull = F.when(mark, PULL_TEXTS).otherwise(PULL)
    # the share in the domain, pulled toward the share in all
    weights = [F.log((F.col(f"n{k}") + usual * pull) / (usual * (size + pull)))
               for k, size in enumerate(sizes)]
    told = reduce(lambda a, b: a + b, [
        F.when(F.col(f"n{k}") > 0, 2 * F.col(f"n{k}") * F.log(F.col(f"n{k}") / (usual * size)))
        .otherwise(0.0) for k, size in enumerate(sizes)])
    kept = (seen.select("word", *[w.alias(f"w{k}") for k, w in enumerate(weights)], told.alias("told"))
            .where(F.col("told") >= REAL).orderBy(F.desc("told"), "word").limit(VOCABULARY).drop("told"))
    return stored(kept, "domain-weights"), shares


def add_domains(docs: DataFrame, weights: DataFrame, shares: Sequence[Column], id_col: str,
                text_col: str) -> DataFrame:
    """(id, digest, tokens, p) of every distinct (id, text): p has one probability a domain."""
    n = len(shares)
    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                        _words(F.col(text_col)).alias("w"))
    each = named.select("id", "digest", "w.n", F.explode("w.words").alias("word"))
    mark = _is_mark("word")
    # bounded: at most VOCABULARY rows
    sums = (each.join(F.broadcast(weights), "word", "left")
            .groupBy("id", "digest")
            .agg(F.max("n").alias("tokens"),
                 F.greatest(F.count(F.when(~mark, F.col("w0"))), F.lit(VOICES)).alias("voices"),
                 *[F.sum(F.when(mark, F.col(f"w{k}"))).alias(f"m{k}") for k in range(n)],
                 *[F.sum(F.when(~mark, F.col(f"w{k}"))).alias(f"s{k}") for k in range(n)]))
    scores = [F.coalesce(F.col(f"m{k}"), F.lit(0.0)) + share
              + F.coalesce(F.col(f"s{k}"), F.lit(0.0)) * VOICES / F.col("voices")
              for k, share in enumerate(shares)]
    top = F.greatest(*scores, F.lit(-1e300))
    parts = F.transform(F.array(*scores), lambda s: F.exp(s - top))
    whole = F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)
    return (sums.withColumn("parts", parts)
            .select("id", "digest", "tokens", F.transform("parts", lambda x: x / whole).alias("p")))


def _rate(p: Column, steps: Sequence[Sequence[float]]) -> Column:
    """Column: a document's rate after the given gradient steps, from 1 on, never below 0."""
    if not steps:
        return F.lit(1.0)
    table = F.array(*[F.array(*[F.lit(float(x)) for x in g]) for g in steps])
    return F.aggregate(table, F.lit(1.0), lambda r, g: F.greatest(
        F.lit(0.0), r - reduce(lambda a, b: a + b, [g[k] * p[k] for k in range(len(steps[0]))])))


def fit_rates(known: DataFrame, targets: Sequence[float], keep: int | None = None) -> list[list[float]]:
    """Gradient steps that bring the expected totals of ``known`` (tokens, p) to the target shares.

    The corpus keeps its size, or with ``keep`` the domain of that number keeps its tokens and
    the others are set in proportion to it. Warns with the shares reached if they miss the targets.
    """
    n = len(targets)

    def totals(steps: list[list[float]]) -> list[float]:
        rate = _rate(F.col("p"), steps)
        row = known.select("tokens", "p", rate.alias("r")).agg(
            *[F.sum(F.col("tokens") * F.col("p")[k] * F.col("r")) for k in range(n)]).first()
        return [float(x or 0.0) for x in row]

    start = totals([])
    whole = sum(start)
    if keep is not None and targets[keep] > 0:
        whole = start[keep] * sum(targets) / targets[keep]
    # a domain that no document belongs to cannot be raised
    wanted = [whole * t / sum(targets) if s > 0 else 0.0 for t, s in zip(targets, start)]
    steps: list[list[float]] = []
    now = start
    while len(steps) < STEPS and max((abs(a - b) for a, b in zip(now, wanted)), default=0) > CLOSE * whole:
        steps.append([(a - b) / s if s > 0 else 0.0 for a, b, s in zip(now, wanted, start)])
        now = totals(steps)
    off = [abs(a - whole * t / sum(targets)) for a, t in zip(now, targets)]
    if max(off, default=0) > CLOSE * whole:
        warnings.warn("no rates meet the target shares; reached: "
                      + ", ".join(f"{a / max(sum(now), 1e-300):.4f}" for a in now), stacklevel=2)
    return steps


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                   keep: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rates and domain probabilities of every document, without its text.

    ``labelled`` has the id and the domain of some documents; ``targets`` gives each domain's
    share of tokens. Returns the id, a digest of the text, tokens, p (an array in the order of
    ``targets``), domain (the likeliest), rate, and copies: how often the document goes into the
    mixed corpus. Copies are drawn by a hash of id and text and equal the rate on average; only
    documents of the domain ``keep`` with a rate near 1 go in exactly once.

    Rows that repeat both id and text are one row here. Null texts have no
    tokens and the domains' usual shares. Domains without a labelled document get nearly no
    probability. An empty table gives an empty result.
    """
    domains = list(targets)
    weights, shares = fit_word_weights(docs, labelled, domains, id_col, text_col)
    known = stored(add_domains(docs, weights, shares, id_col, text_col), "domain-shares")
    steps = fit_rates(known, list(targets.values()), domains.index(keep) if keep else None)
    whole = F.when((F.col("domain") == F.lit(keep)) & (F.abs(F.col("rate") - 1) <= ROUNDING), F.lit(1))
    draw = F.pmod(F.xxhash64("id", "digest", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    best = F.array_position("p", F.array_max("p"))
    return (known.withColumn("rate", _rate(F.col("p"), steps))
            .withColumn("domain", F.element_at(F.lit(domains), best.cast("int")))
            .select(F.col("id").alias(id_col), "digest", "tokens", "p", "domain", "rate",
                    F.coalesce(whole, F.floor(F.col("rate") + draw)).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``rates`` (of the same documents) says."""
    times = free_name(docs, "_times")
    found = rates.where("copies > 0").select(F.col(id_col).alias("_mix_id"), F.col("digest").alias("_mix_digest"),
                                             F.col("copies").alias(times))
    return (docs.join(found, F.col(id_col).eqNullSafe(F.col("_mix_id"))
                      & (F.xxhash64(text_col) == F.col("_mix_digest")))
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select(*docs.columns))
