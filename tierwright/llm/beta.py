"""Empirical Bayes: rates of groups, shrunk toward what is usual among groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of the prior in rows, at least and at most.
LEAST_PRIOR, MOST_PRIOR = 2.0, 1e6


def beta_prior(groups: DataFrame, hits: str, rows: str) -> tuple[float, float]:
    """Parameters of the beta distribution that groups' true rates seem to follow.

    Moments over groups, each weighted by its rows: the variance between the observed rates
    less what chance explains is the variance of the true rates. Without groups the rate is
    one half; when groups differ no more than by chance the prior outweighs them.
    """
    total = groups.agg(F.sum(hits).alias("k"), F.sum(rows).alias("n"), F.count(F.lit(1)).alias("g"),
                       F.sum(F.pow(F.col(rows), F.lit(2))).alias("n2"),
                       F.sum(F.pow(F.col(hits), F.lit(2)) / F.col(rows)).alias("k2")).first()
    if not total.n:
        return LEAST_PRIOR / 2, LEAST_PRIOR / 2
    mean = min(max((total.k + 0.5) / (total.n + 1), 1e-6), 1 - 1e-6)
    rate = total.k / total.n
    between = total.k2 - total.n * rate * rate  # sum of n (rate - mean)^2
    spread = total.n - total.n2 / total.n
    variance = (between - (total.g - 1) * mean * (1 - mean)) / spread if spread > 0 else 0.0
    weight = mean * (1 - mean) / variance - 1 if variance > 0 else MOST_PRIOR
    weight = min(max(weight, LEAST_PRIOR), MOST_PRIOR)
    return mean * weight, (1 - mean) * weight


def shrunk(hits: str | Column, rows: str | Column, prior: tuple[float, float]) -> Column:
    """Column: the mean of a group's rate once its own rows are added to the prior."""
    hits, rows = (F.col(c) if isinstance(c, str) else c for c in (hits, rows))
    return (hits + prior[0]) / (rows + sum(prior))
