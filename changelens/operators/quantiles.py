"""Exact nearest-rank percentiles per group, computed from a distributed histogram.

The nearest-rank p-th percentile of n values is the smallest value v with at least
``ceil(p * n)`` values at or below v. Values are first counted per ``(group, value)``
(a partial aggregation, so repeated values and hot groups cost one row each), then a
chunked running total over the value axis finds, per group, the first value whose
cumulative count reaches each target rank. No group's raw values are ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.operators.ordered import prefix_sum


def target_rank(n, p: float):
    """``ceil(p * n)`` in exact integer arithmetic, p read as a decimal fraction."""
    frac = Fraction(str(p)).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    x = n.cast("bigint") * F.lit(num) + F.lit(den - 1)
    exact = (x - F.pmod(x, F.lit(den))).cast("decimal(38,0)") / F.lit(den)
    return exact.cast("bigint")


def nearest_rank_percentiles(df: DataFrame, group: Sequence[str], value_col: str,
                             percentiles: Sequence[tuple[str, float]],
                             chunk_width: int = 1000) -> DataFrame:
    """group..., n, one column per (name, p) in ``percentiles``.

    ``value_col`` must be integral; ``chunk_width`` is the width of value-axis chunks.
    """
    g = list(group)
    hist = histogram(df, g, value_col)
    return percentiles_from_histogram(hist, g, percentiles, chunk_width)


def histogram(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """(group..., _v, _c): how many rows of each group hold each value."""
    return df.groupBy(*group, F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def percentiles_from_histogram(hist: DataFrame, group: Sequence[str],
                               percentiles: Sequence[tuple[str, float]],
                               chunk_width: int = 1000) -> DataFrame:
    """Nearest-rank percentiles from a :func:`histogram`: group..., n, one column each."""
    g = list(group)
    totals = hist.groupBy(*g).agg(F.sum("_c").cast("bigint").alias("n"))
    cum = prefix_sum(hist, g, "_v", "_c", "_cum", chunk_width).join(totals, on=g)
    aggs = [F.first("n").alias("n")]
    for name, p in percentiles:
        target = target_rank(F.col("n"), p)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col("_v"))).alias(name))
    return cum.groupBy(*g).agg(*aggs)


def approx_percentiles(df: DataFrame, group: Sequence[str], value_col: str,
                       percentiles: Sequence[tuple[str, float]],
                       accuracy: int = 10_000) -> DataFrame:
    """group..., n (exact), approximate percentiles via mergeable quantile sketches.

    With the default accuracy the rank error is at most n / 10000.
    """
    ps = [p for _, p in percentiles]
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, ps, accuracy).alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(name)
                                     for i, (name, _) in enumerate(percentiles)])
