"""Top-k rows per group without sending a large group to one task.

Ranking is a total order: the given sort columns, which must break every tie. When a
group can be large, candidates are first cut to ``k`` per ``(group, spread bucket)`` --
the bucket being a hash of a column -- and the final ranking runs over at most
``k * spread`` candidates per group. The global top k of a group is always among the
per-bucket top k, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", spread_by: str | None = None, spread: int = 64) -> DataFrame:
    """Keep the first ``k`` rows per group in ``order``; adds an int ``rank`` (1..k)."""
    g = list(group)
    cand = df
    if spread_by is not None and spread > 1:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
        wb = Window.partitionBy(*g, bucket).orderBy(*order)
        cand = cand.withColumn("_r0", F.row_number().over(wb)).where(F.col("_r0") <= k).drop("_r0")
    w = Window.partitionBy(*g).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
