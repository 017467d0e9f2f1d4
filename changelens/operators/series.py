"""Time-series helpers over per-group window counts: gap filling and trailing sums.

Each group's series is bounded by its time span divided by the step (one row per hour or
day), not by the number of underlying events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_fill(counts: DataFrame, group: Sequence[str], start_col: str, step: int,
             value_col: str = "count") -> DataFrame:
    """One row per step from each group's first to last start; missing steps get 0.

    ``start_col`` is integral (epoch ms or a day number) and aligned to ``step``.
    """
    g = list(group)
    bounds = counts.groupBy(*g).agg(F.min(start_col).alias("_lo"), F.max(start_col).alias("_hi"))
    grid = bounds.select(*g, F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("bigint")))
                         .alias(start_col))
    return (grid.join(counts, on=[*g, start_col], how="left")
            .withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint")))


def trailing_sum(series: DataFrame, group: Sequence[str], start_col: str, span: int,
                 value_col: str, out_col: str, seen_col: str | None = None) -> DataFrame:
    """Sum of ``value_col`` over the ``span`` (in ``start_col`` units) ending at each row.

    The frame covers ``start - span < s <= start``. ``seen_col`` counts the rows in it.
    """
    w = Window.partitionBy(*group).orderBy(start_col).rangeBetween(-(span - 1), 0)
    out = series.withColumn(out_col, F.sum(value_col).over(w).cast("bigint"))
    if seen_col:
        out = out.withColumn(seen_col, F.count(F.lit(1)).over(w).cast("int"))
    return out
