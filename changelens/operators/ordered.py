"""Order-dependent scans that stay distributed when one group is huge.

A window over ``partitionBy(group).orderBy(x)`` sends a whole group to one task. When a
group can hold a large share of all rows (one hot database, topic or row key), these
helpers split the ordered axis into fixed-width chunks: each row is resolved inside its
``(group, chunk)`` slice, and only one summary row per chunk crosses chunk borders. The
per-group chunk summaries are bounded by the width of the ordered axis divided by the
chunk width, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunk(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def prefix_extreme(df: DataFrame, group: Sequence[str], order_col: str, value_col: str,
                   out_col: str, width: int, kind: str = "max",
                   tie_cols: Sequence[str] = ()) -> DataFrame:
    """Largest (or smallest) ``value_col`` over the rows strictly before each row.

    Rows are ordered by ``order_col`` then ``tie_cols`` inside each group; the result is
    null for the first row of a group. ``order_col`` must be numeric; ``width`` is the
    chunk width on that axis.
    """
    agg = F.max if kind == "max" else F.min
    pick = F.greatest if kind == "max" else F.least
    g = list(group)
    with_chunk = df.withColumn("_chunk", _chunk(order_col, width))
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy(order_col, *tie_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = with_chunk.withColumn("_local", agg(value_col).over(in_chunk))
    summary = local.groupBy(*g, "_chunk").agg(agg(value_col).alias("_chunk_ext"))
    before = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", agg("_chunk_ext").over(before)).drop("_chunk_ext")
    out = local.join(carried, on=[*g, "_chunk"], how="left")
    both = F.when(F.col("_local").isNull(), F.col("_carry")) \
        .when(F.col("_carry").isNull(), F.col("_local")) \
        .otherwise(pick(F.col("_local"), F.col("_carry")))
    return out.withColumn(out_col, both).drop("_chunk", "_local", "_carry")


def neighbour(df: DataFrame, group: Sequence[str], order_col: str, carry: Sequence[str],
              width: int, direction: str = "prev", prefix: str | None = None,
              tie_cols: Sequence[str] = ()) -> DataFrame:
    """Attach the previous (or next) row's ``carry`` columns within each group.

    Order is ``order_col`` then ``tie_cols`` ascending, which together must be unique
    within a group; ``order_col`` must be numeric (chunks are cut on it). Columns are
    named ``<prefix><col>`` (default prefix ``prev_`` / ``next_``); null when there is no
    such row.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    pfx = prefix if prefix is not None else f"{direction}_"
    g, order = list(group), [order_col, *tie_cols]
    shift, back = (F.lag, F.lead) if direction == "prev" else (F.lead, F.lag)
    carried = F.struct(*[F.col(c) for c in carry])
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy(*order)
    local = df.withColumn("_chunk", _chunk(order_col, width)).select(
        "*", shift(carried).over(in_chunk).alias("_near"), back(F.lit(True)).over(in_chunk).alias("_inner"))
    # Only the rows at the borders of chunks are moved again to meet each other.
    borders = local.where("_near IS NULL OR _inner IS NULL").withColumn(
        "_far", shift(carried).over(Window.partitionBy(*g).orderBy(*order)))
    out = local.where("_near IS NOT NULL").unionByName(
        borders.where("_near IS NULL").withColumn("_near", F.col("_far")).drop("_far"))
    return out.select(*[F.col(c) for c in df.columns], *[F.col("_near")[c].alias(pfx + c) for c in carry])


def prefix_sum(df: DataFrame, group: Sequence[str], order_col: str, value_col: str,
               out_col: str, width: int) -> DataFrame:
    """Running total of ``value_col`` up to and including each row, in ``order_col`` order.

    ``order_col`` must be unique within a group (for example a distinct value of a
    histogram).
    """
    g = list(group)
    with_chunk = df.withColumn("_chunk", _chunk(order_col, width))
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = with_chunk.withColumn("_local", F.sum(value_col).over(in_chunk))
    summary = local.groupBy(*g, "_chunk").agg(F.sum(value_col).alias("_tot"))
    before = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", F.coalesce(F.sum("_tot").over(before), F.lit(0))) \
        .drop("_tot")
    out = local.join(carried, on=[*g, "_chunk"], how="left")
    return out.withColumn(out_col, (F.col("_local") + F.col("_carry")).cast("bigint")) \
        .drop("_chunk", "_local", "_carry")
