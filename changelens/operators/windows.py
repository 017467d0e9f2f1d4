"""Tumbling-window counts on epoch-millisecond event times.

Windows are fixed lengths counted from the epoch (optionally shifted by an offset):
``start = floor((ts - offset) / size) * size + offset``; the end is exclusive. A change
exactly on a boundary belongs to the window that starts there.

Batch counts aggregate on integer window starts (a partial count per task, one shuffle on
``(keys, start)``); coarser grains roll up from the finest grain's aggregate instead of
re-scanning the changes, and Spark reuses the one shuffle for every grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, floor_to, ms_to_ts

# The report's three grains: (window length in ms, sinkType label). The label of the
# 10-second grain is "minute" because its length in whole minutes is below 60.
REPORT_GRAINS = ((10_000, "minute"), (MS_PER_HOUR, "hour"), (MS_PER_DAY, "day"))

# Fixed event-time window sizes and their labels.
EVENT_TIME_SIZES = (
    ("10s", 10_000),
    ("1m", 60_000),
    ("1h", MS_PER_HOUR),
    ("8h", 8 * MS_PER_HOUR),
    ("1d", MS_PER_DAY),
    ("7d", 7 * MS_PER_DAY),
    ("30d", 30 * MS_PER_DAY),
)


def grain_label(size_ms) -> str:
    """sinkType of a window length: under 60 minutes 'minute', under 1440 'hour', else 'day'."""
    minutes = size_ms // 60_000
    if minutes < 60:
        return "minute"
    if minutes < 1440:
        return "hour"
    return "day"


def grain_label_col(start_ms, end_ms):
    """Column form of :func:`grain_label` from window bounds in ms."""
    minutes = F.floor((end_ms - start_ms) / F.lit(60_000))
    return (F.when(minutes < 60, F.lit("minute"))
            .when(minutes < 1440, F.lit("hour"))
            .otherwise(F.lit("day")))


def window_counts_ms(df: DataFrame, keys: Sequence[str], size_ms: int, ts_col: str = "ts_ms",
                     offset_ms: int = 0, count_col: str = "count") -> DataFrame:
    """Rows per (keys, window); columns keys..., start_ms, end_ms, count."""
    return (df.groupBy(*keys, floor_to(ts_col, size_ms, offset_ms).alias("start_ms"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .withColumn("end_ms", F.col("start_ms") + F.lit(size_ms))
            .select(*keys, "start_ms", "end_ms", count_col))


def roll_up(counts: DataFrame, keys: Sequence[str], size_ms: int, offset_ms: int = 0,
            count_col: str = "count") -> DataFrame:
    """Re-aggregate finer window counts (start_ms, count) into windows of ``size_ms``.

    Valid when the finer size divides ``size_ms`` and both share the offset.
    """
    return (counts.groupBy(*keys, floor_to("start_ms", size_ms, offset_ms).alias("start_ms"))
            .agg(F.sum(count_col).cast("bigint").alias(count_col))
            .withColumn("end_ms", F.col("start_ms") + F.lit(size_ms))
            .select(*keys, "start_ms", "end_ms", count_col))


def multi_grain_counts(df: DataFrame, keys: Sequence[str], sizes_ms: Sequence[int],
                       ts_col: str = "ts_ms") -> DataFrame:
    """Counts at several nested grains in one pass: keys..., size_ms, start_ms, end_ms, count.

    The finest grain is aggregated from the rows; each coarser grain rolls up from the
    largest finer grain that divides it, otherwise from the rows.
    """
    sizes = sorted(set(sizes_ms))
    parts = []
    done: dict[int, DataFrame] = {}
    for size in sizes:
        divisors = [s for s in done if size % s == 0]
        if divisors:
            cur = roll_up(done[max(divisors)], keys, size)
        else:
            cur = window_counts_ms(df, keys, size, ts_col)
        done[size] = cur
        parts.append(cur.withColumn("size_ms", F.lit(size).cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, "size_ms", "start_ms", "end_ms", "count")


def typed_windows(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys..., window_start, window_end (timestamps), count."""
    return counts.select(*keys, ms_to_ts("start_ms").alias("window_start"),
                         ms_to_ts("end_ms").alias("window_end"), "count")
