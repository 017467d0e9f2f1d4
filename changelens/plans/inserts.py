"""Insert-rate jobs: how many rows were inserted per database and time window.

The core is the insert-rate report: inserts per database in 10-second, hourly and daily
windows, written as report rows (``databases, windowStart, windowEnd, count, systemTime,
sinkType``). The other jobs here are typed slices and variants of the same counts.

Input of all of them: valid change envelopes in the capture scope (schema ``public``,
tables ``public.*`` by default), op ``c`` only. Every row counts, repeated deliveries
included, as the report counts what the log delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.ops import INSERT
from changelens.functions.report import midnight_minute, report_rows
from changelens.functions.scope import PUBLIC_SCOPE, CaptureScope
from changelens.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, floor_to, ms_to_ts, utc_day
from changelens.operators.windows import (EVENT_TIME_SIZES, REPORT_GRAINS, grain_label_col,
                                          multi_grain_counts, typed_windows, window_counts_ms)
from changelens.plans.common import SCOPED_CHANGES_SQL, changes_of
from changelens.session import cut_lineage, scratch_path
from changelens.sinks.report_table import append_report_files

KEYS = ["database"]


# ---------------------------------------------------------------------------------------
# DataFrame -> DataFrame operators over normalised changes
# ---------------------------------------------------------------------------------------

def inserts_only(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("op") == F.lit(INSERT))


def report_from_inserts(inserts: DataFrame, grains: Sequence[tuple[int, str]] = REPORT_GRAINS,
                        system_time: Column | None = None) -> DataFrame:
    """The insert-rate report rows for the window sizes of ``grains``.

    ``sinkType`` follows from each window's length in whole minutes: under 60 is
    ``minute``, under 1440 ``hour``, otherwise ``day``.
    """
    sizes = [g[0] for g in grains]
    counts = multi_grain_counts(inserts, KEYS, sizes)
    label = grain_label_col(F.col("start_ms"), F.col("end_ms"))
    return report_rows(counts.withColumn("sinkType", label), system_time=system_time)


def window_counts(inserts: DataFrame, size_ms: int, offset_ms: int = 0) -> DataFrame:
    """database, window_start, window_end, count for one window size."""
    return typed_windows(window_counts_ms(inserts, KEYS, size_ms, offset_ms=offset_ms), KEYS)


# ---------------------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# ---------------------------------------------------------------------------------------

def scoped_inserts(spark: SparkSession, tables_dir: str,
                   scope: CaptureScope | None = PUBLIC_SCOPE,
                   on_malformed: str = "drop") -> DataFrame:
    return changes_of(spark, tables_dir, scope, ops=(INSERT,), on_malformed=on_malformed)


def insert_rate_report(spark: SparkSession, tables_dir: str,
                       scope: CaptureScope | None = PUBLIC_SCOPE,
                       on_malformed: str = "drop",
                       grains: Sequence[tuple[int, str]] = REPORT_GRAINS,
                       report_table: str | None = None) -> DataFrame:
    """Inserts per database at the 10-second, hourly and daily grains, as report rows.

    Malformed envelopes are dropped here (``on_malformed="fail"`` stops the job instead);
    the capture scope is applied before counting. The rows are appended to the file table
    ``report_table``, or to a new one below the shared checkpoint folder, in batches of 1000
    rows as a plain insert; use :func:`changelens.sinks.report_table.append_report_jdbc` for a
    relational table. Returns the appended rows.
    """
    rows = cut_lineage(report_from_inserts(scoped_inserts(spark, tables_dir, scope, on_malformed), grains))
    append_report_files(rows, report_table or scratch_path(spark, "report"))
    return rows


def legacy_insert_report(spark: SparkSession, tables_dir: str,
                         database: str = "storefront") -> DataFrame:
    """The report as a single-database job writes it: 10-second and hourly rows only.

    A job started for one database (named on its command line) reports only that
    database and emits no day rows. The database filter runs before the aggregation.
    """
    scope = CaptureScope(database=database, schemas=PUBLIC_SCOPE.schemas,
                         tables=PUBLIC_SCOPE.tables)
    grains = [g for g in REPORT_GRAINS if g[1] in ("minute", "hour")]
    rows = report_from_inserts(scoped_inserts(spark, tables_dir, scope), grains)
    return rows.withColumn("databases", F.lit(database))


def inserts_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts per database in 10-second tumbling windows aligned to the epoch."""
    return window_counts(scoped_inserts(spark, tables_dir), 10_000)


def inserts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts per database per hour."""
    return window_counts(scoped_inserts(spark, tables_dir), MS_PER_HOUR)


def inserts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts per database per UTC day, including partial first and last days."""
    return window_counts(scoped_inserts(spark, tables_dir), MS_PER_DAY)


def closed_day_counts(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """Daily insert counts of completed days only: window_end at or before ``as_of``.

    By default ``as_of`` is the latest event time of any valid in-scope change. One
    aggregation per (database, day) yields both the insert count and the latest event
    time of any operation, so the log is parsed once; ``as_of`` is a scalar subquery over
    that small aggregate, keeping the job one lazy plan.
    """
    changes = changes_of(spark, tables_dir)
    daily = changes.groupBy("database", floor_to("ts_ms", MS_PER_DAY).alias("start_ms")).agg(
        F.count_if(F.col("op") == F.lit(INSERT)).alias("count"), F.max("ts_ms").alias("_last"))
    limit = F.lit(as_of_ms) if as_of_ms is not None else daily.select(F.max("_last")).scalar()
    closed = daily.where((F.col("count") > 0)
                         & (F.col("start_ms") + F.lit(MS_PER_DAY) <= limit))
    return typed_windows(closed.withColumn("end_ms", F.col("start_ms") + F.lit(MS_PER_DAY)), KEYS)


def midnight_minute_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts in the first minute after UTC midnight, per database and day."""
    ins = scoped_inserts(spark, tables_dir).where(midnight_minute("ts_ms"))
    return ins.groupBy("database", utc_day("ts_ms").alias("day")).agg(F.count(F.lit(1)).alias("count"))


def event_time_window_counts(spark: SparkSession, tables_dir: str,
                             sizes: Sequence[tuple[str, int]] = EVENT_TIME_SIZES) -> DataFrame:
    """Insert counts at fixed event-time window sizes counted from the epoch.

    One aggregation at the finest size; every larger size rolls up from the largest
    smaller size that divides it.
    """
    counts = multi_grain_counts(scoped_inserts(spark, tables_dir), KEYS, [s for _, s in sizes])
    label = None
    for name, size in sizes:
        cond = F.col("size_ms") == F.lit(size)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return counts.select("database", label.alias("size_label"),
                         ms_to_ts("start_ms").alias("window_start"),
                         ms_to_ts("end_ms").alias("window_end"), "count")


def inserts_local_days(spark: SparkSession, tables_dir: str, offset_hours: int = 8) -> DataFrame:
    """Daily insert counts on local days of a fixed UTC offset (default UTC+8)."""
    offset = offset_hours * MS_PER_HOUR
    daily = window_counts_ms(scoped_inserts(spark, tables_dir), KEYS, MS_PER_DAY, offset_ms=-offset)
    return daily.select("database", utc_day(F.col("start_ms") + F.lit(offset)).alias("local_day"),
                        ms_to_ts("start_ms").alias("window_start"),
                        ms_to_ts("end_ms").alias("window_end"), "count")




# Reference SQL (DuckDB) for the typed window counts; ``{size}`` is the window length in ms.
_WINDOW_COUNTS_SQL = "WITH " + SCOPED_CHANGES_SQL + """
SELECT database,
       make_timestamp((ts_ms // {size} * {size}) * 1000) AS window_start,
       make_timestamp((ts_ms // {size} * {size} + {size}) * 1000) AS window_end,
       count(*) AS count
FROM scoped WHERE op = 'c'
GROUP BY database, ts_ms // {size}
"""

INSERTS_10S_SQL = _WINDOW_COUNTS_SQL.format(size=10_000)
INSERTS_HOURLY_SQL = _WINDOW_COUNTS_SQL.format(size=MS_PER_HOUR)
INSERTS_DAILY_SQL = _WINDOW_COUNTS_SQL.format(size=MS_PER_DAY)

# The report without its emission stamp.
INSERT_RATE_REPORT_SQL = "WITH " + SCOPED_CHANGES_SQL + """
SELECT database AS databases,
       strftime(make_timestamp(start_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS windowStart,
       strftime(make_timestamp((start_ms + size_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS windowEnd,
       count(*) AS count,
       label AS sinkType
FROM (SELECT database, size_ms, label, ts_ms // size_ms * size_ms AS start_ms
      FROM scoped, (VALUES (10000, 'minute'), (3600000, 'hour'), (86400000, 'day')) g(size_ms, label)
      WHERE op = 'c')
GROUP BY database, start_ms, size_ms, label
"""

MIDNIGHT_MINUTE_INSERTS_SQL = "WITH " + SCOPED_CHANGES_SQL + """
SELECT database, CAST(make_timestamp((ts_ms // 86400000 * 86400000) * 1000) AS DATE) AS day,
       count(*) AS count
FROM scoped WHERE op = 'c' AND ts_ms % 86400000 < 60000
GROUP BY ALL
"""

CLOSED_DAY_COUNTS_SQL = "WITH " + SCOPED_CHANGES_SQL + """
SELECT database,
       make_timestamp((ts_ms // 86400000 * 86400000) * 1000) AS window_start,
       make_timestamp((ts_ms // 86400000 * 86400000 + 86400000) * 1000) AS window_end,
       count(*) AS count
FROM scoped WHERE op = 'c'
GROUP BY database, ts_ms // 86400000
HAVING max(ts_ms // 86400000 * 86400000 + 86400000) <= (SELECT max(ts_ms) FROM scoped)
"""

EVENT_TIME_WINDOW_COUNTS_SQL = "WITH " + SCOPED_CHANGES_SQL + """
SELECT database, label AS size_label,
       make_timestamp((ts_ms // size * size) * 1000) AS window_start,
       make_timestamp((ts_ms // size * size + size) * 1000) AS window_end,
       count(*) AS count
FROM scoped, (VALUES ('10s', 10000), ('1m', 60000), ('1h', 3600000), ('8h', 28800000),
                     ('1d', 86400000), ('7d', 604800000), ('30d', 2592000000)) s(label, size)
WHERE op = 'c'
GROUP BY database, label, size, ts_ms // size
"""

INSERTS_LOCAL_DAYS_SQL = "WITH " + SCOPED_CHANGES_SQL + """
SELECT database,
       CAST(make_timestamp(((ts_ms + 28800000) // 86400000 * 86400000) * 1000) AS DATE) AS local_day,
       make_timestamp(((ts_ms + 28800000) // 86400000 * 86400000 - 28800000) * 1000) AS window_start,
       make_timestamp(((ts_ms + 28800000) // 86400000 * 86400000 - 28800000 + 86400000) * 1000)
           AS window_end,
       count(*) AS count
FROM scoped WHERE op = 'c'
GROUP BY ALL
"""
