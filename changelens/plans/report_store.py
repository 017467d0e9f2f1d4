"""Jobs over the stored insert-rate report table (``metric_rows``).

After a restart, a report writer may re-append windows it had already written, sometimes
with another count. These jobs read the table as consumers should (one row per window,
latest write winning), find the replayed windows, check stored hourly rows against the
10-second rows, and merge new report rows into the table on the window key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.timefmt import MS_PER_HOUR, floor_to, parse_utc_text, utc_text
from changelens.plans.common import table
from changelens.plans.inserts import insert_rate_report
from changelens.session import scratch_path
from changelens.sinks.report_table import WINDOW_KEY, merge_report, write_merged_report


def stored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "metric_rows")


def dedupe_report(rows: DataFrame) -> DataFrame:
    """One row per window key: the latest write (ties by larger id), with the write count."""
    return rows.groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct("id", "windowEnd", "count", "systemTime"),
                 F.struct("systemTime", "id")).alias("r"),
        F.count(F.lit(1)).alias("n_writes")).select(
        *WINDOW_KEY, "r.windowEnd", "r.id", "r.count", "r.systemTime", "n_writes")


def report_dedupe_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table as consumers should read it: one row per window."""
    return dedupe_report(stored_report(spark, tables_dir)).select(
        "databases", "sinkType", "windowStart", "windowEnd", "id", "count", "systemTime",
        "n_writes")


def report_replay_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows written more than once, and whether the writes disagree on the count."""
    rows = stored_report(spark, tables_dir)
    agg = rows.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.min("count").alias("min_count"), F.max("count").alias("max_count"),
        F.min("systemTime").alias("first_written"), F.max("systemTime").alias("last_written"))
    return agg.where(F.col("n_writes") >= 2).select(
        *WINDOW_KEY, "n_writes", "min_count", "max_count",
        (F.col("min_count") != F.col("max_count")).alias("conflicting"),
        "first_written", "last_written")


def report_rollup_from_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 10-second rows summed per hour, next to the stored hourly row."""
    win = dedupe_report(stored_report(spark, tables_dir)) \
        .withColumn("start_ms", parse_utc_text("windowStart"))
    rolled = win.where(F.col("sinkType") == "minute").groupBy(
        "databases", floor_to("start_ms", MS_PER_HOUR).alias("hour_ms")).agg(
        F.sum("count").cast("bigint").alias("rolled_count"))
    stored = win.where(F.col("sinkType") == "hour").select(
        "databases", floor_to("start_ms", MS_PER_HOUR).alias("hour_ms"),
        F.col("count").alias("stored_count"))
    both = rolled.join(stored, ["databases", "hour_ms"], "full_outer")
    return both.select(
        "databases", utc_text("hour_ms").alias("windowStart"),
        utc_text(F.col("hour_ms") + F.lit(MS_PER_HOUR)).alias("windowEnd"),
        F.coalesce(F.col("rolled_count"), F.lit(0)).cast("bigint").alias("rolled_count"),
        F.col("stored_count").cast("bigint").alias("stored_count"),
        F.when(F.col("stored_count").isNotNull(),
               F.coalesce(F.col("rolled_count"), F.lit(0)) == F.col("stored_count"))
        .alias("agrees"))


def report_upsert(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The report table after merging this run's report rows on the window key.

    The merged table is written as a new table to ``out_path``, or below the shared checkpoint
    folder, and returned.
    """
    out_path = out_path or scratch_path(spark, "merged-report")
    write_merged_report(merge_report(stored_report(spark, tables_dir), insert_rate_report(spark, tables_dir)), out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the jobs in the test suite.
# ---------------------------------------------------------------------------------------

REPORT_DEDUPE_READ_SQL = """
SELECT databases, sinkType, windowStart,
       arg_max(windowEnd, (systemTime, id)) AS windowEnd, arg_max(id, (systemTime, id)) AS id,
       arg_max(count, (systemTime, id)) AS count, max(systemTime) AS systemTime,
       count(*) AS n_writes
FROM metric_rows GROUP BY ALL
"""

REPORT_REPLAY_CONFLICTS_SQL = """
SELECT databases, sinkType, windowStart, count(*) AS n_writes, min(count) AS min_count,
       max(count) AS max_count, min(count) <> max(count) AS conflicting,
       min(systemTime) AS first_written, max(systemTime) AS last_written
FROM metric_rows GROUP BY ALL HAVING count(*) >= 2
"""

REPORT_ROLLUP_FROM_STORED_SQL = """
WITH d AS (SELECT databases, sinkType, windowStart, arg_max(count, (systemTime, id)) AS count
           FROM metric_rows GROUP BY ALL),
m AS (SELECT databases, date_trunc('hour', CAST(windowStart AS TIMESTAMP)) AS h,
             sum(count) AS rolled FROM d WHERE sinkType = 'minute' GROUP BY ALL),
s AS (SELECT databases, date_trunc('hour', CAST(windowStart AS TIMESTAMP)) AS h, count AS stored
      FROM d WHERE sinkType = 'hour')
SELECT databases, strftime(h, '%Y-%m-%d %H:%M:%S.%g') AS windowStart,
       strftime(h + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S.%g') AS windowEnd,
       coalesce(rolled, 0) AS rolled_count, stored AS stored_count,
       CASE WHEN stored IS NOT NULL THEN coalesce(rolled, 0) = stored END AS agrees
FROM m FULL OUTER JOIN s USING (databases, h)
"""
