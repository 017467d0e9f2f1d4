"""Insert-rate trends built on the 10-second, hourly and daily insert counts.

Everything here starts from the per-window counts (one row per database and window),
so the heavy work -- parsing and counting changes -- happens once in a partially
aggregated shuffle, and the trend logic runs over series bounded by time span, not by
the number of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.functions.ops import INSERT
from changelens.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, floor_to, ms_to_ts, utc_day
from changelens.operators.quantiles import approx_percentiles
from changelens.operators.ranking import top_k
from changelens.operators.series import gap_fill, trailing_sum
from changelens.operators.windows import window_counts_ms
from changelens.plans.common import SCOPED_CHANGES_SQL, changes_of, sql_utc_day
from changelens.plans.inserts import KEYS, scoped_inserts
from changelens.session import cut_lineage

QUIET_GAP_MS = MS_PER_HOUR


def _counts(spark: SparkSession, tables_dir: str, size_ms: int) -> DataFrame:
    return window_counts_ms(scoped_inserts(spark, tables_dir), KEYS, size_ms)


def insert_rate_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database and day: windows with inserts, approximate p50/p90/p99 of the
    10-second counts, and the exact maximum."""
    w = _counts(spark, tables_dir, 10_000).withColumn("day", utc_day("start_ms"))
    q = approx_percentiles(w, ["database", "day"], "count",
                           [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)])
    mx = w.groupBy("database", "day").agg(F.max("count").alias("max_count"))
    return q.join(mx, ["database", "day"]).select(
        "database", "day", F.col("n").alias("windows"), "p50", "p90", "p99", "max_count")


def top_tables_by_inserts_daily(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` tables with most inserts per database and UTC day (ties by name)."""
    per_table = scoped_inserts(spark, tables_dir).groupBy(
        "database", utc_day("ts_ms").alias("day"), "table").agg(
        F.count(F.lit(1)).alias("inserts"))
    ranked = top_k(per_table, ["database", "day"], [F.col("inserts").desc(), F.col("table")], k)
    return ranked.select("database", "day", "rank", "table", "inserts")


def peak_insert_window_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database and day: the highest 10-second count and the first window reaching it."""
    w = _counts(spark, tables_dir, 10_000)
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("start_ms").alias("s")))
    out = w.groupBy("database", utc_day("start_ms").alias("day")).agg(
        best.alias("_best"), F.count(F.lit(1)).alias("windows"),
        F.sum("count").cast("bigint").alias("inserts"))
    return out.select("database", "day", (-F.col("_best.neg")).cast("bigint").alias("peak_count"),
                      ms_to_ts("_best.s").alias("peak_start"), "windows", "inserts")


def busiest_insert_windows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest 10-second windows of each database over the whole log.

    Candidates are cut to ``k`` per database and hash bucket of window start before the
    final per-database ranking.
    """
    w = _counts(spark, tables_dir, 10_000)
    ranked = top_k(w, ["database"], [F.col("count").desc(), F.col("start_ms")], k,
                   spread_by="start_ms")
    return ranked.select("database", "rank", ms_to_ts("start_ms").alias("window_start"),
                         ms_to_ts("end_ms").alias("window_end"), "count")


def insert_quiet_gaps(spark: SparkSession, tables_dir: str, min_gap_ms: int = QUIET_GAP_MS) -> DataFrame:
    """Silences longer than ``min_gap_ms`` between consecutive inserts of a database.

    Inserts are reduced to (first, last) per gap-sized bucket; a silence longer than one
    bucket always runs from one bucket's last insert to a later bucket's first, so only
    those summaries are ordered.
    """
    ins = scoped_inserts(spark, tables_dir)
    buckets = ins.groupBy("database", F.floor(F.col("ts_ms") / F.lit(min_gap_ms)).alias("_b")) \
        .agg(F.min("ts_ms").alias("_lo"), F.max("ts_ms").alias("_hi"))
    w = Window.partitionBy("database").orderBy("_b")
    prev = buckets.withColumn("_prev_hi", F.lag("_hi").over(w))
    gaps = prev.where(F.col("_lo") - F.col("_prev_hi") > F.lit(min_gap_ms))
    return gaps.select("database", ms_to_ts("_prev_hi").alias("gap_start"),
                       ms_to_ts("_lo").alias("gap_end"),
                       (F.col("_lo") - F.col("_prev_hi")).alias("gap_ms"))


def _hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    hourly = _counts(spark, tables_dir, MS_PER_HOUR).select("database", "start_ms", "count")
    return gap_fill(hourly, ["database"], "start_ms", MS_PER_HOUR)


def hourly_inserts_gap_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly insert counts with zero rows for quiet hours, first to last hour per database."""
    s = _hourly_series(spark, tables_dir)
    return s.select("database", ms_to_ts("start_ms").alias("window_start"), "count")


def insert_trailing_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour insert totals at every hour of the gap-filled series."""
    s = trailing_sum(_hourly_series(spark, tables_dir), ["database"], "start_ms",
                     24 * MS_PER_HOUR, "count", "trailing_24h", seen_col="hours_seen")
    return s.select("database", ms_to_ts("start_ms").alias("window_start"), "count",
                    "trailing_24h", "hours_seen")


def daily_insert_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change in inserts per database, quiet days included as zero."""
    daily = _counts(spark, tables_dir, MS_PER_DAY).select("database", "start_ms", "count")
    s = gap_fill(daily, ["database"], "start_ms", MS_PER_DAY)
    w = Window.partitionBy("database").orderBy("start_ms")
    s = s.withColumn("prev_inserts", F.lag("count").over(w))
    delta = F.col("count") - F.col("prev_inserts")
    return s.select(
        "database", utc_day("start_ms").alias("day"), F.col("count").alias("inserts"),
        "prev_inserts", delta.alias("delta"),
        F.when(F.col("prev_inserts") != 0, delta / F.col("prev_inserts")).cast("double")
        .alias("pct_change"))


ALERT_DAYS = 7


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts per database and hour (database, start_ms, count), 0 for quiet hours, from its
    first insert up to the last full hour of the whole log."""
    hour = floor_to("ts_ms", MS_PER_HOUR)
    hourly = cut_lineage(changes_of(spark, tables_dir).groupBy("database", hour.alias("start_ms")).agg(
        F.count_if(F.col("op") == INSERT).alias("count"), F.max("ts_ms").alias("last_ms")))
    last_ms = hourly.agg(F.max("last_ms")).first()[0] or 0
    last_hour = (last_ms // MS_PER_HOUR - 1) * MS_PER_HOUR
    grid = (hourly.where("count > 0").groupBy("database").agg(F.min("start_ms").alias("first"))
            .where(F.col("first") <= last_hour)
            .select("database", F.explode(F.sequence("first", F.lit(last_hour).cast("bigint"),
                                                     F.lit(MS_PER_HOUR).cast("bigint"))).alias("start_ms")))
    return grid.join(hourly.drop("last_ms"), ["database", "start_ms"], "left").fillna(0, ["count"])


def insert_rate_alerts(spark: SparkSession, tables_dir: str, factor: int = 5) -> DataFrame:
    """Hours in which a database's inserts depart strongly from its usual level.

    An hour is compared with the same hour of the seven days before it: ``expected`` is the
    median of their counts, ``spread`` the median distance from it (at least 1). Hours that
    differ by more than ``factor`` spreads are returned as a ``surge`` or a ``drop``. Each
    database is judged from a week after its first insert up to the last full hour of the
    whole log, so one that fell silent is noticed.
    """
    series = hourly_series(spark, tables_dir)
    w = Window.partitionBy("database").orderBy("start_ms")
    middle = ALERT_DAYS // 2
    judged = (series.withColumn("usual", F.array(*[F.lag("count", 24 * d).over(w) for d in range(1, ALERT_DAYS + 1)]))
              .where(F.col("usual")[ALERT_DAYS - 1].isNotNull())
              .withColumn("expected", F.sort_array("usual")[middle])
              .withColumn("spread", F.greatest(F.lit(1).cast("bigint"), F.sort_array(
                  F.transform("usual", lambda c: F.abs(c - F.col("expected"))))[middle])))
    return (judged.where(F.abs(F.col("count") - F.col("expected")) > factor * F.col("spread"))
            .select("database", ms_to_ts("start_ms").alias("window_start"), "count", "expected", "spread",
                    F.when(F.col("count") > F.col("expected"), "surge").otherwise("drop").alias("kind")))


FORECAST_HOURS = 24
# How much less each earlier day counts in a forecast.
DAY_WEIGHT = 0.9
# Inserts' worth of belief that an hour of the day is like the database's mean hour.
LEVEL_INSERTS = 2.0


def forecast_inserts(series: DataFrame) -> DataFrame:
    """Hourly inserts expected in the last day of each series and in the day after it.

    ``series`` holds database, start_ms and count for every hour; all series end together.
    An hour is expected to be like the same hour of all days before its own, recent days
    weighing more, and drawn towards the mean hour of the database as long as only few
    inserts tell them apart. Only databases whose series begins before its last day are
    forecast. ``actual`` is the count of the last day's hours, null for the hours to come.
    """
    last_ms = series.agg(F.max("start_ms")).first()[0] or 0
    aged = series.withColumn("ago", F.expr(f"({last_ms}L - start_ms) DIV {MS_PER_HOUR}"))
    # What is ``hidden`` from a forecast: the last day's hours from that of the last day.
    known = aged.withColumn("hidden", F.explode(F.array(F.lit(FORECAST_HOURS), F.lit(0)))).where("ago >= hidden")
    weight = F.pow(F.lit(DAY_WEIGHT), F.floor((F.col("ago") - F.col("hidden")) / FORECAST_HOURS))
    slots = known.groupBy("database", "hidden", F.pmod("ago", F.lit(FORECAST_HOURS)).alias("slot")).agg(
        F.sum(weight * F.col("count")).alias("total"), F.sum(weight).alias("weight"))
    # Every hour of the day is forecast, also those that no known day covers yet.
    levels = (slots.groupBy("database", "hidden").agg((F.sum("total") / F.sum("weight")).alias("level"))
              .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_HOURS - 1)))))
    expected = F.when(F.col("level") > 0, (F.coalesce("total", F.lit(0.0)) + LEVEL_INSERTS)
                      / (F.coalesce("weight", F.lit(0.0)) + LEVEL_INSERTS / F.col("level"))).otherwise(0.0)
    start = F.lit(last_ms) + (FORECAST_HOURS - F.col("hidden") - F.col("slot")) * F.lit(MS_PER_HOUR)
    begun = aged.where(F.col("ago") >= FORECAST_HOURS).select("database").distinct()
    return (levels.join(slots, ["database", "hidden", "slot"], "left").join(begun, "database", "left_semi")
            .select("database", start.alias("start_ms"), expected.alias("expected"))
            .join(series, ["database", "start_ms"], "left")
            .select("database", ms_to_ts("start_ms").alias("window_start"), "expected", F.col("count").alias("actual")))


def insert_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each database's expected inserts for the coming day by hour, with its last day forecast
    in the same way as proof."""
    return forecast_inserts(cut_lineage(hourly_series(spark, tables_dir)))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the jobs in the test suite.
# ---------------------------------------------------------------------------------------

_TEN_SECOND_COUNTS = "WITH " + SCOPED_CHANGES_SQL + """,
w AS (SELECT database, ts_ms // 10000 * 10000 AS s, count(*) AS c
      FROM scoped WHERE op = 'c' GROUP BY ALL)"""

TOP_TABLES_BY_INSERTS_DAILY_SQL = "WITH " + SCOPED_CHANGES_SQL + f""",
t AS (SELECT database, {sql_utc_day('ts_ms')} AS day, "table", count(*) AS inserts
      FROM scoped WHERE op = 'c' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY database, day ORDER BY inserts DESC, "table")
                AS rank FROM t)
SELECT database, day, rank, "table", inserts FROM r WHERE rank <= 3
"""

PEAK_INSERT_WINDOW_DAILY_SQL = _TEN_SECOND_COUNTS + f""",
d AS (SELECT *, {sql_utc_day('s')} AS day,
             max(c) OVER (PARTITION BY database, {sql_utc_day('s')}) AS pk FROM w)
SELECT database, day, max(pk) AS peak_count,
       make_timestamp(min(s) FILTER (WHERE c = pk) * 1000) AS peak_start,
       count(*) AS windows, sum(c) AS inserts
FROM d GROUP BY database, day
"""

BUSIEST_INSERT_WINDOWS_SQL = _TEN_SECOND_COUNTS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY database ORDER BY c DESC, s) AS rank FROM w)
SELECT database, rank, make_timestamp(s * 1000) AS window_start,
       make_timestamp((s + 10000) * 1000) AS window_end, c AS count
FROM r WHERE rank <= 10
"""

INSERT_QUIET_GAPS_SQL = "WITH " + SCOPED_CHANGES_SQL + """,
d AS (SELECT DISTINCT database, ts_ms FROM scoped WHERE op = 'c'),
l AS (SELECT *, lag(ts_ms) OVER (PARTITION BY database ORDER BY ts_ms) AS prev FROM d)
SELECT database, make_timestamp(prev * 1000) AS gap_start, make_timestamp(ts_ms * 1000) AS gap_end,
       ts_ms - prev AS gap_ms
FROM l WHERE ts_ms - prev > 3600000
"""

_HOURLY_SERIES = "WITH " + SCOPED_CHANGES_SQL + """,
h AS (SELECT database, ts_ms // 3600000 * 3600000 AS s, count(*) AS c
      FROM scoped WHERE op = 'c' GROUP BY ALL),
b AS (SELECT database, min(s) AS lo, max(s) AS hi FROM h GROUP BY database),
g AS (SELECT database, unnest(range(lo, hi + 3600000, 3600000)) AS s FROM b),
f AS (SELECT g.database, g.s, coalesce(h.c, 0) AS count FROM g LEFT JOIN h USING (database, s))"""

HOURLY_INSERTS_GAP_FILLED_SQL = _HOURLY_SERIES + """
SELECT database, make_timestamp(s * 1000) AS window_start, count FROM f
"""

INSERT_TRAILING_24H_SQL = _HOURLY_SERIES + """
SELECT database, make_timestamp(s * 1000) AS window_start, count,
       sum(count) OVER w AS trailing_24h, count(*) OVER w AS hours_seen
FROM f
WINDOW w AS (PARTITION BY database ORDER BY s RANGE BETWEEN 82800000 PRECEDING AND CURRENT ROW)
"""

DAILY_INSERT_CHANGE_SQL = "WITH " + SCOPED_CHANGES_SQL + f""",
h AS (SELECT database, ts_ms // 86400000 AS dn, count(*) AS c
      FROM scoped WHERE op = 'c' GROUP BY ALL),
b AS (SELECT database, min(dn) AS lo, max(dn) AS hi FROM h GROUP BY database),
g AS (SELECT database, unnest(range(lo, hi + 1)) AS dn FROM b),
f AS (SELECT g.database, g.dn, coalesce(h.c, 0) AS inserts FROM g LEFT JOIN h USING (database, dn)),
l AS (SELECT *, lag(inserts) OVER (PARTITION BY database ORDER BY dn) AS prev_inserts FROM f)
SELECT database, {sql_utc_day('dn * 86400000')} AS day, inserts, prev_inserts,
       inserts - prev_inserts AS delta,
       CASE WHEN prev_inserts <> 0 THEN (inserts - prev_inserts) / prev_inserts END AS pct_change
FROM l
"""

INSERT_RATE_ALERTS_SQL = "WITH " + SCOPED_CHANGES_SQL + """,
h AS (SELECT database, ts_ms // 3600000 AS hr, count(*) AS c FROM scoped WHERE op = 'c' GROUP BY ALL),
g AS (SELECT database, unnest(range(min(hr), (SELECT max(ts_ms) // 3600000 FROM scoped))) AS hr
      FROM h GROUP BY database),
f AS (SELECT g.database, g.hr, coalesce(h.c, 0) AS c FROM g LEFT JOIN h USING (database, hr)),
p AS (SELECT a.database, a.hr, a.c, b.c AS was FROM f a JOIN f b
      ON a.database = b.database AND (a.hr - b.hr) % 24 = 0 AND a.hr - b.hr BETWEEN 24 AND 168),
e AS (SELECT *, median(was) OVER (PARTITION BY database, hr) AS expected,
             count(*) OVER (PARTITION BY database, hr) AS days FROM p),
s AS (SELECT database, hr, c, expected, greatest(1, median(abs(was - expected))) AS spread
      FROM e WHERE days = 7 GROUP BY ALL)
SELECT database, make_timestamp(hr * 3600000000) AS window_start, c AS count,
       CAST(expected AS BIGINT) AS expected, CAST(spread AS BIGINT) AS spread,
       CASE WHEN c > expected THEN 'surge' ELSE 'drop' END AS kind
FROM s WHERE abs(c - expected) > 5 * spread
"""
