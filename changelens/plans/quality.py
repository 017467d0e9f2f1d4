"""Health of the message log: duplicates, ordering, tombstones, rejection reasons, lag.

These jobs look at the log as delivered, so several of them work per log position
(``topic, log_partition, log_offset``): rows at one position are copies of one message.
Order-dependent questions (what arrived before what in a partition, which row follows a
delete of the same key) use the chunked scans of :mod:`changelens.operators.ordered`, so
one hot topic or row key never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.functions.ops import DELETE
from changelens.functions.timefmt import MS_PER_HOUR, floor_to, ms_to_ts, utc_day
from changelens.operators.ordered import neighbour, prefix_extreme
from changelens.operators.quantiles import (approx_percentiles, histogram,
                                            percentiles_from_histogram)
from changelens.plans.common import CLASSIFIED_MESSAGES_SQL, VALID_CHANGES_SQL
from changelens.session import cut_lineage
from changelens.sources.messages import (MALFORMED_REASONS, TOMBSTONE, VALID,
                                         distinct_positions, parse_envelopes, read_messages,
                                         valid_changes)

# Width of offset chunks for ordered scans within a log partition.
OFFSET_CHUNK = 1_000_000
# Lags above this many ms count as "over 10 minutes".
LAG_ALERT_MS = 600_000


def delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, distinct positions, rows read twice, distinct payloads, redeliveries.

    Payload identity is ``(msg_key, value)``; the value is compared through its SHA-256
    digest with its length, so the distinct step shuffles 40 bytes per position instead of
    the whole message text.
    """
    digest = F.when(F.col("value").isNotNull(),
                    F.concat(F.sha2(F.col("value"), 256), F.lit(":"),
                             F.length("value").cast("string")))
    # Rows are counted per position, then per payload, then per topic: the log is read once.
    positions = (read_messages(spark, tables_dir)
                 .select("topic", "log_partition", "log_offset", "msg_key", digest.alias("digest"))
                 .groupBy("topic", "log_partition", "log_offset")
                 .agg(F.count(F.lit(1)).alias("rows"), F.first(F.struct("msg_key", "digest")).alias("m")))
    payloads = (positions.groupBy("topic", "m")
                .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("positions")))
    has_value = F.col("m.digest").isNotNull()
    out = payloads.groupBy("topic").agg(
        F.sum("rows").alias("rows"), F.sum("positions").alias("positions"),
        F.count_if(has_value).alias("payloads"),
        F.coalesce(F.sum(F.when(has_value, F.col("positions") - 1)), F.lit(0)).alias("redelivered"))
    return out.select("topic", "rows", "positions",
                      (F.col("rows") - F.col("positions")).alias("repeated_rows"), "payloads", "redelivered")


def out_of_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: valid changes, how many arrive behind an earlier offset's event
    time, and the largest such lag."""
    valid = cut_lineage(distinct_positions(
        valid_changes(read_messages(spark, tables_dir), on_malformed="drop")
        .select("topic", "log_partition", "log_offset", "ts_ms")))
    scanned = prefix_extreme(valid, ["topic", "log_partition"], "log_offset", "ts_ms",
                             "_seen_max", OFFSET_CHUNK, kind="max")
    behind = F.col("_seen_max").isNotNull() & (F.col("ts_ms") < F.col("_seen_max"))
    return scanned.groupBy("topic", "log_partition").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(behind).alias("behind"),
        F.coalesce(F.max(F.when(behind, F.col("_seen_max") - F.col("ts_ms"))), F.lit(0))
        .cast("bigint").alias("max_behind_ms"))


def tombstone_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: deletes of keyed rows, tombstones (null values), and how they pair.

    A delete is paired when the next row with its key in the same partition is a
    tombstone. Each tombstone pairs with at most the one row before it, so pairs are
    found by looking one row back from every tombstone.
    """
    # Both branches below read these small rows, not the log.
    parsed = cut_lineage(distinct_positions(parse_envelopes(read_messages(spark, tables_dir)).select(
        "topic", "log_partition", "log_offset", "msg_key",
        F.col("value").isNull().alias("is_tomb"),
        ((F.col("status") == VALID) & (F.col("op") == DELETE) & F.col("msg_key").isNotNull())
        .alias("is_delete"))))
    keyed = parsed.where(F.col("msg_key").isNotNull())
    linked = neighbour(keyed, ["topic", "log_partition", "msg_key"], "log_offset",
                       ["is_delete"], OFFSET_CHUNK, direction="prev")
    paired = linked.groupBy("topic").agg(
        F.count_if(F.col("is_tomb") & F.coalesce(F.col("prev_is_delete"), F.lit(False)))
        .alias("paired"))
    totals = parsed.groupBy("topic").agg(F.count_if("is_delete").alias("deletes"),
                                         F.count_if("is_tomb").alias("tombstones"))
    out = totals.where((F.col("deletes") > 0) | (F.col("tombstones") > 0)) \
        .join(paired, "topic", "left").fillna(0, ["paired"])
    return out.select("topic", "deletes", "tombstones", "paired",
                      (F.col("deletes") - F.col("paired")).alias("unpaired_deletes"),
                      (F.col("tombstones") - F.col("paired")).alias("orphan_tombstones"))


def message_health_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC day of log append: rows by validity class."""
    parsed = parse_envelopes(read_messages(spark, tables_dir))
    day = utc_day(F.unix_millis(F.col("log_ts")))
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col("status") == F.lit(s)).alias(s)
             for s in (VALID, TOMBSTONE) + MALFORMED_REASONS]
    return parsed.groupBy("topic", day.alias("day")).agg(*aggs)


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = valid_changes(read_messages(spark, tables_dir), on_malformed="drop")
    return ch.select("database", utc_day("ts_ms").alias("day"),
                     (F.unix_millis(F.col("log_ts")) - F.col("ts_ms")).alias("lag_ms"))


def capture_lag_by_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p99 of the log-append delay per database and day."""
    # One histogram of (database, day, lag) feeds the percentiles, the maximum and the
    # alert count, so the log is parsed once.
    hist = histogram(_lags(spark, tables_dir), ["database", "day"], "lag_ms")
    pct = percentiles_from_histogram(hist, ["database", "day"],
                                     [("p50_ms", 0.5), ("p99_ms", 0.99)])
    extra = hist.groupBy("database", "day").agg(
        F.max("_v").alias("max_ms"),
        F.sum(F.when(F.col("_v") > F.lit(LAG_ALERT_MS), F.col("_c")).otherwise(F.lit(0)))
        .cast("bigint").alias("over_10min"))
    return pct.join(extra, ["database", "day"]).select(
        "database", "day", "n", "p50_ms", "p99_ms", "max_ms", "over_10min")


def capture_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 log-append delay per database and day (quantile sketches)."""
    return approx_percentiles(_lags(spark, tables_dir), ["database", "day"], "lag_ms",
                              [("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)])




# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the jobs in the test suite.
# ---------------------------------------------------------------------------------------

DELIVERY_DUPLICATES_SQL = """
WITH pos AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM change_messages)
SELECT t.topic, t.rows, p.positions, t.rows - p.positions AS repeated_rows,
       coalesce(q.payloads, 0) AS payloads, p.with_value - coalesce(q.payloads, 0) AS redelivered
FROM (SELECT topic, count(*) AS rows FROM change_messages GROUP BY topic) t
JOIN (SELECT topic, count(*) AS positions, count(value) AS with_value FROM pos GROUP BY topic) p
  USING (topic)
LEFT JOIN (SELECT topic, count(*) AS payloads
           FROM (SELECT DISTINCT topic, msg_key, value FROM pos WHERE value IS NOT NULL)
           GROUP BY topic) q USING (topic)
"""

OUT_OF_ORDER_CHANGES_SQL = "WITH " + VALID_CHANGES_SQL + """,
v AS (SELECT DISTINCT topic, log_partition, log_offset, ts_ms FROM changes),
s AS (SELECT *, max(ts_ms) OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM v)
SELECT topic, log_partition, count(*) AS valid,
       count(*) FILTER (WHERE ts_ms < seen) AS behind,
       coalesce(max(seen - ts_ms) FILTER (WHERE ts_ms < seen), 0) AS max_behind_ms
FROM s GROUP BY ALL
"""

TOMBSTONE_PAIRING_SQL = "WITH " + CLASSIFIED_MESSAGES_SQL + """,
pos AS (SELECT DISTINCT ON (topic, log_partition, log_offset)
               topic, log_partition, log_offset, msg_key, value IS NULL AS is_tomb,
               (status = 'valid' AND try(json_extract_string(value, '$.op')) = 'd'
                AND msg_key IS NOT NULL) AS is_delete
        FROM classified),
l AS (SELECT *, lag(is_delete) OVER (PARTITION BY topic, log_partition, msg_key
                                     ORDER BY log_offset) AS prev_del
      FROM pos WHERE msg_key IS NOT NULL),
pr AS (SELECT topic, count(*) FILTER (WHERE is_tomb AND prev_del) AS paired FROM l GROUP BY topic),
t AS (SELECT topic, count(*) FILTER (WHERE is_delete) AS deletes,
             count(*) FILTER (WHERE is_tomb) AS tombstones FROM pos GROUP BY topic)
SELECT topic, deletes, tombstones, coalesce(paired, 0) AS paired,
       deletes - coalesce(paired, 0) AS unpaired_deletes,
       tombstones - coalesce(paired, 0) AS orphan_tombstones
FROM t LEFT JOIN pr USING (topic) WHERE deletes > 0 OR tombstones > 0
"""

MESSAGE_HEALTH_BY_TOPIC_SQL = "WITH " + CLASSIFIED_MESSAGES_SQL + """
SELECT topic, CAST(timezone('UTC', log_ts) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'tombstone') AS tombstone,
       count(*) FILTER (WHERE status = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE status = 'no_source') AS no_source,
       count(*) FILTER (WHERE status = 'no_ts') AS no_ts,
       count(*) FILTER (WHERE status = 'unknown_op') AS unknown_op
FROM classified GROUP BY ALL
"""

CAPTURE_LAG_BY_DATABASE_SQL = "WITH " + VALID_CHANGES_SQL + """,
l AS (SELECT database, CAST(make_timestamp((ts_ms // 86400000 * 86400000) * 1000) AS DATE) AS day,
             epoch_us(log_ts) // 1000 - ts_ms AS lag_ms FROM changes),
r AS (SELECT *, row_number() OVER (PARTITION BY database, day ORDER BY lag_ms) AS rn,
             count(*) OVER (PARTITION BY database, day) AS n FROM l)
SELECT database, day, max(n) AS n,
       min(lag_ms) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_ms,
       min(lag_ms) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99_ms,
       max(lag_ms) AS max_ms,
       count(*) FILTER (WHERE lag_ms > 600000) AS over_10min
FROM r GROUP BY ALL
"""


def lsn_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replication position per database and hour: how far the log sequence number moved.

    One row per (database, hour of event time) with a change carrying an LSN: changes,
    min_lsn, max_lsn, prior_max_lsn (largest LSN of the database's earlier hours, null in
    its first hour), regressed (max_lsn below prior_max_lsn, as after a slot reset) and
    quiet_hours_before (hours without any change since the previous active hour). The
    ordered step runs over hourly summaries, bounded by the time span, not by changes.
    """
    ch = valid_changes(read_messages(spark, tables_dir), on_malformed="drop", lsn=True) \
        .where(F.col("lsn").isNotNull())
    hourly = ch.groupBy("database", floor_to("ts_ms", MS_PER_HOUR).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("changes"), F.min("lsn").alias("min_lsn"),
        F.max("lsn").alias("max_lsn"))
    w = Window.partitionBy("database").orderBy("hour_ms")
    out = hourly.withColumn("prior_max_lsn", F.max("max_lsn").over(
        w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("_prev_hour", F.lag("hour_ms").over(w))
    return out.select(
        "database", ms_to_ts("hour_ms").alias("hour"), "changes", "min_lsn", "max_lsn",
        "prior_max_lsn",
        F.coalesce(F.col("max_lsn") < F.col("prior_max_lsn"), F.lit(False)).alias("regressed"),
        F.coalesce(((F.col("hour_ms") - F.col("_prev_hour")) / F.lit(MS_PER_HOUR) - 1)
                   .cast("bigint"), F.lit(0)).alias("quiet_hours_before"))


LSN_PROGRESS_SQL = "WITH " + VALID_CHANGES_SQL + """,
h AS (SELECT database, ts_ms // 3600000 * 3600000 AS hour_ms, count(*) AS changes,
             min(CAST(json_extract(value, '$.source.lsn') AS BIGINT)) AS min_lsn,
             max(CAST(json_extract(value, '$.source.lsn') AS BIGINT)) AS max_lsn
      FROM changes WHERE json_extract(value, '$.source.lsn') IS NOT NULL
        AND json_type(value, '$.source.lsn') <> 'NULL'
      GROUP BY ALL)
SELECT database, make_timestamp(hour_ms * 1000) AS hour, changes, min_lsn, max_lsn,
       max(max_lsn) OVER (PARTITION BY database ORDER BY hour_ms
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_lsn,
       coalesce(max_lsn < max(max_lsn) OVER (PARTITION BY database ORDER BY hour_ms
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS regressed,
       coalesce((hour_ms - lag(hour_ms) OVER (PARTITION BY database ORDER BY hour_ms))
                // 3600000 - 1, 0) AS quiet_hours_before
FROM h
"""
