"""What changed: change counts by database, table, operation type and time.

All jobs read valid change envelopes (malformed ones dropped). Some restrict to the
default capture scope (schema ``public``, tables ``public.*``), others look at every
captured schema, as noted per job. Repeated deliveries count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.ops import DELETE, INSERT, OP_TYPES, TRUNCATE, UPDATE, op_count
from changelens.functions.timefmt import MS_PER_HOUR, floor_to, ms_to_ts, utc_day
from changelens.operators.ordered import prefix_extreme
from changelens.operators.ranking import top_k
from changelens.plans.common import (SCOPED_CHANGES_SQL, SQL_TYPE_OF_OP, VALID_CHANGES_SQL,
                                     changes_of, sql_bucket_ts, sql_utc_day)

TABLE_KEY = ["database", "schema_name", "table"]

# Column name of each operation's daily count.
OP_COLUMNS = {"c": "inserts", "u": "updates", "d": "deletes", "r": "reads", "t": "truncates"}

# Sketch size (log2 of buckets) for distinct-key estimates: about 0.8% standard error,
# exact counting while a group has few distinct keys.
HLL_LG_K = 14


def change_mix_by_op_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope changes per database and UTC day, one column per operation type."""
    ch = changes_of(spark, tables_dir)
    counts = [op_count("op", code).alias(OP_COLUMNS[code]) for code in OP_TYPES]
    out = ch.groupBy("database", utc_day("ts_ms").alias("day")).agg(*counts)
    total = sum((F.col(c) for c in OP_COLUMNS.values()), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def change_mix_by_table_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per database, schema, table, type and hour, over every captured schema."""
    return changes_by_table_hour(changes_of(spark, tables_dir, scope=None))


def changes_by_table_hour(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*TABLE_KEY, "type",
                           ms_to_ts(floor_to("ts_ms", MS_PER_HOUR)).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))


def change_volume_bytes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes (UTF-8 length of the message text) and payload fields per database
    and day, for capacity planning."""
    ch = changes_of(spark, tables_dir, scope=None, after_keys=True, keep_value=True)
    size = F.octet_length("value")
    return ch.groupBy("database", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(size).cast("bigint").alias("bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.sum("n_after_fields").cast("bigint").alias("payload_fields"))


def distinct_tables_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tables changed per database and day; ``changed_tables`` leaves out tables
    that only had snapshot reads."""
    ch = changes_of(spark, tables_dir, scope=None)
    real = F.col("op").isin(INSERT, UPDATE, DELETE, TRUNCATE)
    tables = (ch.groupBy("database", utc_day("ts_ms").alias("day"), "schema_name", "table")
              .agg(F.bool_or(real).alias("changed")))
    return tables.groupBy("database", "day").agg(
        F.count(F.lit(1)).alias("tables"), F.count_if("changed").alias("changed_tables"))


def distinct_row_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct row keys touched per table and day (mergeable HLL sketches)."""
    ch = changes_of(spark, tables_dir, scope=None).where(F.col("msg_key").isNotNull())
    return ch.groupBy("database", "table", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("msg_key", HLL_LG_K)).alias("approx_keys"))


def net_row_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts minus deletes per table and day, with the days that had a truncate flagged."""
    ch = changes_of(spark, tables_dir, ops=(INSERT, DELETE, TRUNCATE))
    out = ch.groupBy("database", "table", utc_day("ts_ms").alias("day")).agg(
        op_count("op", INSERT).alias("inserts"),
        op_count("op", DELETE).alias("deletes"),
        (op_count("op", TRUNCATE) > 0).alias("truncated"))
    return out.select("database", "table", "day", "inserts", "deletes",
                      (F.col("inserts") - F.col("deletes")).alias("net"), "truncated")


def hot_update_rows(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most updated row keys of each table (ties by key, binary order).

    Counts are partially aggregated, so a hot key costs one row per task; ranking first
    keeps the top ``k`` per hash bucket of keys, then per table.
    """
    ch = changes_of(spark, tables_dir, ops=(UPDATE,)).where(F.col("msg_key").isNotNull())
    counts = ch.groupBy("database", "table", F.col("msg_key").alias("row_key")) \
        .agg(F.count(F.lit(1)).alias("updates"))
    ranked = top_k(counts, ["database", "table"], [F.col("updates").desc(), F.col("row_key")], k,
                   spread_by="row_key")
    return ranked.select("database", "table", "rank", "row_key", "updates")


def truncate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every truncate with the inserts it wiped: inserts of its table since the previous
    truncate (or the log start), up to but not including the truncate's own time.

    The changes are first reduced to one row per (table, time, kind) with a count, so
    the log is parsed once and repeated rows cost nothing further. Each insert time is
    then assigned to the first truncate strictly after it, found by a chunked running
    minimum over the table's times in descending order; tables never truncated are
    left out before that step.
    """
    ch = changes_of(spark, tables_dir, scope=None, ops=(INSERT, TRUNCATE))
    per_time = ch.groupBy(*TABLE_KEY, "ts_ms", (F.col("op") == TRUNCATE).cast("int").alias("kind")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # Only tables that were ever truncated need ordering. The list is derived from the
    # log, so adaptive execution measures it and broadcasts it only when small.
    truncated = per_time.where(F.col("kind") == 1).select(*TABLE_KEY).distinct()
    per_time = per_time.join(truncated, TABLE_KEY, "left_semi")
    events = per_time.withColumn("t_ms", F.when(F.col("kind") == 1, F.col("ts_ms"))) \
        .withColumn("neg_ts", -F.col("ts_ms"))
    # In descending time, a truncate at the same instant as an insert comes after it, so
    # only truncates strictly later than the insert are "seen".
    nxt = prefix_extreme(events, TABLE_KEY, "neg_ts", "t_ms", "next_t", MS_PER_HOUR, kind="min",
                         tie_cols=["kind"])
    wiped = (nxt.where((F.col("kind") == 0) & F.col("next_t").isNotNull())
             .groupBy(*TABLE_KEY, F.col("next_t").alias("ts_ms"))
             .agg(F.sum("n").alias("inserts_before")))
    truncs = nxt.where(F.col("kind") == 1).select(*TABLE_KEY, "ts_ms", "n")
    out = truncs.join(wiped, [*TABLE_KEY, "ts_ms"], "left")
    # One output row per truncate row of the log, repeated deliveries included.
    return out.select(*TABLE_KEY, ms_to_ts("ts_ms").alias("truncated_at"),
                      F.coalesce(F.col("inserts_before"), F.lit(0)).cast("bigint")
                      .alias("inserts_before"),
                      F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_one")) \
        .drop("_one")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the jobs in the test suite.
# ---------------------------------------------------------------------------------------

CHANGE_MIX_BY_OP_DAILY_SQL = "WITH " + SCOPED_CHANGES_SQL + f"""
SELECT database, {sql_utc_day('ts_ms')} AS day,
       count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes, count(*) FILTER (WHERE op = 'r') AS reads,
       count(*) FILTER (WHERE op = 't') AS truncates, count(*) AS total
FROM scoped GROUP BY ALL
"""

CHANGE_MIX_BY_TABLE_HOURLY_SQL = "WITH " + VALID_CHANGES_SQL + f"""
SELECT database, schema_name, "table", {SQL_TYPE_OF_OP} AS type,
       {sql_bucket_ts('ts_ms', MS_PER_HOUR)} AS hour, count(*) AS n
FROM changes GROUP BY ALL
"""

CHANGE_VOLUME_BYTES_DAILY_SQL = "WITH " + VALID_CHANGES_SQL + f"""
SELECT database, {sql_utc_day('ts_ms')} AS day, count(*) AS messages,
       sum(strlen(value)) AS bytes, max(strlen(value)) AS max_bytes,
       sum(coalesce(len(json_keys(value, '$.after')), 0)) AS payload_fields
FROM changes GROUP BY ALL
"""

DISTINCT_TABLES_DAILY_SQL = "WITH " + VALID_CHANGES_SQL + f"""
SELECT database, {sql_utc_day('ts_ms')} AS day,
       count(DISTINCT (schema_name, "table")) AS tables,
       count(DISTINCT (schema_name, "table")) FILTER (WHERE op IN ('c', 'u', 'd', 't'))
           AS changed_tables
FROM changes GROUP BY ALL
"""

NET_ROW_GROWTH_DAILY_SQL = "WITH " + SCOPED_CHANGES_SQL + f"""
SELECT database, "table", {sql_utc_day('ts_ms')} AS day,
       count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE op = 'c') - count(*) FILTER (WHERE op = 'd') AS net,
       count(*) FILTER (WHERE op = 't') > 0 AS truncated
FROM scoped WHERE op IN ('c', 'd', 't') GROUP BY ALL
"""

HOT_UPDATE_ROWS_SQL = "WITH " + SCOPED_CHANGES_SQL + """,
u AS (SELECT database, "table", msg_key AS row_key, count(*) AS updates
      FROM scoped WHERE op = 'u' AND msg_key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY database, "table"
                                   ORDER BY updates DESC, row_key) AS rank FROM u)
SELECT database, "table", rank, row_key, updates FROM r WHERE rank <= 5
"""

TRUNCATE_EVENTS_SQL = "WITH " + VALID_CHANGES_SQL + """,
t AS (SELECT database, schema_name, "table", ts_ms FROM changes WHERE op = 't'),
tt AS (SELECT DISTINCT * FROM t),
b AS (SELECT tt.*, (SELECT max(t2.ts_ms) FROM tt t2
                    WHERE t2.database = tt.database AND t2.schema_name = tt.schema_name
                      AND t2."table" = tt."table" AND t2.ts_ms < tt.ts_ms) AS prev_ts
      FROM tt),
c AS (SELECT b.*, (SELECT count(*) FROM changes i
                   WHERE i.op = 'c' AND i.database = b.database
                     AND i.schema_name = b.schema_name AND i."table" = b."table"
                     AND i.ts_ms < b.ts_ms AND (b.prev_ts IS NULL OR i.ts_ms >= b.prev_ts))
                  AS inserts_before
      FROM b)
SELECT t.database, t.schema_name, t."table", make_timestamp(t.ts_ms * 1000) AS truncated_at,
       c.inserts_before
FROM t JOIN c USING (database, schema_name, "table", ts_ms)
"""
