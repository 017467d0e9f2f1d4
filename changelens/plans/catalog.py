"""Capture settings and the table registry checked against the change log.

* Capture settings (``capture_configs``): several saved versions per database; the
  current one (latest ``updated_at``, ties by larger ``config_id``) decides which schemas
  and tables a database's capture job reads, and only if it is enabled.
* The table registry (``table_catalog``): one row per registered source table.

Every job here aggregates the change log first -- one row per table (and type) -- and
only then applies settings or registry entries to that small result, so the regular
expressions run once per table, not once per change, and no join ever sees a hot table's
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.ops import INSERT
from changelens.functions.scope import regex_full_match
from changelens.functions.timefmt import ms_to_ts
from changelens.operators.joins import join_small
from changelens.plans.common import SQL_TYPE_OF_OP, VALID_CHANGES_SQL, changes_of, table

TABLE_KEY = ["database", "schema_name", "table"]


def current_settings(configs: DataFrame) -> DataFrame:
    """The current enabled capture setting per database (case-insensitive name).

    Columns: db_key (lower-case name), schema_list, table_list.
    """
    latest = configs.groupBy(F.lower("db_name").alias("db_key")).agg(
        F.max_by(F.struct("schema_list", "table_list", "enabled"),
                 F.struct("updated_at", "config_id")).alias("cur"))
    return latest.where(F.col("cur.enabled")).select(
        "db_key", F.col("cur.schema_list").alias("schema_list"),
        F.col("cur.table_list").alias("table_list"))


def captured(tables: DataFrame, settings: DataFrame) -> DataFrame:
    """Keep rows of ``tables`` (database, schema_name, table, ...) that their database's
    current setting captures."""
    joined = join_small(tables.withColumn("db_key", F.lower("database")), settings, ["db_key"])
    schema_ok = regex_full_match(F.col("schema_name"), F.col("schema_list"))
    table_ok = F.col("table_list").isNull() | regex_full_match(
        F.concat_ws(".", "schema_name", "table"), F.col("table_list"))
    return joined.where(schema_ok & table_ok).drop("db_key", "schema_list", "table_list")


def config_scoped_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per table and type that each database's current capture setting captures."""
    counts = changes_of(spark, tables_dir, scope=None).groupBy(*TABLE_KEY, "type") \
        .agg(F.count(F.lit(1)).alias("n"))
    settings = current_settings(table(spark, tables_dir, "capture_configs"))
    return captured(counts, settings).select(*TABLE_KEY, "type", "n")


def _norm(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def _table_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table as written: changes, inserts, first and last event time."""
    return changes_of(spark, tables_dir, scope=None).groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == INSERT).alias("inserts"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"))


def _with_match_key(df: DataFrame, db: str, schema: str, tbl: str) -> DataFrame:
    return df.withColumn("_k_db", _norm(db)).withColumn("_k_schema", _norm(schema)) \
        .withColumn("_k_table", _norm(tbl))


MATCH_KEY = ["_k_db", "_k_schema", "_k_table"]


def catalog_capture_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every registered table: matching changes, inserts and the last change time.

    Names match after trimming white space and ignoring case.
    """
    activity = _with_match_key(_table_activity(spark, tables_dir), *TABLE_KEY) \
        .groupBy(*MATCH_KEY).agg(F.sum("changes").alias("changes"),
                                 F.sum("inserts").alias("inserts"),
                                 F.max("last_ms").alias("last_ms"))
    cat = _with_match_key(table(spark, tables_dir, "table_catalog"),
                          "db_name", "schema_name", "table_name")
    out = cat.join(activity, MATCH_KEY, "left")
    return out.select("table_id", "db_name", "schema_name", "table_name",
                      F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
                      F.coalesce(F.col("inserts"), F.lit(0)).cast("bigint").alias("inserts"),
                      ms_to_ts("last_ms").alias("last_change"))


def uncatalogued_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables (as written in the log) that change but match no registry entry."""
    activity = _with_match_key(_table_activity(spark, tables_dir), *TABLE_KEY)
    cat = _with_match_key(table(spark, tables_dir, "table_catalog"),
                          "db_name", "schema_name", "table_name").select(*MATCH_KEY)
    missing = activity.join(cat, MATCH_KEY, "left_anti")
    return missing.select(*TABLE_KEY, F.col("changes").cast("bigint").alias("changes"),
                          ms_to_ts("first_ms").alias("first_seen"),
                          ms_to_ts("last_ms").alias("last_seen"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the jobs in the test suite.
# ---------------------------------------------------------------------------------------

CONFIG_SCOPED_CHANGES_SQL = "WITH " + VALID_CHANGES_SQL + f""",
cur AS (SELECT lower(db_name) AS db_key,
               arg_max(schema_list, (updated_at, config_id)) AS schema_list,
               arg_max(table_list, (updated_at, config_id)) AS table_list,
               arg_max(enabled, (updated_at, config_id)) AS enabled
        FROM capture_configs GROUP BY lower(db_name)),
c AS (SELECT database, schema_name, "table", {SQL_TYPE_OF_OP} AS type, count(*) AS n
      FROM changes GROUP BY ALL)
SELECT c.* FROM c JOIN cur ON lower(c.database) = cur.db_key
WHERE cur.enabled
  AND list_bool_or([regexp_full_match(c.schema_name, trim(p), 'i')
                    FOR p IN string_split(cur.schema_list, ',') IF trim(p) <> ''])
  AND (cur.table_list IS NULL OR
       list_bool_or([regexp_full_match(c.schema_name || '.' || c."table", trim(p), 'i')
                     FOR p IN string_split(cur.table_list, ',') IF trim(p) <> '']))
"""

CATALOG_CAPTURE_COVERAGE_SQL = "WITH " + VALID_CHANGES_SQL + """,
a AS (SELECT lower(trim(database)) AS d, lower(trim(schema_name)) AS s, lower(trim("table")) AS t,
             count(*) AS changes, count(*) FILTER (WHERE op = 'c') AS inserts,
             max(ts_ms) AS last_ms
      FROM changes GROUP BY ALL)
SELECT k.table_id, k.db_name, k.schema_name, k.table_name,
       coalesce(a.changes, 0) AS changes, coalesce(a.inserts, 0) AS inserts,
       make_timestamp(a.last_ms * 1000) AS last_change
FROM table_catalog k LEFT JOIN a
  ON lower(trim(k.db_name)) = a.d AND lower(trim(k.schema_name)) = a.s
 AND lower(trim(k.table_name)) = a.t
"""

UNCATALOGUED_TABLES_SQL = "WITH " + VALID_CHANGES_SQL + """
SELECT database, schema_name, "table", count(*) AS changes,
       make_timestamp(min(ts_ms) * 1000) AS first_seen, make_timestamp(max(ts_ms) * 1000) AS last_seen
FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM table_catalog k
                  WHERE lower(trim(k.db_name)) = lower(trim(c.database))
                    AND lower(trim(k.schema_name)) = lower(trim(c.schema_name))
                    AND lower(trim(k.table_name)) = lower(trim(c."table")))
GROUP BY ALL
"""


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every registered table: how much of it the initial snapshot delivered.

    Snapshot reads match a registry entry by trimmed, case-insensitive names. One row per
    registry entry: est_rows (the registry's estimate), snapshot_rows (distinct row keys
    read, or read rows for tables without a key), finished (a read carrying the
    snapshot's ``last`` marker was seen) and coverage (snapshot_rows / est_rows; null
    without an estimate).
    """
    reads = changes_of(spark, tables_dir, scope=None, ops=("r",), snapshot=True)
    reads = _with_match_key(reads, *TABLE_KEY)
    per_table = reads.groupBy(*MATCH_KEY).agg(
        F.count_distinct("msg_key").alias("_keys"),
        F.count_if(F.col("msg_key").isNull()).alias("_keyless"),
        F.max(F.col("snapshot") == F.lit("last")).alias("finished"))
    cat = _with_match_key(table(spark, tables_dir, "table_catalog"),
                          "db_name", "schema_name", "table_name")
    out = cat.join(per_table, MATCH_KEY, "left")
    rows = (F.coalesce(F.col("_keys"), F.lit(0)) + F.coalesce(F.col("_keyless"), F.lit(0))) \
        .cast("bigint")
    return out.select(
        "table_id", "db_name", "schema_name", "table_name", "est_rows",
        rows.alias("snapshot_rows"),
        F.coalesce(F.col("finished"), F.lit(False)).alias("finished"),
        F.when(F.col("est_rows") > 0, rows / F.col("est_rows")).alias("coverage"))


SNAPSHOT_COMPLETENESS_SQL = "WITH " + VALID_CHANGES_SQL + """,
a AS (SELECT lower(trim(database)) AS d, lower(trim(schema_name)) AS s, lower(trim("table")) AS t,
             count(DISTINCT msg_key) + count(*) FILTER (WHERE msg_key IS NULL) AS n,
             bool_or(coalesce(snapshot = 'last', false)) AS finished
      FROM changes WHERE op = 'r' GROUP BY ALL)
SELECT k.table_id, k.db_name, k.schema_name, k.table_name, k.est_rows,
       coalesce(a.n, 0) AS snapshot_rows, coalesce(a.finished, false) AS finished,
       CASE WHEN k.est_rows > 0 THEN coalesce(a.n, 0) / k.est_rows END AS coverage
FROM table_catalog k LEFT JOIN a
  ON lower(trim(k.db_name)) = a.d AND lower(trim(k.schema_name)) = a.s
 AND lower(trim(k.table_name)) = a.t
"""
