"""Shared inputs of the batch jobs: valid, scoped changes of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.scope import PUBLIC_SCOPE, CaptureScope, apply_scope
from changelens.sources.messages import read_messages, read_table, valid_changes


def changes_of(spark: SparkSession, tables_dir: str, scope: CaptureScope | None = PUBLIC_SCOPE,
               ops: tuple[str, ...] | None = None, on_malformed: str = "drop", **kw) -> DataFrame:
    """Valid changes of ``<tables_dir>/change_messages``, scoped and filtered by op code.

    The batch jobs drop malformed envelopes (the quarantine job reports them);
    ``on_malformed="fail"`` stops instead.
    """
    ch = apply_scope(valid_changes(read_messages(spark, tables_dir), on_malformed=on_malformed,
                                   **kw), scope)
    if ops is not None:
        ch = ch.where(F.col("op").isin(*ops))
    return ch


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, registered as views by table name.
# The batch jobs are checked against these statements in the test suite.
# ---------------------------------------------------------------------------------------

# Validity class of every message, in the same order of checks as the Spark parser.
CLASSIFIED_MESSAGES_SQL = r"""
classified AS (
  SELECT m.*,
    CASE
      WHEN m.value IS NULL OR regexp_matches(m.value, '^\s*(null)?\s*$') THEN 'tombstone'
      WHEN NOT coalesce(try(json_valid(m.value)), false)
           OR coalesce(try(json_type(m.value)), '') <> 'OBJECT' THEN 'unparseable'
      WHEN try(json_extract_string(m.value, '$.source.db')) IS NULL
           OR try(json_extract_string(m.value, '$.source.schema')) IS NULL
           OR try(json_extract_string(m.value, '$.source.table')) IS NULL THEN 'no_source'
      WHEN coalesce(try(json_type(m.value, '$.ts_ms')), 'NULL') NOT IN ('UBIGINT', 'BIGINT')
           THEN 'no_ts'
      WHEN coalesce(try(json_extract_string(m.value, '$.op')), '') NOT IN ('c','u','d','r','t')
           THEN 'unknown_op'
      ELSE 'valid'
    END AS status
  FROM change_messages m
)"""

# Normalised valid changes (no scope).
VALID_CHANGES_SQL = CLASSIFIED_MESSAGES_SQL + r""",
changes AS (
  SELECT topic, log_partition, log_offset, msg_key, log_ts, value,
         json_extract_string(value, '$.source.db') AS database,
         json_extract_string(value, '$.source.schema') AS schema_name,
         json_extract_string(value, '$.source.table') AS "table",
         json_extract_string(value, '$.source.snapshot') AS snapshot,
         json_extract_string(value, '$.op') AS op,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms
  FROM classified WHERE status = 'valid'
)"""

# Valid changes in the default capture scope: schema public, tables public.*.
SCOPED_CHANGES_SQL = VALID_CHANGES_SQL + r""",
scoped AS (
  SELECT * FROM changes
  WHERE regexp_full_match(schema_name, 'public', 'i')
    AND regexp_full_match(schema_name || '.' || "table", 'public.*', 'i')
)"""


def sql_utc_day(ms: str) -> str:
    """DuckDB expression: UTC date of an epoch-millisecond column."""
    return f"(DATE '1970-01-01' + CAST({ms} // 86400000 AS INTEGER))"


def sql_bucket_ts(ms: str, size: int) -> str:
    """DuckDB expression: start of the ``size``-ms bucket of ``ms`` as a timestamp."""
    return f"make_timestamp(({ms} // {size} * {size}) * 1000)"


SQL_TYPE_OF_OP = ("CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' "
                  "WHEN 'r' THEN 'read' WHEN 't' THEN 'truncate' END")
