"""Snapshot-scan jobs: source tables read as ``read`` change records.

The captured tables of database ``billing`` (``accounts`` and ``payments``) and the
shared ``region``, ``nation`` and ``customer`` tables are scanned and wrapped as records
with a typed row image. Each table keeps the parallelism of its own scan (file splits
here; key ranges for :func:`changelens.sources.snapshot.jdbc_table`), and the records of
all tables form one record set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.plans.bursts import DEFAULT_GAP_MS, burst_sessions
from changelens.plans.common import table
from changelens.session import cut_lineage
from changelens.sources.snapshot import SourceTable, snapshot_records


def billing_tables(spark: SparkSession, tables_dir: str) -> list[SourceTable]:
    return [SourceTable("accounts", "account_id", table(spark, tables_dir, "src_accounts")),
            SourceTable("payments", "payment_id", table(spark, tables_dir, "src_payments"))]


def snapshot_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of billing's accounts and payments tables as a read record."""
    return snapshot_records("billing", billing_tables(spark, tables_dir), key_name="row_id")


def shared_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the shared region, nation and customer tables as a read record;
    ``row_key`` is each table's first column."""
    tables = []
    for name in ("region", "nation", "customer"):
        df = table(spark, tables_dir, name)
        tables.append(SourceTable(name, df.columns[0], df))
    return snapshot_records("shared", tables, key_name="row_key")


def snapshot_scan_bursts(spark: SparkSession, tables_dir: str,
                         gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Bursts of a live snapshot scan: records timed by the clock of the task that scans
    them, grouped into sessions per database that end after ``gap_ms`` of silence."""
    rec = snapshot_table_scan(spark, tables_dir)
    clock = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint")
    # Read the clock once: a second scan would time the same rows differently.
    timed = cut_lineage(rec.select("database", clock.alias("ts_ms")))
    return burst_sessions(timed, gap_ms)
