"""Ingest: raw change messages to normalised change records, plus the quarantine.

A normalised record is ``database, table, type, data`` (the shape downstream consumers
read), kept with its log position and event time. ``data`` maps each after-image field
to its exact JSON text, so numbers keep every digit the source wrote. Malformed
messages go to a quarantine with the first reason that applies; tombstones are skipped.
Law: records + quarantined + tombstones = input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.payload import record_text
from changelens.functions.scope import CaptureScope, apply_scope
from changelens.functions.timefmt import ms_to_ts, utc_day
from changelens.session import scratch_path
from changelens.sources.messages import (quarantined, read_messages, valid_changes,
                                         with_after_image)

RECORD_COLUMNS = ["topic", "log_partition", "log_offset", "database", "schema_name", "table",
                  "type", "ts_ms", "arrival_ts", "data"]


def records_of(messages: DataFrame) -> DataFrame:
    """Normalised change records of valid messages, with the after-image map ``data``."""
    ch = valid_changes(messages, on_malformed="drop", keep_value=True)
    return with_after_image(ch).select(*RECORD_COLUMNS)


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write records as Parquet partitioned by database and UTC day of the event time.

    The rebalance hint lets adaptive execution size the write tasks by the partition
    columns: few files per (database, day), and a hot database's day split over several.
    """
    (records.withColumn("day", utc_day("ts_ms")).hint("rebalance", "database", "day")
     .write.mode(mode).partitionBy("database", "day").parquet(path))


def stored_schema(records: DataFrame) -> T.StructType:
    """The columns of a stored record table, named so that an empty one can be read too."""
    return T.StructType([*records.schema.fields, T.StructField("day", T.DateType())])


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    rejected.write.mode(mode).parquet(path)


def change_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised change records of the message log (no scope filter).

    The records are written to ``<out_dir>/records`` (partitioned by database and day) and
    the rejected messages to ``<out_dir>/quarantine``; without ``out_dir`` both go to a new
    folder below the shared checkpoint folder. Returns the stored records.
    """
    out_dir = out_dir or scratch_path(spark, "change-log")
    messages = read_messages(spark, tables_dir)
    records = records_of(messages)
    write_records(records, f"{out_dir}/records")
    write_quarantine(quarantined(messages), f"{out_dir}/quarantine")
    return spark.read.schema(stored_schema(records)).parquet(f"{out_dir}/records").select(*RECORD_COLUMNS)


def change_log_quarantine(spark: SparkSession, tables_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Every malformed message with its rejection reason (tombstones are not rejected).

    The messages are appended to the quarantine table at ``out_path``, or to a new one below
    the shared checkpoint folder. Returns the table.
    """
    out_path = out_path or scratch_path(spark, "quarantine")
    rejected = quarantined(read_messages(spark, tables_dir))
    write_quarantine(rejected, out_path)
    return spark.read.schema(rejected.schema).parquet(out_path)


def capture_scope(spark: SparkSession, tables_dir: str, database: str = "storefront",
                  schemas: tuple[str, ...] = ("public",),
                  tables: tuple[str, ...] | None = ("public.*",)) -> DataFrame:
    """The changes one capture job would read: one database, its schemas and tables."""
    scope = CaptureScope(database=database, schemas=list(schemas),
                         tables=None if tables is None else list(tables))
    ch = apply_scope(valid_changes(read_messages(spark, tables_dir), on_malformed="drop"), scope)
    return ch.select("topic", "log_partition", "log_offset", "database", "schema_name",
                     "table", "type")


def change_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid change as record text: {database, table, type, data}.

    ``data`` holds the after fields whose value is not null, numbers with every digit;
    a missing after-image gives ``{}``.
    """
    rec = records_of(read_messages(spark, tables_dir))
    return rec.select("topic", "log_partition", "log_offset",
                      record_text(F.col("database"), F.col("table"), F.col("type"),
                                  F.col("data")).alias("record_json"))


RECORD_TEXT_SCHEMA = "database string, `table` string, type string"


def change_json_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read exported record text back and count records per database and type.

    Only ``record_json`` crosses from the export to the count, so the counts show that
    the text itself carries the names.
    """
    text = change_json_export(spark, tables_dir).select("record_json")
    parsed = text.select(F.from_json("record_json", RECORD_TEXT_SCHEMA).alias("r"))
    return parsed.groupBy(F.col("r.database").alias("database"), F.col("r.type").alias("type")) \
        .agg(F.count(F.lit(1)).alias("n"))


def after_image_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per after-image field of every valid change, with its exact JSON text."""
    rec = records_of(read_messages(spark, tables_dir))
    return rec.select("topic", "log_partition", "log_offset",
                      F.explode("data").alias("field", "value_json"))


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and payload field: how often it appears, how often null, first and last seen.

    Only field names and JSON nulls matter here, so Spark's own JSON map is enough and the
    job stays in the JVM.
    """
    ch = valid_changes(read_messages(spark, tables_dir), on_malformed="drop", after_keys=True)
    fields = ch.select("database", "table", "ts_ms",
                       F.explode("after_fields").alias("field", "v"))
    return fields.groupBy("database", "table", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("null_rows"),
        ms_to_ts(F.min("ts_ms")).alias("first_seen"),
        ms_to_ts(F.max("ts_ms")).alias("last_seen"))
