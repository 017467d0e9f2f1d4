"""Changes that are missing from the log, found where successive changes of a row don't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.ops import DELETE, INSERT, READ, TRUNCATE
from changelens.functions.payload import after_fields, before_fields, field_hashes
from changelens.functions.timefmt import ms_to_ts
from changelens.operators.ordered import neighbour, prefix_extreme
from changelens.plans.common import changes_of
from changelens.plans.rows import IDENTITY, KEY_CHUNK_MS, TABLE_KEY


def lost_changes(changes: DataFrame) -> DataFrame:
    """One row per change of a keyed row that doesn't follow from the change before it, from
    valid changes with ``value``.

    ``missing`` says what must have happened in between: a ``delete`` when an existing row is
    inserted, an ``insert`` when an absent row is changed, deleted or read, an ``update`` when
    the row looked different before the change than after the previous one. The log is to be
    captured again from ``gap_start`` to ``gap_end``. Redelivered messages count once, at
    their first delivery; a row's first change and fields that only one image holds prove
    nothing.

    Rows are ordered in chunks of time, so neither a hot row nor a hot table is gathered into
    one task.
    """
    is_trunc, op = F.col("op") == TRUNCATE, F.col("op")
    delivery = F.struct(F.unix_micros("log_ts").alias("log_us"), "log_offset", "log_partition")
    # The image after a delete and the one before an insert or a read are never compared.
    read = changes.where(F.col("msg_key").isNotNull() | is_trunc).select(
        "topic", "msg_key", F.unhex(F.sha2("value", 256)).alias("digest"), delivery.alias("at"),
        F.struct(*TABLE_KEY, "op", "ts_ms",
                 F.when(~op.isin(DELETE, TRUNCATE), field_hashes(after_fields("value"))).alias("after"),
                 F.when(~op.isin(INSERT, READ, TRUNCATE), field_hashes(before_fields("value"))).alias("before")).alias("c"))
    once = (read.groupBy("topic", "msg_key", "digest").agg(F.min_by("c", "at").alias("c"), F.min("at").alias("at"))
            .select("c.*", "at.*", "topic", "digest", F.when(F.col("c.op") != TRUNCATE, F.col("msg_key")).alias("row_key"))
            .select("*", is_trunc.alias("truncates"), F.when(is_trunc, F.col("ts_ms")).alias("truncated")))
    # Of equal times, changes come first: a truncation counts for later ones only.
    timed = prefix_extreme(once, TABLE_KEY, "ts_ms", "truncated", "wiped_ms", KEY_CHUNK_MS, tie_cols=["truncates"])
    pairs = neighbour(timed.where("NOT truncates").drop("truncates", "truncated"), IDENTITY, "ts_ms",
                      ["ts_ms", "op", "after"], KEY_CHUNK_MS,
                      tie_cols=["log_us", "log_offset", "log_partition", "topic", "digest"]).where("prev_op IS NOT NULL")
    absent = (F.col("prev_op") == DELETE) | F.coalesce(F.col("wiped_ms") >= F.col("prev_ts_ms"), F.lit(False))
    image = F.when(F.col("op") == READ, F.col("after")).otherwise(F.col("before"))
    shared = F.array_intersect(F.map_keys("prev_after"), F.map_keys(image))
    differs = F.exists(shared, lambda k: ~F.col("prev_after")[k].eqNullSafe(image[k]))
    inserts = F.col("op") == INSERT
    missing = (F.when(inserts & ~absent, "delete").when(~inserts & absent, "insert")
               .when(~inserts & differs, "update"))
    return (pairs.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select(*IDENTITY, ms_to_ts("prev_ts_ms").alias("gap_start"), ms_to_ts("ts_ms").alias("gap_end"), "missing"))


def lost_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where changes of keyed rows are missing from the change log (no scope filter)."""
    return lost_changes(changes_of(spark, tables_dir, scope=None, keep_value=True))
