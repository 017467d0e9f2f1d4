"""The change-log jobs as checkpointed Structured Streaming queries.

Sources: a folder (or file) of message-log Parquet files, or a Kafka topic mapped to the
same columns (:func:`kafka_messages`). Every query keeps its read position and operator
state in its checkpoint folder, so it can be stopped and restarted on the same
checkpoint and continue without loss or repeats.

Event time is the envelope's ``ts_ms``. The watermark advances with every valid
in-scope change of any operation type: filters for one type are applied as conditional
counts (``count_if``) inside the aggregation rather than as row filters, because a row
filter would be pushed below the watermark and changes of other types would then never
move it. Windows and sessions are emitted once, in append mode, when the watermark
passes their end; rows behind the watermark are dropped and reported as late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changelens.functions.ops import INSERT, READ
from changelens.functions.report import REPORT_COLUMNS, burst_message
from changelens.functions.scope import PUBLIC_SCOPE, CaptureScope, apply_scope
from changelens.functions.timefmt import emission_text, ts_to_ms, utc_day, utc_text
from changelens.operators.windows import REPORT_GRAINS, grain_label
from changelens.plans.bursts import DEFAULT_GAP_MS, print_sessions
from changelens.plans.ingest import RECORD_COLUMNS, records_of
from changelens.plans.mix import changes_by_table_hour
from changelens.sinks.report_table import append_report_jdbc
from changelens.sources.messages import quarantined, valid_changes

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_ts", T.TimestampType()),
])

DEFAULT_DELAY = "12 hours"
MERGE_SESSIONS = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
# Groups that changes other than reads are spread over: they only move the watermark.
OTHER_GROUPS = 256
DEFAULT_TRIGGER = "10 seconds"


@dataclass
class Trigger:
    """How often a query runs: every ``interval``, or once over what is available."""

    interval: str | None = DEFAULT_TRIGGER
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger(interval=None, available_now=True)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """Stream the message-log Parquet files in folder ``path`` (new files are picked up);
    ``file_glob`` restricts which file names belong to the log."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Map a Kafka source (key, value, topic, partition, offset, timestamp) to message rows."""
    return kafka_df.select(
        "topic", F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("log_ts"))


def _window_text(c: Column) -> Column:
    return utc_text(ts_to_ms(c))


# ---------------------------------------------------------------------------------------
# Insert-rate report
# ---------------------------------------------------------------------------------------

def insert_report_stream(messages: DataFrame, scope: CaptureScope | None = PUBLIC_SCOPE,
                         delay: str = DEFAULT_DELAY, grains=REPORT_GRAINS) -> DataFrame:
    """Streaming report rows, one per closed window holding at least one insert."""
    return insert_report_from_changes(apply_scope(valid_changes(messages, on_malformed="drop"),
                                                  scope), delay, grains)


def insert_report_from_changes(changes: DataFrame, delay: str = DEFAULT_DELAY,
                               grains=REPORT_GRAINS) -> DataFrame:
    """The streaming report over already parsed, scoped changes (database, type,
    arrival_ts) -- for example the record table the ingest stream writes, read with
    :func:`record_stream`, so a deployment parses each envelope once for all its jobs."""
    timed = changes.select("database", "type", "arrival_ts").withWatermark("arrival_ts", delay)
    parts = []
    for size_ms, _ in grains:
        agg = (timed.groupBy("database", F.window("arrival_ts", f"{size_ms // 1000} seconds"))
               .agg(F.count_if(F.col("type") == "insert").alias("count"))
               .where(F.col("count") > 0))
        parts.append(agg.select(
            F.col("database").alias("databases"),
            _window_text(F.col("window.start")).alias("windowStart"),
            _window_text(F.col("window.end")).alias("windowEnd"),
            F.col("count").cast("bigint").alias("count"),
            emission_text().alias("systemTime"),
            F.lit(grain_label(size_ms)).alias("sinkType")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def record_stream(spark: SparkSession, records_path: str) -> DataFrame:
    """Stream the normalised record table written by :func:`start_ingest`."""
    schema = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()), T.StructField("schema_name", T.StringType()),
        T.StructField("table", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("ts_ms", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
        T.StructField("database", T.StringType()), T.StructField("day", T.DateType())])
    return spark.readStream.schema(schema).parquet(records_path)


def start_insert_report(messages: DataFrame, sink_path: str, checkpoint: str,
                        trigger: Trigger | None = None, delay: str = DEFAULT_DELAY,
                        scope: CaptureScope | None = PUBLIC_SCOPE) -> StreamingQuery:
    """Append each closed window to the report table at ``sink_path`` exactly once.

    The file sink records committed batches in its own log, so a batch replayed after a
    restart is not written twice.
    """
    rows = insert_report_stream(messages, scope, delay)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return (trigger or Trigger()).apply(writer).start()


def start_insert_report_jdbc(messages: DataFrame, url: str, table: str, checkpoint: str,
                             properties: dict | None = None, trigger: Trigger | None = None,
                             delay: str = DEFAULT_DELAY,
                             scope: CaptureScope | None = PUBLIC_SCOPE) -> StreamingQuery:
    """Append each closed window to a relational report table over JDBC.

    Every micro-batch is inserted in batches of 1000 rows, one transaction per task. A
    micro-batch replayed after a failure is inserted again (a plain insert cannot tell),
    so readers take one row per window key, as :mod:`changelens.plans.report_store` does.
    """
    rows = insert_report_stream(messages, scope, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_report_jdbc(batch, url, table, properties)

    writer = rows.writeStream.outputMode("append").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


# ---------------------------------------------------------------------------------------
# Snapshot bursts
# ---------------------------------------------------------------------------------------

def burst_session_stream(messages: DataFrame, scope: CaptureScope | None = PUBLIC_SCOPE,
                         delay: str = DEFAULT_DELAY, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Streaming burst sessions of read changes, one row per closed session."""
    return burst_sessions_from_changes(
        apply_scope(valid_changes(messages, on_malformed="drop"), scope), delay, gap_ms)


def burst_sessions_from_changes(changes: DataFrame, delay: str = DEFAULT_DELAY,
                                gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Burst sessions over already parsed, scoped changes (database, type, arrival_ts).

    Changes of other types share the watermark but sit in session groups of their own
    (``other``), so they can never join or extend a burst.
    """
    timed = changes.select("database", "type", "arrival_ts").withWatermark("arrival_ts", delay)
    # Keep read sessions by an aggregate, not by the grouping key: a filter on the key
    # would be pushed below the watermark and other rows would stop moving it.
    agg = (timed.groupBy("database", F.when(F.col("type") != "read", F.pmod(F.xxhash64("arrival_ts"), F.lit(OTHER_GROUPS)))
                         .alias("other"),
                         F.session_window("arrival_ts", f"{gap_ms} milliseconds"))
           .agg(F.count_if(F.col("type") == "read").alias("count"))
           .where(F.col("count") > 0))
    return agg.select("database", F.col("session_window.start").alias("session_start"),
                      F.col("session_window.end").alias("session_end"),
                      F.col("count").cast("bigint").alias("count"),
                      burst_message("count").alias("message"))


def start_burst_sessions(messages: DataFrame, sink_path: str | None, checkpoint: str,
                         trigger: Trigger | None = None, delay: str = DEFAULT_DELAY,
                         scope: CaptureScope | None = PUBLIC_SCOPE,
                         console: bool = False) -> StreamingQuery:
    """Write each closed session to ``sink_path`` (exactly once) or print it."""
    rows = burst_session_stream(messages, scope, delay)
    if console:
        writer = rows.writeStream.foreachBatch(lambda batch, _: print_sessions(batch))
    else:
        writer = rows.writeStream.format("parquet").option("path", sink_path)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    # A query takes its settings when it starts: reads of a hot database are to meet as sessions
    # before the shuffle, whatever the caller's session says.
    conf, before = messages.sparkSession.conf, messages.sparkSession.conf.get(MERGE_SESSIONS)
    conf.set(MERGE_SESSIONS, "true")
    try:
        return (trigger or Trigger()).apply(writer).start()
    finally:
        conf.set(MERGE_SESSIONS, before)


# ---------------------------------------------------------------------------------------
# Continuous ingest
# ---------------------------------------------------------------------------------------

def start_ingest(messages: DataFrame, records_path: str, quarantine_path: str, checkpoint: str,
                 trigger: Trigger | None = None,
                 spread_to: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Continuously write normalised records (partitioned by database and day) and the
    quarantine, each input row once.

    Two queries over the same source, each with a file sink and its own checkpoint
    folder (``<checkpoint>/records``, ``<checkpoint>/quarantine``): the sink's log of
    committed batches makes a batch replayed after a stop or failure land only once,
    and nothing already written is ever replaced. ``spread_to`` redistributes each
    micro-batch over that many tasks before parsing, for sources that deliver a batch
    in fewer splits than there are cores.
    """
    if spread_to:
        messages = messages.repartition(spread_to)
    # Cluster rows by output partition so each (database, day) is written by a few tasks,
    # not by every task; the salt lets a hot database-day use every core of the cluster.
    tasks = spread_to or messages.sparkSession.sparkContext.defaultParallelism
    salt = F.pmod(F.xxhash64("topic", "log_partition", "log_offset"), F.lit(tasks))
    records = records_of(messages).withColumn("day", utc_day("ts_ms")) \
        .repartition("database", "day", salt)
    rec_writer = (records.writeStream.format("parquet").outputMode("append")
                  .partitionBy("database", "day").option("path", records_path)
                  .option("checkpointLocation", f"{checkpoint}/records"))
    bad_writer = (quarantined(messages).writeStream.format("parquet").outputMode("append")
                  .option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint}/quarantine"))
    trig = trigger or Trigger()
    return trig.apply(rec_writer).start(), trig.apply(bad_writer).start()


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    return spark.read.parquet(records_path).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------------------------------
# Running counts kept up to date (update mode)
# ---------------------------------------------------------------------------------------

def start_running_counts(rows: DataFrame, sink_path: str, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Append the groups changed in each trigger, with their running values and the
    batch id, to a table; :func:`read_latest` resolves each group's latest values.

    A batch replayed after a failure appends the same rows again under the same batch
    id, which leaves every group's latest values unchanged.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(sink_path)

    writer = rows.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()


def read_latest(spark: SparkSession, sink_path: str, keys: list[str]) -> DataFrame:
    """Latest values per group from a running-count table."""
    df = spark.read.parquet(sink_path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def change_mix_hourly_stream(messages: DataFrame) -> DataFrame:
    """Running changes per database, schema, table, type and hour (no scope, nothing late)."""
    return changes_by_table_hour(valid_changes(messages, on_malformed="drop"))


CHANGE_MIX_KEYS = ["database", "schema_name", "table", "type", "hour"]


def snapshot_progress_stream(messages: DataFrame) -> DataFrame:
    """Running snapshot progress per database and table (in scope, nothing late)."""
    reads = apply_scope(valid_changes(messages, on_malformed="drop", snapshot=True), PUBLIC_SCOPE) \
        .where(F.col("op") == READ)
    return reads.groupBy("database", "table").agg(
        F.count(F.lit(1)).alias("reads"),
        F.min("arrival_ts").alias("first_read"),
        F.max("arrival_ts").alias("last_read"),
        F.count_if(F.col("snapshot") == F.lit("last")).alias("last_marks"))


SNAPSHOT_PROGRESS_KEYS = ["database", "table"]


# ---------------------------------------------------------------------------------------
# Wall-clock report
# ---------------------------------------------------------------------------------------

def wall_clock_report_stream(spark: SparkSession, messages: DataFrame,
                             scope: CaptureScope | None = PUBLIC_SCOPE,
                             size_ms: int = 10_000, heartbeat_per_second: int = 1) -> DataFrame:
    """The insert-rate report timed by arrival on the wall clock.

    Each micro-batch stamps its rows with the batch's clock. A heartbeat stream of
    weight-0 rows keeps the watermark moving when no change arrives, so idle windows
    still close; windows whose weight sums to zero are dropped.
    """
    ins = apply_scope(valid_changes(messages, on_malformed="drop"), scope).select(
        "database", F.current_timestamp().alias("arrival_ts"),
        F.when(F.col("op") == INSERT, 1).otherwise(0).alias("weight"))
    beat = (spark.readStream.format("rate").option("rowsPerSecond", str(heartbeat_per_second))
            .load().select(F.lit(None).cast("string").alias("database"),
                           F.current_timestamp().alias("arrival_ts"), F.lit(0).alias("weight")))
    both = ins.unionByName(beat).withWatermark("arrival_ts", "0 seconds")
    agg = (both.groupBy("database", F.window("arrival_ts", f"{size_ms // 1000} seconds"))
           .agg(F.sum("weight").alias("count")).where(F.col("count") > 0))
    return agg.select(F.col("database").alias("databases"),
                      _window_text(F.col("window.start")).alias("windowStart"),
                      _window_text(F.col("window.end")).alias("windowEnd"),
                      F.col("count").cast("bigint").alias("count"),
                      emission_text().alias("systemTime"), F.lit("minute").alias("sinkType"))
