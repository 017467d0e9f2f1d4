"""The change-message log: reading, envelope parsing and validity classes.

A message log row carries a change envelope as JSON text in ``value``. Parsing uses one
fixed envelope schema with Spark's JSON reader, so only the fields a job needs are decoded
and the payload is skipped unless asked for. The text is read as the first of two elements of
a JSON array: text that is not exactly one JSON object leaves no such pair.

Every message falls in exactly one class, checked in this order:

``tombstone``    null value, empty or blank text, or the literal ``null``
``unparseable``  the value is not a JSON object
``no_source``    ``source`` missing, or lacking ``db``, ``schema`` or ``table``
``no_ts``        ``ts_ms`` missing, null or not an integer
``unknown_op``   ``op`` not one of c, u, d, r, t (case-sensitive)
``valid``        everything else
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.ops import OP_CODES, op_type
from changelens.functions.payload import after_fields
from changelens.functions.timefmt import ms_to_ts

VALID = "valid"
TOMBSTONE = "tombstone"
UNPARSEABLE = "unparseable"
NO_SOURCE = "no_source"
NO_TS = "no_ts"
UNKNOWN_OP = "unknown_op"
MALFORMED_REASONS = (UNPARSEABLE, NO_SOURCE, NO_TS, UNKNOWN_OP)
STATUSES = (VALID, TOMBSTONE) + MALFORMED_REASONS

_END = "_end"

MESSAGE_COLUMNS = ["topic", "log_partition", "log_offset", "msg_key", "value", "log_ts"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer splits than there are cores over all of them.

    Parsing envelopes is the costly per-row step. A large log scans as many splits and
    is left alone; a small one (a single row group, say) would otherwise be parsed by one
    task, so it is redistributed round-robin first.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the SparkContext (Spark Connect) keep the
        # scan's own splits.
        return df
    return df.repartition(cores) if splits < cores else df


def read_messages(spark: SparkSession, tables_dir: str, keep_order: bool = False,
                  name: str = "change_messages") -> DataFrame:
    """The raw message log ``name``: topic, log_partition, log_offset, msg_key, value, log_ts.

    ``keep_order=True`` keeps the table's own row order (no redistribution), for jobs
    that read the log in table order.
    """
    df = read_table(spark, tables_dir, name)
    return df if keep_order else spread(df)


def in_table_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message log with ``_pos``, each row's place in the table: its file in order of
    names, then its row in the file, whatever order Spark reads them in."""
    df = read_table(spark, tables_dir, "change_messages").select("*", "_metadata.file_name", "_metadata.row_index")
    names = sorted(r[0] for r in df.select("file_name").distinct().collect())
    files = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "file_name string, _file long")
    return (df.join(F.broadcast(files), "file_name")  # one row per file of the table
            .withColumn("_pos", F.shiftleft("_file", 36) + F.col("row_index"))
            .select(*MESSAGE_COLUMNS, "_pos"))


def envelope_lines(lines: DataFrame, topic: str | None = None) -> DataFrame:
    """Message rows from text lines holding one envelope each (``spark.read.text`` or
    ``spark.readStream.text`` output, column ``value``).

    Files written by a connector carry no log position, so the line's file and position
    stand in for it: topic (given or null), log_partition 0, log_offset a unique
    increasing id, msg_key null, log_ts the time the line was read.
    """
    return lines.select(F.lit(topic).cast("string").alias("topic"),
                        F.lit(0).alias("log_partition"),
                        F.monotonically_increasing_id().alias("log_offset"),
                        F.lit(None).cast("string").alias("msg_key"),
                        F.col("value"), F.current_timestamp().alias("log_ts"))


def envelope_schema(snapshot: bool = False, after_keys: bool = False,
                    lsn: bool = False, tx_id: bool = False) -> T.StructType:
    """The fixed envelope schema; optional parts are decoded only when a job uses them."""
    source_fields = [T.StructField(n, T.StringType()) for n in ("db", "schema", "table")]
    if snapshot:
        source_fields.append(T.StructField("snapshot", T.StringType()))
    if lsn:
        source_fields.append(T.StructField("lsn", T.LongType()))
    if tx_id:
        source_fields.append(T.StructField("txId", T.LongType()))
    fields = [
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("source", T.StructType(source_fields)),
    ]
    if after_keys:
        fields.append(T.StructField("after", T.MapType(T.StringType(), T.StringType())))
    fields.append(T.StructField(_END, T.BooleanType()))
    return T.StructType(fields)


def _is_tombstone(value: Column) -> Column:
    return value.isNull() | F.regexp_like(value, F.lit(r"^\s*(null)?\s*$"))


def parse_envelopes(messages: DataFrame, snapshot: bool = False,
                    after_keys: bool = False, lsn: bool = False,
                    tx_id: bool = False) -> DataFrame:
    """Add the decoded envelope fields and the validity class ``status``.

    Added columns: database, schema_name, table, op, ts_ms, status, and when asked,
    snapshot (``source.snapshot`` text), n_after_fields (fields in ``after``) and
    after_fields (``after`` as Spark's map of field to text: right keys and JSON nulls,
    but numbers re-rendered -- use :func:`with_after_image` where digits matter).

    The envelope is decoded exactly once per message: the parsed value is produced by a
    generator (``inline`` of a one-element array), which the optimizer cannot inline into
    later filters, so status tests never re-parse the text.
    """
    closed = F.concat(F.lit("["), F.col("value"), F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(closed, T.ArrayType(envelope_schema(snapshot, after_keys, lsn, tx_id)),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    df = messages.select(*messages.columns, F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    env = F.get("_parsed", F.lit(0))
    one_object = (F.size("_parsed") == 2) & env.isNotNull() & F.get("_parsed", F.lit(1))[_END]
    df = df.select(*messages.columns, F.coalesce(one_object, F.lit(False)).alias("_one_object"), env.alias("_env"))
    df = df.select(*messages.columns, "_one_object", *[
        F.col("_env")[f].alias(f) for f in envelope_schema(snapshot, after_keys, lsn, tx_id).names])
    src = F.col("source")
    status = (
        F.when(_is_tombstone(F.col("value")), F.lit(TOMBSTONE))
        .when(~F.col("_one_object"), F.lit(UNPARSEABLE))
        .when(src.isNull() | src["db"].isNull() | src["schema"].isNull() | src["table"].isNull(),
              F.lit(NO_SOURCE))
        .when(F.col("ts_ms").isNull(), F.lit(NO_TS))
        .when(F.col("op").isNull() | ~F.col("op").isin(*OP_CODES), F.lit(UNKNOWN_OP))
        .otherwise(F.lit(VALID))
    )
    cols = [
        src["db"].alias("database"),
        src["schema"].alias("schema_name"),
        src["table"].alias("table"),
        F.col("op"),
        F.col("ts_ms"),
    ]
    if snapshot:
        cols.append(src["snapshot"].alias("snapshot"))
    if lsn:
        cols.append(src["lsn"].alias("lsn"))
    if tx_id:
        cols.append(src["txId"].alias("tx_id"))
    if after_keys:
        cols.append(F.coalesce(F.size(F.col("after")), F.lit(0)).alias("n_after_fields"))
        cols.append(F.col("after").alias("after_fields"))
    return df.select(*messages.columns, *cols, status.alias("status"))


def valid_changes(messages: DataFrame, on_malformed: str = "fail", snapshot: bool = False,
                  after_keys: bool = False, keep_value: bool = False,
                  extra: tuple[str, ...] = (), lsn: bool = False,
                  tx_id: bool = False) -> DataFrame:
    """Normalised change records of the valid messages; tombstones are skipped.

    By default the job stops at the first malformed envelope (``on_malformed="fail"``);
    ``"drop"`` leaves malformed envelopes out (they are reported by :func:`quarantined`).

    Columns: topic, log_partition, log_offset, msg_key, log_ts, database, schema_name,
    table, op, type, ts_ms, arrival_ts (+ snapshot, n_after_fields, after_fields, value when
    asked, and any ``extra`` message columns).
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    parsed = parse_envelopes(messages, snapshot=snapshot, after_keys=after_keys, lsn=lsn, tx_id=tx_id)
    if on_malformed == "fail":
        parsed = parsed.where(
            F.when(F.col("status").isin(*MALFORMED_REASONS),
                   F.raise_error(F.concat(F.lit("malformed change envelope ("), F.col("status"),
                                          F.lit(") at "), F.col("topic"), F.lit("/"),
                                          F.col("log_partition").cast("string"), F.lit("/"),
                                          F.col("log_offset").cast("string"))))
            .otherwise(F.lit(True)))
    out = parsed.where(F.col("status") == VALID)
    cols = ["topic", "log_partition", "log_offset", "msg_key", "log_ts", "database",
            "schema_name", "table", "op", op_type("op").alias("type"), "ts_ms",
            ms_to_ts("ts_ms").alias("arrival_ts")]
    if snapshot:
        cols.append("snapshot")
    if lsn:
        cols.append("lsn")
    if tx_id:
        cols.append("tx_id")
    if after_keys:
        cols += ["n_after_fields", "after_fields"]
    if keep_value:
        cols.append("value")
    cols.extend(extra)
    return out.select(*cols)


def with_after_image(changes: DataFrame, value_col: str = "value",
                     out_col: str = "data") -> DataFrame:
    """Attach the after-image as ``map<field, exact JSON text>``; {} when there is none."""
    return changes.withColumn(out_col, after_fields(value_col))


def quarantined(messages: DataFrame) -> DataFrame:
    """Malformed messages with the first reason that applies; tombstones are not here."""
    parsed = parse_envelopes(messages)
    return (parsed.where(F.col("status").isin(*MALFORMED_REASONS))
            .select("topic", "log_partition", "log_offset", "value",
                    F.col("status").alias("reason")))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per log position (topic, log_partition, log_offset).

    Rows at the same position are copies of one message read twice, so any of them
    stands for the position.
    """
    return messages.dropDuplicates(["topic", "log_partition", "log_offset"])
