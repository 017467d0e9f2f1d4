"""Initial snapshot scans: existing rows of source tables as ``read`` change records.

Before streaming changes, a capture job reads every captured table once and emits each
row as a ``read`` record. Here each source table is a DataFrame -- a JDBC scan split into
parallel ranges of its key, or any other source -- and each row becomes
``database, table, type='read', key, n_fields, data`` where ``data`` maps every column to
the JSON text of its value (null columns give null entries), in the encoding the
change log uses: strings quoted, numbers and decimals with every digit, timestamps as
epoch microseconds, dates as epoch days, nested values as JSON.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.payload import json_string


@dataclass(frozen=True)
class SourceTable:
    """One captured table: its name, key column and rows."""

    name: str
    key: str
    rows: DataFrame


def jdbc_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a relational table in ``num_partitions`` parallel ranges of a numeric key.

    The key's bounds are read first; Spark then issues one range query per partition.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds["lo"], bounds["hi"]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions)).load())


def json_value(col: Column, dtype: T.DataType) -> Column:
    """JSON text of a column's value that identifies it exactly; null stays null."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                          T.FloatType, T.DoubleType, T.BooleanType)):
        return col.cast("string")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, col).cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("string")
    if isinstance(dtype, T.BinaryType):
        return json_string(F.base64(col))
    # Strings, arrays, structs and maps: Spark's own JSON writer.
    return json_string(col)


def row_image(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """``map<column, JSON text>`` of a row, one entry per column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns or fields)
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[json_value(F.col(n), fields[n]) for n in names]))


def snapshot_records(database: str, tables: Sequence[SourceTable],
                     key_name: str = "row_id") -> DataFrame:
    """Union of every table's rows as ``read`` records (no repartitioning; each table keeps
    the parallelism of its own scan)."""
    out = None
    for t in tables:
        rec = t.rows.select(F.lit(database).alias("database"), F.lit(t.name).alias("table"),
                            F.lit("read").alias("type"),
                            F.col(t.key).cast("bigint").alias(key_name),
                            F.lit(len(t.rows.columns)).cast("int").alias("n_fields"),
                            row_image(t.rows).alias("data"))
        out = rec if out is None else out.unionByName(rec)
    return out
