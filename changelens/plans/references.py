"""Which columns of source tables refer to another table's key."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.session import cut_lineage
from changelens.sources.messages import read_table

# Source database and table of each stored table, and whether its first column is its key.
SOURCE_TABLES = {
    "src_accounts": ("billing", "accounts", True),
    "src_payments": ("billing", "payments", True),
    **{name: ("shared", name, True) for name in ("region", "nation", "customer", "supplier", "part", "orders")},
    "lineitem": ("shared", "lineitem", False),
}


def integer_fields(schema: T.StructType, prefix: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """Paths of all columns and struct fields of an integer type."""
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            yield from integer_fields(field.dataType, path)
        elif isinstance(field.dataType, T.IntegralType):
            yield path


def _values(df: DataFrame, database: str, table: str, paths: list[tuple[str, ...]]) -> DataFrame:
    """database, table, column and value for every non-null value of the given fields."""
    fields = [F.struct(F.lit(".".join(path)).alias("column"),
                       F.col(".".join(f"`{name}`" for name in path)).cast("long").alias("value")) for path in paths]
    return (df.select(F.lit(database).alias("database"), F.lit(table).alias("table"), F.explode(F.array(*fields)).alias("f"))
            .select("database", "table", "f.*").where("value IS NOT NULL"))


def find_references(tables: Mapping[tuple[str, str], tuple[DataFrame, bool]], least_share: float = 0.95) -> DataFrame:
    """The report of :func:`table_references` for ``tables``: by database and table name, the
    rows and whether the first column is the key.

    Values are counted before they meet the keys, so a value that fills a third of a column is
    one row of the join.
    """
    keys, columns = [], []
    for (database, table), (df, has_key) in tables.items():
        paths, first = list(integer_fields(df.schema)), (df.columns[0],)
        if has_key and first in paths:
            keys.append(_values(df, database, table, [first]))
        if paths := [p for p in paths if not has_key or p != first]:
            columns.append(_values(df, database, table, paths))

    def union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    column = ["database", "table", "column"]
    values = cut_lineage(union(columns).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("rows")))
    keys = cut_lineage(union(keys).select("database", F.col("table").alias("key_table"), "value").distinct())
    held = values.join(keys, ["database", "value"]).groupBy(*column, "key_table").agg(
        F.sum("rows").alias("found"), F.count(F.lit(1)).alias("used"))
    shares = (held.join(values.groupBy(*column).agg(F.sum("rows").alias("rows")), column)
              .join(keys.groupBy("database", "key_table").agg(F.count(F.lit(1)).alias("size")), ["database", "key_table"])
              .where(F.col("found") / F.col("rows") >= least_share)
              .withColumn("key_share", F.col("used") / F.col("size")))
    # One row for each column and key is left, so a window holds as many rows as there are keys.
    best = Window.partitionBy(*column).orderBy(F.col("key_share").desc(), "key_table")
    return (shares.withColumn("place", F.row_number().over(best)).where("place = 1")
            .select(*column, "key_table", "key_share", (F.col("rows") - F.col("found")).alias("orphan_rows")))


def table_references(spark: SparkSession, tables_dir: str, least_share: float = 0.95) -> DataFrame:
    """Columns that refer to a table's key, and how many of their rows refer to nothing, to join
    and load the source tables rightly.

    A column refers to a key of its database if at least ``least_share`` of its non-null
    values, each row counted, occur in the key; of several such keys, to the one of whose
    values it uses the largest share (``key_share``). Only integer columns and struct fields
    are looked at. ``orphan_rows`` counts values that the key lacks.
    """
    return find_references({(database, table): (read_table(spark, tables_dir, name), has_key)
                            for name, (database, table, has_key) in SOURCE_TABLES.items()}, least_share)
