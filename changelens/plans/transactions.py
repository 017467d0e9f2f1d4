"""Source transactions: how many rows each one changed, and which tables change together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.ops import DELETE, INSERT, UPDATE
from changelens.functions.timefmt import utc_day
from changelens.operators.quantiles import percentiles_from_histogram
from changelens.plans.common import VALID_CHANGES_SQL
from changelens.session import cut_lineage
from changelens.sources.messages import read_messages, valid_changes


def transaction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes of ``commit_messages`` with their transaction (database and
    tx_id). Redelivered messages (equal topic, key and text) are one change; changes without a
    transaction id are left out."""
    changes = valid_changes(read_messages(spark, tables_dir, name="commit_messages"),
                            on_malformed="drop", keep_value=True, tx_id=True)
    return (changes.where(F.col("op").isin(INSERT, UPDATE, DELETE) & F.col("tx_id").isNotNull())
            .select("topic", "msg_key", F.sha2("value", 256).alias("digest"), "database", "schema_name", "table",
                    "tx_id", "ts_ms").distinct())


def transaction_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database and day: transactions, their changes, size percentiles and the largest.

    Changes are those of :func:`transaction_changes`. A transaction counts for the day of its earliest change. A bulk load is counted in parts
    before the shuffle, and only sizes with their frequencies are ranked.
    """
    transactions = transaction_changes(spark, tables_dir).groupBy("database", "tx_id").agg(
        F.count(F.lit(1)).alias("_v"), F.min("ts_ms").alias("ts_ms"))
    group = ["database", "day"]
    sizes = cut_lineage(transactions.groupBy("database", utc_day("ts_ms").alias("day"), "_v").agg(
        F.count(F.lit(1)).alias("_c"), F.min("tx_id").alias("tx_id")))
    ranked = percentiles_from_histogram(sizes.drop("tx_id"), group, [
        ("p50_size", 0.5), ("p90_size", 0.9), ("p99_size", 0.99)])
    totals = sizes.groupBy(*group).agg(
        F.sum(F.col("_v") * F.col("_c")).alias("changes"), F.max("_v").alias("max_size"),
        F.max_by("tx_id", "_v").alias("largest_txid"))
    return ranked.join(totals, group).select(
        *group, F.col("n").alias("transactions"), "changes", "p50_size", "p90_size", "p99_size",
        "max_size", "largest_txid")


def shared_table_sets(baskets: DataFrame) -> DataFrame:
    """database and ``set``: every set of two or more tables that is all that some transactions
    have in common.

    ``baskets`` has one row for each database and distinct sorted array ``tables``. These
    sets are the baskets and what they share with each other, again and again until nothing
    new turns up. Their number depends on how tables are combined, not on that of transactions.
    """
    sets = cut_lineage(baskets.where(F.size("tables") > 1).select("database", F.col("tables").alias("set")))
    known = sets.count()
    while True:
        shared = sets.join(baskets, "database").select("database", F.array_intersect("set", "tables").alias("set"))
        sets = cut_lineage(sets.union(shared.where(F.size("set") > 1)).distinct())
        found = sets.count()
        if found == known:
            return sets
        known = found


def sets_changed_together(changes: DataFrame, least_share: float = 0.01, least_count: int = 2) -> DataFrame:
    """The report of :func:`tables_changed_together` over rows of database, tx_id, schema_name
    and table; how often a transaction changes a table doesn't matter."""
    name = F.concat_ws(".", "schema_name", "table")
    baskets = (changes.select("database", "tx_id", name.alias("name")).distinct()
               .groupBy("database", "tx_id").agg(F.sort_array(F.collect_list("name")).alias("tables"))
               .groupBy("database", "tables").agg(F.count(F.lit(1)).alias("n")))
    baskets = cut_lineage(baskets)
    totals = baskets.groupBy("database").agg(F.sum("n").alias("total"))
    holds_all = F.size(F.array_except("set", "tables")) == 0
    counted = (shared_table_sets(baskets).join(baskets, "database").where(F.arrays_overlap("set", "tables"))
               .groupBy("database", "set").agg(F.sum(F.when(holds_all, F.col("n"))).alias("transactions"),
                                               F.sum("n").alias("any")))
    return (counted.join(totals, "database")
            .where((F.col("transactions") >= least_count) & (F.col("transactions") / F.col("total") >= least_share))
            .select("database", F.array_join("set", ",").alias("tables"), "transactions",
                    (F.col("transactions") / F.col("any")).alias("together")))


def tables_changed_together(spark: SparkSession, tables_dir: str, least_share: float = 0.01,
                            least_count: int = 2) -> DataFrame:
    """Sets of tables that transactions change together, so that one capture job takes them
    together and no reader sees half a transaction.

    One row for each database and set of two or more tables that at least ``least_count``
    transactions and a share of ``least_share`` of the database's change all together, perhaps
    with others. A set is left out if a larger one has as many transactions. ``together`` is
    their share of the transactions that change any table of the set: 1 means never apart.
    """
    return sets_changed_together(transaction_changes(spark, tables_dir), least_share, least_count)


TRANSACTION_SIZES_SQL = "WITH " + VALID_CHANGES_SQL.replace("change_messages", "commit_messages") + """,
k AS (SELECT DISTINCT topic, msg_key, value, database, ts_ms,
             CAST(json_extract(value, '$.source.txId') AS BIGINT) AS tx
      FROM changes WHERE op IN ('c', 'u', 'd')
        AND json_type(value, '$.source.txId') IN ('UBIGINT', 'BIGINT')),
t AS (SELECT database, tx, count(*) AS size,
             DATE '1970-01-01' + CAST(min(ts_ms) // 86400000 AS INTEGER) AS day FROM k GROUP BY database, tx),
r AS (SELECT *, row_number() OVER (PARTITION BY database, day ORDER BY size) AS rn,
             count(*) OVER (PARTITION BY database, day) AS n,
             max(size) OVER (PARTITION BY database, day) AS largest FROM t)
SELECT database, day, count(*) AS transactions, sum(size) AS changes,
       min(size) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_size,
       min(size) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90_size,
       min(size) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99_size,
       max(size) AS max_size, min(tx) FILTER (WHERE size = largest) AS largest_txid
FROM r GROUP BY database, day
"""
