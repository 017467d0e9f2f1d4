"""Writers for the insert-rate report table.

The report table has the columns ``databases, windowStart, windowEnd, count, systemTime,
sinkType``. Two write modes exist:

* append -- a plain insert, as the insert-rate job writes. Rows go out in batches of at
  most ``batch_size`` rows; each batch is written by one Spark task. A failed batch is
  retried by the task retry policy (``spark.task.maxFailures``), a failed file write also as
  a whole, and a batch is never committed twice: JDBC batches run in one transaction per task, file
  batches are committed by the output committer only when their task succeeds.
* merge -- keyed by ``(databases, sinkType, windowStart)``: new rows replace the stored
  row of their window, other windows keep their latest write. Running a merge twice with
  the same rows gives the same table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.report import REPORT_COLUMNS

WINDOW_KEY = ["databases", "sinkType", "windowStart"]

DEFAULT_BATCH_SIZE = 1000
RETRIES = 5


def _batched(rows: DataFrame, batch_size: int) -> DataFrame:
    """Spread rows over ceil(n / batch_size) tasks so that no task holds a larger batch."""
    n = rows.count()
    parts = max(1, math.ceil(n / batch_size))
    return rows.repartition(parts)


def append_report_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Insert report rows into a relational table over JDBC (no update, no delete).

    Each task writes one batch of at most ``batch_size`` rows inside one transaction.
    Retries of a failed batch follow ``spark.task.maxFailures`` (six attempts
    under the package's session defaults).
    """
    props = dict(properties or {})
    (_batched(rows.select(*REPORT_COLUMNS), batch_size).write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .options(**props).mode("append").save())


def append_report_files(rows: DataFrame, path: str, batch_size: int = DEFAULT_BATCH_SIZE,
                        file_format: str = "parquet", retries: int = RETRIES) -> None:
    """Append report rows to a file table, one committed file per batch of rows.

    A write that fails is tried up to ``retries`` more times. The output committer publishes
    files only when all batches have succeeded, so each row is in the table once.
    """
    batches = _batched(rows.select(*REPORT_COLUMNS), batch_size)
    for left in range(retries, -1, -1):
        try:
            (batches.write.format(file_format)
             .option("maxRecordsPerFile", str(batch_size)).mode("append").save(path))
            return
        except Exception:
            if not left:
                raise


def merge_report(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The report table after merging ``new_rows`` on the window key.

    ``current`` may carry a row ``id``; among its rows of one window the latest
    ``systemTime`` wins, ties by larger ``id``. New rows always win over stored ones.
    """
    cur_id = F.col("id") if "id" in current.columns else F.lit(None).cast("bigint")
    stored = current.select(*REPORT_COLUMNS, F.lit(0).alias("_src"), cur_id.alias("_id"))
    fresh = new_rows.select(*REPORT_COLUMNS, F.lit(1).alias("_src"),
                            F.lit(None).cast("bigint").alias("_id"))
    both = stored.unionByName(fresh)
    win = both.groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct(*REPORT_COLUMNS), F.struct("_src", "systemTime", "_id")).alias("r"))
    return win.select(*[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS])


def write_merged_report(merged: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a merged report table as a new table at ``path``."""
    merged.write.format(file_format).mode("errorifexists").save(path)
