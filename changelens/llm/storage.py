"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changelens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back, so that it is computed once
    and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
