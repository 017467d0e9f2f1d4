"""Prepare a table of documents for training: drop toxic and poor ones, keep one of each
group of near copies, mix the sources to their target weights, and pack the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelens.llm import mixing, near_duplicates, packing, quality, toxicity
from changelens.llm.training import in_fold
from changelens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of 0.7 or more."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold(3, 1))
    model = toxicity.fit(docs, labels.selectExpr("doc_id", "toxic AS label"))
    return quality.drop_by_score(docs, model, lambda score: score < toxicity.REJECT_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are good with a probability of under 0.3."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold(5, 0))
    model = quality.fit(docs, labels.selectExpr("doc_id", "quality AS label"))
    return quality.drop_by_score(docs, model, lambda score: score >= quality.KEEP_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.without_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens: one row per piece of a document, with its ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's result is written to the
    shared checkpoint folder and read again, so that no later stage repeats its work."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
