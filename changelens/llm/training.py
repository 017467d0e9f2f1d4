"""What the document classifiers share: folds, bounded training samples, calibration."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts of the corpus."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, by_label: bool = False) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents (of each label, if
    ``by_label``), chosen by a hash of their ids.

    ``labels`` holds doc_id and label; null labels and texts are left out. Ids are chosen first,
    so only the chosen texts leave the scan.
    """
    known = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL")
             .select("doc_id", "label", F.xxhash64("doc_id").alias("_hash"),
                     (F.col("label") if by_label else F.lit(0)).alias("_group")))
    # Only the lowest hashes are ranked, about twice as many as wanted however many labels
    # there are. Broadcasting is safe: there is one count for each class of the model.
    counts = known.groupBy("_group").agg(F.count(F.lit(1)).alias("_count"))
    low = F.col("_hash") / 2.0 ** 64 + 0.5 < (2 * rows + 100) / F.col("_count")
    order = Window.partitionBy("_group").orderBy("_hash", "doc_id")
    chosen = (known.join(F.broadcast(counts), "_group").where(low)
              .withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= rows).select("doc_id", "label"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    # Broadcasting is safe: ``rows`` bounds the chosen ids.
    return texts.join(F.broadcast(chosen), "doc_id")


def training_sample(docs: DataFrame, labels: DataFrame, rows: int, by_label: bool = False) -> pd.DataFrame:
    """``labelled_texts`` in a fixed order."""
    return (labelled_texts(docs, labels, rows, by_label).toPandas()
            .sort_values(["doc_id", "text"], ignore_index=True))


def fit_in_task[Model](docs: DataFrame, labels: DataFrame, rows: int, kind: type[Model],
                       train: Callable[[list[str], list[int]], Model]) -> Model | None:
    """What ``train`` makes of ``labelled_texts``; None if these do not hold two labels.

    One task reads the sample, which ``rows`` bounds, and trains. Only the fields of the
    model, a dataclass of type ``kind``, come back, so that Spark's driver needs no memory
    for texts and training.
    """
    names = [f.name for f in fields(kind)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            sample = pd.concat(parts).sort_values(["doc_id", "text"])
            if sample["label"].nunique() == 2:
                model = train(sample["text"].tolist(), sample["label"].tolist())
                yield pd.DataFrame({"model": [pickle.dumps([getattr(model, name) for name in names])]})

    row = labelled_texts(docs, labels, rows).repartition(1).mapInPandas(run, "model binary").collect()
    return kind(**dict(zip(names, pickle.loads(row[0]["model"])))) if row else None


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``logits`` (one column a class) that makes held-back labels likeliest."""
    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]))

    return min(np.geomspace(0.2, 5, 41).tolist(), key=loss) if len(labels) else 1.0
