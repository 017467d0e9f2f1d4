"""Language identification: averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.text import blocks, text_bytes
from changelens.llm.training import in_fold, temperature, training_sample

BUCKETS = 1 << 13
UNKNOWN = "und"


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of every run of three bytes of the lower-cased texts, spaces included."""
    data, offsets = text_bytes(texts, lower=True)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    x = data.astype(np.uint32)
    key = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    inside = row[:-2] == row[2:]
    return ((key * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)[inside], row[:-2][inside]


@dataclass
class LanguageModel:
    """``weights`` holds, for each bucket, what its subword adds to each language's logit;
    predictions whose probability is below ``reject_below`` are not to be relied on."""

    languages: list[str]
    weights: np.ndarray
    reject_below: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        bucket, row = subwords(texts)
        count = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        logits = np.stack([np.bincount(row, w[bucket], len(texts)) / count for w in self.weights.T], axis=1)
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], size: int = 16, epochs: int = 5,
          seed: int = 3) -> LanguageModel:
    """Stochastic gradient descent over documents; a fifth is kept back to calibrate the
    probabilities and the rejection bound, above which 99% of the answers are right."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    x, at = np.zeros((len(texts), BUCKETS), np.float32), 0
    for part in blocks(pa.record_batch([pa.array(texts, pa.large_string())], ["text"]), max_bytes=1 << 20):
        bucket, row = subwords(part.column(0))
        for first in range(0, part.num_rows, 256):
            some = (row >= first) & (row < first + 256)
            n = min(256, part.num_rows - first)
            x[at + first:at + first + n] = np.bincount(
                (row[some] - first) * BUCKETS + bucket[some], minlength=n * BUCKETS).reshape(n, BUCKETS)
        at += part.num_rows
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    kept_back, learn = order[:len(order) // 5], order[len(order) // 5:]
    e = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    w = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        rate = 20 * (1 - epoch / epochs)
        for at in range(0, len(learn), 32):
            some = learn[at:at + 32]
            h = x[some] @ e
            z = h @ w
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(some)), y[some]] -= 1
            p /= len(some)
            used = np.flatnonzero(x[some].any(axis=0))
            step = x[some][:, used].T @ (p @ w.T)
            w -= 0.05 * rate * (h.T @ p)
            e[used] -= rate * 5 * step
    logits = x[kept_back] @ e @ w
    t = temperature(logits, y[kept_back])
    model = LanguageModel(languages, (e @ w / t).astype(np.float64), 0.0)
    if len(kept_back):
        p = np.exp(logits / t - (logits / t).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        order = np.argsort(-p.max(axis=1), kind="stable")
        right = np.cumsum((p.argmax(axis=1) == y[kept_back])[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= 0.99)
        model.reject_below = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row of ``docs``.

    Null texts, texts without a letter and all texts under a missing model are ``und`` with
    score 0. Whole texts are read; columns other than doc_id and text are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                known = np.array(block.column("known").to_pylist(), bool) & (model is not None)
                lang, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
                if known.any():
                    p = model.probabilities(block.column("text"))
                    lang = np.where(known, np.array(model.languages, object)[p.argmax(axis=1)], UNKNOWN)
                    score = np.where(known, p.max(axis=1), 0.0)
                sure = known & (score >= (model.reject_below if model else 1))
                yield pa.record_batch([block.column("doc_id"), pa.array(lang, pa.string()),
                                       pa.array(score), pa.array(sure)],
                                      names=["doc_id", "lang_pred", "score", "accepted"])

    return (docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean"))


def document_languages(spark: SparkSession, tables_dir: str, rows_per_language: int = 600) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones
    (at most ``rows_per_language`` texts of each language)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sample = training_sample(docs, docs.where(~in_fold(5, 0)).select("doc_id", F.col("lang").alias("label")),
                             rows_per_language, by_label=True)
    model = train(sample["text"].tolist(), sample["label"].tolist()) if len(sample) else None
    return identify(docs, model).select("doc_id", in_fold(5, 0).alias("held_out"),
                                        "lang_pred", "score", "accepted")
