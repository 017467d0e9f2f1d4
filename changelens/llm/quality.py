"""Quality of documents: random-indexing word vectors pooled per document and a small
two-layer network with calibrated probabilities.

Every word has a fixed sparse random index vector, and its word vector is the sum of the
index vectors of the words beside it. A document is described by the mean of its words'
vectors, once for the words themselves and once for their shapes: case, digits, signs,
length, and whether the document has used the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.text import blocks, mix, range_hashes, text_bytes, word_ranges
from changelens.llm.training import fit_in_task, in_fold, temperature

WORDS = 1 << 14
SHAPES = 324
SIZE = 32
BLOCK = 1 << 20
SAMPLE_ROWS = 3000
KEEP_FROM = 0.3


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, shape, row): a hashed code and a shape code of each word of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_ranges(data, offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = range_hashes(data, starts, ends)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind)])
        return total[ends] - total[starts]

    upper = share((data >= 65) & (data <= 90))
    digit = share((data >= 48) & (data <= 57))
    letter = share((data >= 97) & (data <= 122) | (data >= 128)) + upper
    sign = ends - starts - letter - digit
    key = mix(hashes ^ (row.astype(np.uint64) << np.uint64(40)))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    shape = np.minimum(upper, 2)
    for value, kinds in ((np.minimum(digit, 2), 3), (np.minimum(sign, 2), 3),
                         (np.digitize(ends - starts, (4, 9)), 3), (letter > 0, 2),
                         (again.astype(np.int64), 2)):
        shape = shape * kinds + value
    return (hashes >> np.uint64(50)).astype(np.int64), shape, row


def index_vectors(count: int, seed: int) -> np.ndarray:
    """Sparse random vectors: four entries of +1 or -1 each."""
    rng = np.random.default_rng(seed)
    out = np.zeros((count, SIZE), np.float32)
    for _ in range(4):
        out[np.arange(count), rng.integers(0, SIZE, count)] += rng.choice([-1, 1], count)
    return out


def word_vectors(codes: np.ndarray, row: np.ndarray, count: int, seed: int, reach: int = 2) -> np.ndarray:
    """Each code's own index vector and those of its neighbours up to ``reach`` words away,
    summed over the sample and scaled to length one."""
    index = index_vectors(count, seed)
    out = index.copy()
    for gap in range(1, reach + 1):
        same = row[gap:] == row[:-gap]
        pairs = np.bincount(codes[gap:][same] * 1, minlength=count)
        for left, right in ((codes[:-gap][same], codes[gap:][same]), (codes[gap:][same], codes[:-gap][same])):
            for k in range(SIZE):
                out[:, k] += np.bincount(left, index[right, k], count) / np.maximum(pairs, 1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    words: np.ndarray
    shapes: np.ndarray
    layers: list[np.ndarray]
    scale: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> np.ndarray:
        """Pooled vectors of each text, and the size of the text."""
        word, shape, row = word_codes(texts)
        n = len(texts)
        count = np.bincount(row, minlength=n)
        if not len(row):
            return np.zeros((n, 2 * SIZE + 1), np.float32)
        some = np.flatnonzero(count)
        out = np.zeros((n, 2 * SIZE + 1), np.float32)
        first = (np.cumsum(count) - count)[some]
        out[some, :SIZE] = np.add.reduceat(self.words[word], first) / count[some, None]
        out[some, SIZE:-1] = np.add.reduceat(self.shapes[shape], first) / count[some, None]
        out[:, -1] = np.log1p(count)
        return out

    def logit(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.scale[0]) / self.scale[1]
        w1, b1, w2, b2 = self.layers
        return (np.maximum(x @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(self.features(texts)) / self.temperature, -30, 30)))


def train(texts: list[str], labels: list[int], hidden: int = 32, epochs: int = 60, seed: int = 5) -> QualityModel:
    """Word vectors and network from labelled texts; a fifth is kept back for calibration."""
    column, y = pa.array(texts, pa.large_string()), np.array(labels, np.float32)
    parts = [b for b in blocks(pa.record_batch([column], ["text"]), max_bytes=BLOCK)]
    codes = [word_codes(p.column(0)) for p in parts]
    word, shape = (np.concatenate([c[i] for c in codes]) for i in (0, 1))
    starts = np.cumsum([0] + [p.num_rows for p in parts])
    row = np.concatenate([c[2] + s for c, s in zip(codes, starts)])
    rng = np.random.default_rng(seed)
    d = 2 * SIZE + 1
    layers = [rng.normal(0, d ** -0.5, (d, hidden)), np.zeros(hidden),
              rng.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1)]
    model = QualityModel(word_vectors(word, row, WORDS, seed), word_vectors(shape, row, SHAPES, seed + 1),
                         layers, (np.zeros(d), np.ones(d)))
    x = np.concatenate([model.features(p.column(0)) for p in parts])
    model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - model.scale[0]) / model.scale[1]
    order = rng.permutation(len(y))
    kept_back, learn = order[:len(y) // 5], order[len(y) // 5:]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        rng.shuffle(learn)
        for at in range(0, len(learn), 64):
            some = learn[at:at + 64]
            h = np.maximum(x[some] @ layers[0] + layers[1], 0)
            p = 1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30)))
            g = (p - y[some, None]) / len(some)
            gh = (g @ layers[2].T) * (h > 0)
            step += 1
            for i, grad in enumerate((x[some].T @ gh, gh.sum(axis=0), h.T @ g, g.sum(axis=0))):
                grad = grad + 1e-4 * layers[i]
                mean[i] = 0.9 * mean[i] + 0.1 * grad
                square[i] = 0.999 * square[i] + 0.001 * grad ** 2
                layers[i] -= 3e-3 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    h = np.maximum(x[kept_back] @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    model.temperature = temperature(np.concatenate([np.zeros_like(h), h], axis=1), y[kept_back].astype(int))
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """A model from at most ``rows`` documents of ``labels`` (doc_id, label 0 or 1); None if
    these do not hold both labels."""
    return fit_in_task(docs, labels, rows, QualityModel, train)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score for every row of ``docs``: how likely its whole text is a good one.

    Null and empty texts are scored as texts without words; without a model every score is
    0.5. Columns other than doc_id and text are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scorer(model, ["doc_id"]), "doc_id long, score double")


def scorer(model, keep: list[str]):
    """A function over Arrow batches that keeps some columns and adds ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, max_bytes=BLOCK):
                score = model.score(block.column("text")) if model else np.full(block.num_rows, 0.5)
                yield pa.record_batch([*(block.column(c) for c in keep), pa.array(score, pa.float64())],
                                      names=[*keep, "score"])

    return run


def drop_by_score(docs: DataFrame, model, keep) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose scores ``keep`` holds. Without
    a model all rows stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, max_bytes=BLOCK):
                yield block.filter(pa.array(keep(model.score(block.column("text")))))

    return docs if model is None else docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(docs, labels.where(~in_fold(5, 0)).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
