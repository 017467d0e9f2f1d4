"""Classes of near copies among documents.

Texts are compared as weighted sets of runs of five words. A run weighs its count in the
text times its rarity in the corpus. Improved consistent weighted sampling draws runs from
each set such that two sets agree in a draw as often as their weighted Jaccard similarity
says; texts that agree in a band of draws are compared with a few of each other, which joins
most large groups. What is still apart is then searched without chance: two texts that are
alike share one of their rarest runs. Each candidate pair is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.components import connected
from changelens.llm.listed_pairs import SPARE, listed_links, needed_lists, short_sketches
from changelens.llm.sketches import least_difference, parity_sketches
from changelens.llm.storage import stored
from changelens.llm.text import blocks, mix, often_met, shingles

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_DRAWS = 12, 3
COMMON = 0.01
KNOWN = 0.0006
SLACK = 0.0003
ROUNDS = 2
LEADERS = 8


@dataclass
class Rarity:
    """Weights of runs of words. A run found in a share s of the texts weighs ln(1/s) as
    a part of ln(1/COMMON); all runs rarer than COMMON weigh 1. ``shares`` holds runs from a
    share of KNOWN on: at most 1/KNOWN times as many as a text has on average."""

    runs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    shares: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def share(self, runs: np.ndarray) -> np.ndarray:
        """The share of texts that hold each run, 0 if it is under KNOWN."""
        if not len(self.runs):
            return np.zeros(len(runs))
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[at] == runs, self.shares[at], 0.0)

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        return np.log(np.clip(self.share(runs), COMMON, 0.99)) / np.log(COMMON)


def corpus_rarity(texts: DataFrame) -> Rarity:
    """In what share of ``texts``, which are distinct, each common run of words occurs.

    A first pass finds the runs that may be common: a task takes SLACK of its texts off each
    count and forgets runs without a rest; one with 1,000 texts or more also leaves out runs
    that it met once. No count is low by more than SLACK and a thousandth of all texts, so none
    of the runs that weigh less is missed. A second pass counts exactly the runs found.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, rows = often_met(((shingles(block.column("text"), WORDS)[1], block.num_rows)
                                        for batch in batches for block in blocks(batch, max_bytes=1 << 20)), SLACK)
        if rows >= 1000:  # runs that a task met about once are no sign of a common one
            keys, counts = keys[counts >= 1], counts[counts >= 1]
        yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(counts)], ["run", "docs"])

    total = texts.count()
    maybe = (texts.select("text").mapInArrow(find, "run long, docs double")
             .groupBy("run").agg(F.sum("docs").alias("docs"))
             .where(F.col("docs") >= (KNOWN - SLACK) * total - 1e-6).select("run").toPandas())
    runs = np.sort(maybe["run"].to_numpy().astype(np.uint64))
    if not len(runs):
        return Rarity()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(len(runs), np.int64)
        for batch in batches:
            for block in blocks(batch):
                found = shingles(block.column("text"), WORDS)[1]
                at = np.minimum(np.searchsorted(runs, found), len(runs) - 1)
                docs += np.bincount(at[runs[at] == found], minlength=len(runs))
        yield pa.record_batch([pa.array(np.flatnonzero(docs)), pa.array(docs[docs > 0])], ["at", "docs"])

    docs = (texts.select("text").mapInArrow(count, "at long, docs long")
            .groupBy("at").agg(F.sum("docs").alias("docs")).toPandas().sort_values("at"))
    runs, docs = runs[docs["at"].to_numpy()], docs["docs"].to_numpy()
    known = docs >= max(3, KNOWN * total)
    return Rarity(runs[known], docs[known] / total)


_RANDOM = np.random.default_rng(11)
_R = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
_BETA = _RANDOM.random(1 << 16, np.float32)


def weighted_draws(row: np.ndarray, runs: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """(texts with runs, draws): which run, at which level of its weight, each draw takes."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    log_weight = np.log(weights).astype(np.float32)
    out = np.zeros((len(first), draws), np.uint64)
    for d in range(draws):
        z = mix(runs ^ np.uint64(0xD1342543DE82EF95 * (d + 1) % (1 << 64)))
        pick = (z >> np.uint64(48)).astype(np.int64)
        r, beta = _R[pick], _BETA[pick]
        level = np.floor(log_weight / r + beta)
        u = ((z & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -24)
        v = (((z >> np.uint64(24)) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -24)
        value = np.log(np.maximum(-np.log(u) - np.log(v), np.float32(1e-9))) - r * (level - beta) - r
        # The smallest value wins: its bits in rising order, then the mark of what it stands for.
        bits = value.astype(np.float32).view(np.uint32)
        rising = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        mark = (runs * np.uint64(0x9E3779B97F4A7C15) + level.astype(np.int64).astype(np.uint64)) >> np.uint64(32)
        out[:, d] = np.minimum.reduceat((rising << np.uint64(32)) | mark, first)
    return out & np.uint64(0xFFFFFFFF)


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Equal for equal texts; a null text equals no other document's."""
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("t"), text), F.concat(F.lit("n"), F.col(doc_id).cast("string")), F.lit("")).cast("binary")))


def describe(texts: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """node, size, weight, bands, rare and sketches of every text; one without words has no bands.

    ``size`` counts the text's runs, ``weight`` sums their weights. ``rare`` are its rarest runs with their
    counts, so many that the others make up less than ``least`` of it, and SPARE more: two texts of
    that similarity, weighted or not, share SPARE of their runs there. ``sketch`` covers the runs of full weight,
    ``common`` the others, ``short`` both in turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, max_bytes=1 << 20):
                row, runs, count = shingles(block.column("text"), WORDS)
                weight = rarity(runs)
                bands: list = [None] * block.num_rows
                if len(row):
                    drawn = weighted_draws(row, runs, count * weight, BANDS * BAND_DRAWS)
                    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(drawn), 1), np.uint64)
                    for k in range(BAND_DRAWS):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + drawn[:, k::BAND_DRAWS])
                    for i, line in zip(np.unique(row).tolist(), key.view(np.int64)):
                        bands[i] = line
                size = np.bincount(row, count, block.num_rows).astype(np.int64)
                odd = (count % 2 == 1) & (weight > 1 - 1e-9)
                sketch = parity_sketches(row[odd], runs[odd], size)
                light = (count % 2 == 1) & (weight <= 1 - 1e-9)
                common = parity_sketches(row[light], runs[light], np.bincount(row[light], minlength=block.num_rows))
                short = pc.binary_join_element_wise(*[short_sketches(row[x], runs[x], block.num_rows) for x in (odd, light)], b"")
                heavy = np.bincount(row, count * weight, block.num_rows)
                order = np.lexsort((runs, rarity.share(runs), row))
                row, runs, count = row[order], runs[order], count[order]
                before = np.cumsum(count) - count - (np.cumsum(size) - size)[row]
                kept = before <= (1 - least + SPARE) * size[row] + 1e-6
                ends = np.cumsum(np.append(0, np.bincount(row[kept], minlength=block.num_rows)))
                yield pa.record_batch([
                    block.column("node"), pa.array(size), pa.array(heavy), pa.array(bands, pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(runs[kept].astype(np.int64)), pa.array(count[kept].astype(np.int32))], ["key", "count"])),
                    pa.array(sketch, pa.binary()), pa.array(common, pa.binary()), short],
                    ["node", "size", "weight", "bands", "rare", "sketch", "common", "short"])

    return texts.select("node", "text").mapInArrow(
        run, "node long, size long, weight double, bands array<long>, rare array<struct<key: long, count: int>>, sketch binary, common binary, short binary")


def alike_enough(pairs: DataFrame, described: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` without those whose sketches rule out a similarity of ``least``.

    Runs that only one of two texts has make up at most (1 - least) / (1 + least) of both, by
    their number or by their weight. Runs of full weight count as one in both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, common = (np.array([least_difference(x, y) for x, y in zip(
                batch.column(f"{c}_a").to_pylist(), batch.column(f"{c}_b").to_pylist())], np.int64) for c in ("sketch", "common"))
            size, weight = (batch.column(f"{c}_a").to_numpy() + batch.column(f"{c}_b").to_numpy() for c in ("size", "weight"))
            most = (1 - least) / (1 + least)
            kept = (apart + common <= most * size + 1e-6) | (apart <= most * weight + 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    a, b = (described.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("size", "weight", "sketch", "common")])
            for s in "ab")
    return pairs.join(b, "b").join(a, "a").mapInArrow(run, "a long, b long")


def similarity(left: pa.Array, right: pa.Array, rarity: Rarity) -> np.ndarray:
    """Jaccard similarity of the texts in two columns, row by row: the weighted or the plain
    one, whichever is larger. Within a large group of near copies the text they share is
    common and weighs little, but they are near copies all the same."""
    keys, counts, weights = [], [], []
    totals, heavy = np.zeros(len(left)), np.zeros(len(left))
    for column in (left, right):
        row, runs, count = shingles(column, WORDS)
        weight = count * rarity(runs)
        keys.append((row.astype(np.uint64) << np.uint64(48)) | runs)
        counts.append(count)
        weights.append(weight)
        totals += np.bincount(row, count, len(left))
        heavy += np.bincount(row, weight, len(left))
    both, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    row = (both >> np.uint64(48)).astype(np.int64)
    alike = []
    for (x, y), total in ((counts, totals), (weights, heavy)):
        shared = np.bincount(row, np.minimum(x[a], y[b]), len(left))
        alike.append(shared / np.maximum(total - shared, 1e-12))
    return np.maximum(*alike)


def similar_texts(texts: pa.Array, rarity: Rarity, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function (a, b) that tells which of the texts at positions ``b`` have a ``similarity``
    of ``least`` to the one at ``a``. All of them must have words."""
    found, before = [], 0
    for block in blocks(pa.record_batch([texts], ["text"]), max_bytes=1 << 20):
        row, runs, count = shingles(block.column("text"), WORDS)
        found.append((row + before, runs, count))
        before += block.num_rows
    row, runs, count = (np.concatenate(x) for x in zip(*found))
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    distinct, code = np.unique(runs, return_inverse=True)
    values = count.astype(float), count * rarity(distinct)[code]
    totals = [np.bincount(row, x, len(texts)) for x in values]
    own = np.zeros(len(distinct))

    def similar(a: int, b: np.ndarray) -> np.ndarray:
        mine, length = slice(first[a], first[a + 1]), first[b + 1] - first[b]
        start = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(first[b] - start, length)
        alike = np.zeros(len(b), bool)
        for value, total in zip(values, totals):
            own[code[mine]] = value[mine]
            shared = np.add.reduceat(np.minimum(own[code[at]], value[at]), start)
            alike |= shared / np.maximum(total[a] + total[b] - shared, 1e-12) >= least
        own[code[mine]] = 0
        return alike

    return similar


def _verified(pairs: DataFrame, texts: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text_b", max_bytes=1 << 20):
                alike = pa.array(similarity(block.column("text_a"), block.column("text_b"), rarity) >= least)
                yield block.select(["a", "b"]).filter(alike)

    # Written pairs have a known size: if they are few, texts outside them are never shuffled.
    pairs = stored(pairs, "pairs")
    texts = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    a, b = (texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _joined(links: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The classes of ``roots`` after ``links`` between their texts."""
    return connected(links if roots is None else
                     links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its class), node and keeper for every row.

    ``docs`` needs doc_id and text; other columns are ignored. Equal texts are one class,
    empty ones too; a null text is a class of its own. Texts with under five words are one
    run; texts without words are only compared as a whole. ``keeper`` names the text of the
    one document to keep. Classes join what a chain of similar texts connects.

    Within a band each text is first compared with one leader, and where several classes
    remain with ``LEADERS`` others from different classes. Then all texts from different classes
    that may be similar by their rarest runs are compared within tasks.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_key().alias("key")), "rows")
    # Numbers stand for the texts from here on: they take less room than keys.
    texts = stored(docs.select(text_key().alias("key"), "text").dropDuplicates(["key"])
                   .withColumn("node", F.monotonically_increasing_id()), "texts")
    nodes = rows.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(texts.select("key", "node"), "key")
    rarity = corpus_rarity(texts)
    described = stored(describe(texts, rarity, least), "described")
    keyed = described.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y").select("key")
    keyed = stored(keyed.join(shared, "key"), "candidates")
    roots = None
    for round_ in range(ROUNDS):
        members = keyed.withColumn("root", F.col("node")) if roots is None else (
            keyed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        # Half of the later leaders stand for texts, the others for classes.
        salts = range(1) if roots is None else range(LEADERS * round_, LEADERS * (round_ + 1))
        leaders = (members.groupBy("key").agg(
            F.min("root").alias("x"), F.max("root").alias("y"), F.mode("root").alias("largest"), F.array(*[
                F.min(F.struct(F.xxhash64("root" if salt % 2 else "node", F.lit(salt)).alias("h"),
                               F.xxhash64("node", F.lit(salt)).alias("i"), "node", "root"))
                for salt in salts]).alias("leads"))
            .where("x <> y").select("key", "largest", F.explode("leads").alias("lead")))
        pairs = members.join(leaders, "key").where("root <> lead.root")
        if roots is not None:  # texts of the largest class are met as leaders, they need not ask
            pairs = pairs.where("root <> largest")
        # Two leaders of a band ask each other; one of the two pairs is enough.
        pairs = (pairs.select(F.col("lead.node").alias("a"), F.col("node").alias("b"))
                 .withColumn("low", F.least("a", "b")).withColumn("high", F.greatest("a", "b"))
                 .dropDuplicates(["low", "high"]).select("a", "b"))
        links = stored(_verified(alike_enough(pairs, described, least), texts, rarity, least), "links")
        if links.isEmpty():
            break
        roots = _joined(links, roots)
    if roots is None:
        roots = texts.select("node", F.col("node").alias("root")).limit(0)
    rare = (described.select("node", "rare").join(roots, "node", "left")
            .select("node", F.coalesce("root", "node").alias("root"), F.inline("rare")))
    links = listed_links(stored(needed_lists(rare, described), "rarest"), described, texts, least,
                         lambda some: similar_texts(some, rarity, least))
    roots = _joined(stored(links, "links"), roots)
    classes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    chosen = classes.groupBy("root").agg(F.min("first_id").alias("class_id"),
                                         F.min_by("key", F.struct("first_id", "key")).alias("keeper"))
    return (rows.join(classes.join(chosen, "root").select("key", "class_id", "keeper"), "key")
            .select("doc_id", "class_id", F.col("key").alias("node"), "keeper"))


def without_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without all but one document of each class, the one with the
    smallest doc_id; repeated rows count as copies."""
    keep = (duplicate_classes(docs, least).where("node = keeper")
            .groupBy("node").agg(F.min("doc_id").alias("id")).select(F.struct("node", "id").alias("keep")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key().alias("key"))
    return (rows.join(keep, (F.col("key") == F.col("keep.node")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("keep.id")))
            .dropDuplicates(["key"]).select("row.*"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    classes = duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.select("doc_id", "class_id")
