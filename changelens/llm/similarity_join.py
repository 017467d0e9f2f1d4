"""Documents linked by the Jaccard similarity of their word shingles, found without loss.

A document that shares enough shingles with another occurs at least T times in the inverted
lists of that document's shingles. Two documents that may reach T also share one of their
rarest shingles, so lists are only kept for those, and a pair is looked at if it meets in one.
A sketch of each set then rules out pairs that differ too much, and the rest are settled by
the DivideSkip search: short lists are merged, long ones are probed for what is still open.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.components import connected
from changelens.llm.listed_pairs import SPARE, listed_links, needed_lists, shared_lists, short_sketches
from changelens.llm.sketches import least_difference, parity_sketches
from changelens.llm.storage import stored
from changelens.llm.text import blocks, mix, often_met, range_hashes, text_bytes

WORDS = 4
LEAST_PERCENT = 85
COMMON, SLACK = 0.0006, 0.0003
LONG_LIST = 64
ROUNDS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): the distinct runs of ``words`` words of text i, in rising order, are
    ``hashes[first[i]:first[i + 1]]``. Words lie between ASCII white space, and A-Z count as
    a-z. A text of fewer words is one run; null and wordless texts have none."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside, border = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    first = np.searchsorted(starts, offsets)
    word = np.append(range_hashes(data, starts, ends), np.zeros(words, np.uint64))
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[row]
    total = np.zeros(len(row), np.uint64)
    for k in range(words):
        total = (total + np.where(at + k < first[row + 1], word[at + k], np.uint64(0))) * _STEP
    total = mix(total)
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return np.searchsorted(row[new], np.arange(len(count) + 1)), total[new]


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that occur in about COMMON of the documents or more, the rarest first.

    A task takes SLACK of its documents off each count, forgets shingles without a rest, and
    leaves out those that it met once. At most 1/SLACK times as many are left as a document has on
    average. They only decide which shingles have lists, so a rough count loses no link.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, _ = often_met(((shingle_sets(block.column("text"))[1], block.num_rows)
                                     for batch in batches for block in blocks(batch, max_bytes=1 << 20)), SLACK)
        often = counts >= 1
        yield pa.record_batch([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], ["shingle", "docs"])

    least = max(2, (COMMON - SLACK) * docs.count())
    found = (docs.select("text").mapInArrow(find, "shingle long, docs double")
             .groupBy("shingle").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).toPandas())
    return found.sort_values(["docs", "shingle"])["shingle"].to_numpy(np.int64).view(np.uint64)


def describe(docs: DataFrame, common: np.ndarray, least_percent: int) -> DataFrame:
    """doc_id, n (shingles), node (the same for equal sets), two sketches and rare for each row.

    ``rare`` holds the rarest shingles: without them too few are left to be similar. It has SPARE
    more of them than that takes.
    """
    order = np.argsort(common)
    known = common[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, max_bytes=1 << 20):
                first, hashes = shingle_sets(block.column("text"))
                n, row = np.diff(first), np.repeat(np.arange(block.num_rows), np.diff(first))
                rank = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    rank = np.where(known[at] == hashes, 1 + order[at], 0)
                by_rank = np.lexsort((rank, row))
                kept = np.arange(len(hashes)) - first[row] <= (1 - least_percent / 100 + SPARE) * n[row] + 1e-6
                rare = hashes[by_rank][kept]
                ends = np.cumsum(np.append(0, np.bincount(row[kept], minlength=block.num_rows)))
                names = [np.zeros(block.num_rows, np.uint64) for _ in range(2)]
                for name, seed in zip(names, (0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                    np.add.at(name, row, mix(hashes ^ np.uint64(seed)))
                keys = np.stack(names, axis=1)
                yield pa.record_batch([
                    block.column("doc_id"), pa.array(n, pa.int64()), pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array(parity_sketches(row, hashes, n), pa.binary()), short_sketches(row, hashes, block.num_rows),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare.view(np.int64)))],
                    ["doc_id", "n", "node", "sketch", "short", "rare"])

    return docs.mapInArrow(run, "doc_id long, n long, node binary, sketch binary, short binary, rare array<long>")


def divide_skip(query: np.ndarray, first: np.ndarray, hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(sets, shared): which sets hold at least ``least`` elements of ``query``, and how many.

    Set i is ``hashes[first[i]:first[i + 1]]``. The longest inverted lists are set apart; a set
    must reach the rest of ``least`` in the short ones before the long ones are probed for it.
    """
    sets = len(first) - 1
    at = np.minimum(np.searchsorted(query, hashes), len(query) - 1)
    owner = np.repeat(np.arange(sets), np.diff(first))
    hit = query[at] == hashes
    postings = np.sort(at[hit] * sets + owner[hit])
    sizes = np.bincount(postings // sets, minlength=len(query))
    ends = np.cumsum(sizes)
    apart = min(least - 1, int(least / (0.01 * np.log2(max(2, sizes.max()))) + 1), len(query))
    order = np.argsort(sizes, kind="stable")
    short, long = order[:len(query) - apart], order[len(query) - apart:]
    merged = heapq.merge(*[(postings[ends[i] - sizes[i]:ends[i]] % sets).tolist() for i in short if sizes[i]])
    counts = [(i, n) for i, n in ((i, sum(1 for _ in run)) for i, run in groupby(merged)) if n >= least - apart]
    some, shared = (np.array(x, np.int64) for x in (zip(*counts) if counts else ((), ())))
    probes = long[None, :] * sets + some[:, None]
    found = postings[np.minimum(np.searchsorted(postings, probes), len(postings) - 1)] == probes if len(some) else probes
    shared = shared + found.sum(axis=1)
    return some[shared >= least], shared[shared >= least]


def _possible(pairs: DataFrame, nodes: DataFrame, least_percent: int) -> DataFrame:
    """Pairs whose sketches allow the similarity, with the least difference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([least_difference(x, y) for x, y in zip(
                batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())], np.int64)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            kept = pa.array((100 + least_percent) * apart <= (100 - least_percent) * total)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(apart)], ["a", "b", "apart"]).filter(kept)

    a, b = (nodes.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")) for s in "ab")
    return pairs.join(b, "b").join(a, "a").mapInArrow(run, "a long, b long, apart long")


def similar_to(query: np.ndarray, first: np.ndarray, hashes: np.ndarray, least_percent: int) -> np.ndarray:
    """Which of the sets ``hashes[first[i]:first[i + 1]]`` are similar enough to ``query``."""
    found, shared = divide_skip(query, first, hashes, max(1, -(-least_percent * len(query) // 100)))
    good = np.zeros(len(first) - 1, bool)
    good[found] = 100 * shared >= least_percent * (len(query) + np.diff(first)[found] - shared)
    return good


def similar_texts(texts: pa.Array, least_percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function (a, b) that tells which of the texts at positions ``b`` are similar enough to the one at ``a``."""
    sets: list[np.ndarray] = []
    for block in blocks(pa.record_batch([texts], ["text"]), max_bytes=1 << 20):
        first, hashes = shingle_sets(block.column("text"))
        sets += np.split(hashes, first[1:-1])

    def similar(a: int, b: np.ndarray) -> np.ndarray:
        others = [sets[i] for i in b]
        return similar_to(sets[a], np.cumsum([0, *map(len, others)]), np.concatenate(others), least_percent)

    return similar


def _linked(pairs: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of doc_ids whose whole texts are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text_b", max_bytes=1 << 20):
                first, hashes = shingle_sets(block.column("text_b"))
                a, sizes, good = block.column("a").to_numpy(), np.diff(first), np.zeros(block.num_rows, bool)
                for own in np.unique(a):
                    rows = np.flatnonzero(a == own)
                    query = shingle_sets(block.column("text_a").slice(int(rows[0]), 1))[1]
                    mine = np.concatenate([hashes[first[i]:first[i + 1]] for i in rows])
                    good[rows] = similar_to(query, np.append(0, np.cumsum(sizes[rows])), mine, least_percent)
                yield block.select(["a", "b"]).filter(pa.array(good))

    pairs = stored(pairs.select("a", "b"), "pairs")
    texts = docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    a, b = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return (pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def similar_components(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    ``docs`` needs unique doc_ids and text; other columns are ignored. Two documents are linked if
    the sets of their runs of four words have a Jaccard similarity of ``least_percent``
    percent or more. ``component_id`` is the smallest doc_id that links lead to. Documents
    without words have no shingles and no links.

    Documents with equal sets are one node. In long lists, documents are first compared with
    leaders, which joins most large groups; then all that meet in a list and are still apart are
    compared within tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(describe(docs, common_shingles(docs), least_percent), "sets")
    nodes = stored(rows.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in ("n", "sketch", "short", "rare")]), "nodes")
    lists = stored(shared_lists(nodes.select(F.explode("rare").alias("shingle"), "id", "n"), "shingle", "id"), "lists")
    firsts, nodes = nodes.select("node", "id"), nodes.select("id", "n", "sketch", "short")
    fits = f"100 * least(n, other.n) >= {least_percent} * greatest(n, other.n)"
    links = nodes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)

    def placed(of: DataFrame, roots: DataFrame | None) -> DataFrame:
        return (of.withColumn("root", F.col("id")) if roots is None else
                of.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id")))

    roots, long_lists = None, lists.where(F.col("length") > LONG_LIST)
    for round_ in range(0 if long_lists.isEmpty() else ROUNDS):
        members = placed(long_lists, roots)
        leaders = members.groupBy("shingle").agg(
            F.min_by(F.struct("id", "n", "root"), F.xxhash64("id", "shingle", F.lit(round_))).alias("other"))
        pairs = (members.join(leaders, "shingle").where("root <> other.root").where(fits)
                 .select(F.col("other.id").alias("a"), F.col("id").alias("b")).distinct())
        nearest = _possible(pairs, nodes, least_percent).groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a"))
        links = stored(links.union(_linked(nearest, docs, least_percent)), "links")
        roots = stored(connected(links), "roots")
    members = placed(lists, roots).select(F.col("shingle").alias("key"), F.col("id").alias("node"), "root", F.lit(1).alias("count"))
    sets = nodes.select(F.col("id").alias("node"), F.col("n").alias("size"), F.col("n").cast("double").alias("weight"), "short")
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    found = listed_links(stored(needed_lists(members, sets), "needed"), sets, texts, least_percent / 100,
                         lambda some: similar_texts(some, least_percent))
    roots = connected(links.union(found))
    rows = rows.select("doc_id", F.col("n").alias("n_shingles"), "node")
    return (rows.where("n_shingles > 0").join(placed(firsts, roots), "node").select("doc_id", "n_shingles", F.col("root").alias("component_id"))
            .unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
