"""Similar texts that meet in an inverted list.

Lists with nearly the same members are merged. Members of a list carry a short sketch of their
set, and tasks compare them in blocks of arrays. Those that may be similar to another are compared
once more on their whole texts, in the same blocks. Only links that join two classes become rows,
so a large list of texts that are not quite similar costs some arithmetic and no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.storage import stored
from changelens.llm.text import text_sizes

SHORT_BITS = 512
CELL = 4096
CELL_ELEMENTS = 1 << 19
BLOCK_BYTES = 1 << 20
PAIRS = 1 << 17
SPARE = 0.05


def short_sketches(row: np.ndarray, hashes: np.ndarray, sets: int) -> pa.Array:
    """A sketch of one size for each of ``sets`` sets: each bit tells whether an odd number of
    the set's ``hashes`` falls on it. Two sets differ in as many elements as bits, at least."""
    at = row * SHORT_BITS + (hashes % np.uint64(SHORT_BITS)).astype(np.int64)
    bits = np.packbits((np.bincount(at, minlength=sets * SHORT_BITS) % 2).astype(bool))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(SHORT_BITS // 8), sets, [None, pa.py_buffer(bits)]).cast(pa.binary())


class _Members:
    """The members of some whole cells as arrays. ``start`` and ``length`` tell where the cell of each lies."""

    def __init__(self, rows: pa.RecordBatch):
        self.node, self.root, self.size, self.weight, self.asks, self.met, self.small = (
            rows.column(c).to_numpy(zero_copy_only=False) for c in ("node", "root", "size", "weight", "asks", "met", "small"))
        self.short = np.frombuffer(b"".join(rows.column("short").to_pylist()), np.uint64).reshape(len(self.node), -1)
        first = _cell_starts(rows)
        length = np.diff(np.append(first, len(self.node)))
        self.start, self.length = np.repeat(first, length), np.repeat(length, length)

    def possible(self, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (a, b) of the members of a cell that may be similar, in the order of a."""
        node, root, size, weight, short = self.node, self.root, self.size, self.weight, self.short
        asking = np.flatnonzero(self.asks)
        part = np.cumsum(self.length[asking]) // PAIRS
        for some in np.split(asking, np.flatnonzero(np.diff(part)) + 1):
            count = self.length[some]
            a = np.repeat(some, count)
            b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count - self.start[some], count)
            ok = (root[a] != root[b]) & self.met[b] & (~self.small[b] | (node[a] < node[b]))
            a, b = a[ok], b[ok]
            fits = [np.minimum(x[a], x[b]) >= least * np.maximum(x[a], x[b]) - 1e-6 for x in (size, weight)]
            a, b = a[fits[0] | fits[1]], b[fits[0] | fits[1]]
            odd, most = np.bitwise_count(short[a] ^ short[b]), (1 - least) / (1 + least)
            ok = ((odd.sum(axis=1, dtype=np.int64) <= most * (size[a] + size[b]) + 1e-6)
                  | (odd[:, :SHORT_BITS // 64].sum(axis=1, dtype=np.int64) <= most * (weight[a] + weight[b]) + 1e-6))
            yield a[ok], b[ok]

    def links(self, least: float, similar: Callable[[int, np.ndarray], np.ndarray]) -> pa.RecordBatch:
        """Pairs of similar nodes, as many as it takes to join the classes of each cell."""
        group, out = self.root.copy(), [np.zeros((2, 0), np.int64)]
        for some, others in self.possible(least):
            for rows in np.split(np.arange(len(some)), np.flatnonzero(np.diff(some)) + 1):
                if not len(rows):
                    continue
                a, b = int(some[rows[0]]), others[rows]
                b = b[group[b] != group[a]]
                if len(b):
                    b = b[similar(a, b)]
                joined, one = np.unique(group[b], return_index=True)
                if len(joined):
                    out.append(np.stack([np.full(len(one), self.node[a]), self.node[b[one]]]))
                    cell = group[self.start[a]:self.start[a] + self.length[a]]
                    cell[np.isin(cell, joined)] = group[a]
        a, b = np.concatenate(out, axis=1)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def _cell_starts(rows: pa.RecordBatch) -> np.ndarray:
    key, cell = (rows.column(c).to_numpy() for c in ("key", "cell"))
    return np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, which are ordered by cell, without a cut inside a cell."""
    held = None
    for batch in batches:
        if batch.num_rows:
            held = batch if held is None else pa.concat_batches([held, batch])
            whole = int(_cell_starts(held)[-1])
            if whole:
                yield held.slice(0, whole)
                held = held.slice(whole)
    if held is not None:
        yield held


def _cell_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole cells whose texts hold about BLOCK_BYTES; a larger cell stands alone."""
    for cells in _whole_cells(batches):
        first = np.append(_cell_starts(cells), cells.num_rows)
        ends = np.append(0, np.cumsum(text_sizes(cells.column("text")) + 128))[first]
        at = 0
        while at < len(first) - 1:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, side="right")) - 1)
            yield cells.slice(int(first[at]), int(first[stop] - first[at]))
            at = stop


def shared_lists(lists: DataFrame, key: str, by: str) -> DataFrame:
    """The rows of ``lists`` whose ``key`` occurs with several values of ``by``, with its number of rows."""
    same = Window.partitionBy(key)
    return (lists.select("*", F.min(by).over(same).alias("x"), F.max(by).over(same).alias("y"),
                         F.count(F.lit(1)).over(same).alias("length")).where("x <> y").drop("x", "y"))


def needed_lists(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``lists`` (key, node, root, count) in which similar nodes of different classes
    still meet, without the longest lists of each node.

    Each node must be listed by SPARE more of its rarest elements than it takes to meet a similar
    one. Similar nodes then share elements that make up SPARE of each, so each can leave its longest
    lists, as long as their elements make up less. A text that shares only a passage with
    others leaves all. ``sets`` holds node and weight; an element weighs its count at most.
    """
    met = stored(shared_lists(lists, "key", "root"), "lists")
    longest = Window.partitionBy("node").orderBy(F.desc("length"), "key").rowsBetween(Window.unboundedPreceding, 0)
    return (met.join(sets.select("node", "weight"), "node").withColumn("from_here", F.sum("count").over(longest))
            .where(F.col("from_here") >= SPARE * F.col("weight") - 1e-6).select("key", "node", "root"))


def merged_lists(lists: DataFrame) -> DataFrame:
    """The ``lists`` (key, node, root) that hold several classes; those with the same two outermost
    members, by a hash of the nodes, are one list.

    The lists of a group of near copies hold nearly the same nodes, which mostly share them.
    """
    hashed = lists.select("key", "node", "root", F.xxhash64("node").alias("h"))
    outer = (hashed.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high"), F.min("root").alias("x"), F.max("root").alias("y"))
             .where("x <> y").select("key", F.xxhash64("low", "high").alias("merged")))
    return hashed.join(outer, "key").select(F.col("merged").alias("key"), "node", "root").distinct()


def _dealt(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of merged ``lists`` with their sets, dealt and ordered by cell.

    The nodes of a list's largest class don't ask each other. A list of over CELL nodes or CELL_ELEMENTS
    elements is compared in cells: a part of those that ask with a part of all.
    """
    lists = stored(merged_lists(lists).join(sets.select("node", "size"), "node"), "merged")
    split = lists.groupBy("key").agg(F.mode("root").alias("largest"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("elements"))
    members = lists.join(split, "key").withColumn("small", F.col("root") != F.col("largest"))
    parts = f"CAST(ceil(greatest({{}} / {CELL}, {{}} / {CELL_ELEMENTS})) AS INT)"
    members = members.withColumn("columns", F.expr(parts.format("n", "elements")))
    asking = (members.where("columns > 1 AND small").groupBy("key").agg(F.count(F.lit(1)).alias("n_asking"), F.sum("size").alias("asking"))
              .select("key", F.expr(parts.format("n_asking", "asking")).alias("lines")))
    members = members.join(asking, "key", "left").withColumn("h", F.xxhash64("node"))
    members = members.selectExpr("key", "node", "root", "small", """inline(CASE
        WHEN columns <= 1 THEN array(struct(0L AS cell, small AS asks, true AS met))
        ELSE concat(
            transform(sequence(0, lines - 1), i -> struct(i * 1000000000L + pmod(h, columns) AS cell, false AS asks, true AS met)),
            transform(filter(sequence(0, columns - 1), j -> small),
                      j -> struct(pmod(h, lines) * 1000000000L + j AS cell, true AS asks, false AS met))) END)""")
    return (stored(members, "members").join(sets.select("node", "size", "weight", "short"), "node")
            .repartition("key", "cell").sortWithinPartitions("key", "cell"))


def listed_pairs(lists: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Distinct pairs (a < b) of nodes of different classes that share a key and may have a
    similarity of ``least``: a row for each, so a large list of such nodes has many.

    ``lists`` holds key, node and root (the node's class), ``sets`` node, size, weight and short:
    a sketch of its elements of full weight, and one of the others if there may be any. Nodes fit
    if their sizes or their weights do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            members = _Members(rows)
            for a, b in members.possible(least):
                pairs = np.sort(np.stack([members.node[a], members.node[b]], axis=1), axis=1)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return _dealt(lists, sets).mapInArrow(run, "a long, b long").distinct()


def listed_links(lists: DataFrame, sets: DataFrame, texts: DataFrame, least: float,
                 comparison: Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Pairs (a, b) of similar nodes that join all classes which ``listed_pairs`` would join if
    each of its pairs was compared. There are fewer of them than members of lists.

    ``texts`` holds node and text. ``comparison`` takes a column of texts and returns a function that
    tells which of the texts at some positions are similar to the one at another.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            kept = np.zeros(rows.num_rows, bool)
            for a, b in _Members(rows).possible(least):
                kept[a] = kept[b] = True
            yield rows.filter(pa.array(kept))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cell_blocks(batches):
            yield _Members(rows).links(least, comparison(rows.column("text")))

    dealt = _dealt(lists, sets)
    found = stored(dealt.mapInArrow(find, dealt.schema), "possible")
    # Written nodes have a known size: if they are few, texts outside them are never shuffled.
    texts = texts.select("node", "text").join(stored(found.select("node").distinct(), "nodes"), "node", "left_semi")
    return (found.join(texts, "node").repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(link, "a long, b long"))
