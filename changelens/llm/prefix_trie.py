"""Shared openings of conversations as a trie, with totals for every subtree.

Conversations that start with the same turns share the nodes of these turns. Totals over
subtrees are found by centroid decomposition: each part of the trie is split at the node
whose removal halves it, the total below that node is added to the nodes on the path from
it to the part's top, and the pieces are treated alike. The number of passes therefore
grows with the logarithm of the trie's size, however deep or lopsided it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.storage import stored
from changelens.operators.joins import join_small

CHUNK_TURNS = 4096
PART_NODES = 5000
TASK_NODES = 20_000
ROOT = "0" * 32
_START = -(1 << 63)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), role and text of every turn of ``turns``.

    Turns are ordered by ``turn``, null first, then by role and text. Null roles and texts
    are empty. A very long conversation is numbered in chunks of its turn numbers.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("chunk", F.coalesce(F.shiftright("turn", 12), F.lit(_START)))
    order = Window.partitionBy("conv_id", "chunk").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("conv_id", "chunk").agg(F.max("place").alias("n"))
              .select("conv_id", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    return rows.join(chunks, ["conv_id", "chunk"]).select(
        "conv_id", (F.col("earlier") + F.col("place")).alias("depth"), "role", "text")


def _key(a: Column, b: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def _paths(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and node that it passes, the root included: conv_id,
    depth, node, parent, chars (of the last text) and left (turns that follow).

    A node is named by the combined 128-bit hash of its turns and their places.
    """
    marks = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (11, 23)]
    turns = numbered.select("conv_id", "depth", F.length("text").cast("long").alias("chars"),
                            *[m.alias(f"m{i}") for i, m in enumerate(marks)],
                            F.floor((F.col("depth") - 1) / CHUNK_TURNS).alias("chunk"))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    chunks = turns.groupBy("conv_id", "chunk").agg(
        F.bit_xor("m0").alias("x0"), F.bit_xor("m1").alias("x1"), F.max("depth").alias("last"))
    chunks = chunks.select("conv_id", "chunk", F.max("last").over(whole).alias("turns"),
                           *[F.coalesce(F.bit_xor(f"x{i}").over(before), F.lit(0)).alias(f"c{i}") for i in (0, 1)])
    sums = [F.bit_xor(f"m{i}").over(so_far).alias(f"s{i}") for i in (0, 1)]
    here = [F.col(f"s{i}").bitwiseXOR(F.col(f"c{i}")) for i in (0, 1)]
    rows = turns.select("*", *sums).join(chunks, ["conv_id", "chunk"]).select(
        "conv_id", "depth", _key(*here).alias("node"),
        F.when(F.col("depth") == 1, ROOT).otherwise(
            _key(*[h.bitwiseXOR(F.col(f"m{i}")) for i, h in enumerate(here)])).alias("parent"),
        "chars", (F.col("turns") - F.col("depth")).alias("left"))
    lengths = chunks.where("chunk = 0").select("conv_id", "turns")
    roots = conversations.select(F.col("conv_id").cast("long")).distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("chars"),
        F.coalesce("turns", F.lit(0)).alias("left"))
    return rows.unionByName(roots)


def _id_digests(ends: DataFrame) -> DataFrame:
    """node and ids_sha256: SHA-256 of the node's conv_ids in rising order, joined by commas.

    The hash must run along all ids of a node in one task. They come to it as blocks of text
    that hold up to 8,192 ids, one after the other, so its memory doesn't grow with their number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done: tuple[list, list] = [], []
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if now == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done[0].append(node), done[1].append(digest.hexdigest())
                node, digest = now, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(x, pa.string()) for x in done], ["node", "ids_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ids_sha256"])

    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy("node", F.shiftright("conv_id", 13).alias("block")).agg(F.array_join(ids, ",").alias("ids"))
    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(run, "node string, ids_sha256 string"))


def decompose(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Totals of ``values`` (a row for each node) over the subtrees of a forest.

    ``parent`` is the position of a node's parent, or -1. ``weight`` is the sum of positive
    weights below a node, itself included.
    """
    total, weight = np.zeros_like(values), weight.copy()
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    part = np.arange(len(parent))
    for level in levels:
        inner = level[parent[level] >= 0]
        part[inner] = part[parent[inner]]
    alive = np.ones(len(parent), bool)
    while alive.any():
        path = np.flatnonzero(alive & (2 * weight > weight[part]))
        least = np.full(len(parent), np.iinfo(np.int64).max)
        np.minimum.at(least, part[path], weight[path])
        centres = path[weight[path] == least[part[path]]]
        centre = np.full(len(parent), -1)
        centre[part[centres]] = centres
        piece = part.copy()  # what lies below a centre is split among its children
        for level in levels:
            level = level[alive[level] & (parent[level] >= 0)]
            up = parent[level]
            top = up == centre[part[level]]
            piece[level[top]] = level[top]
            inner = level[~top & alive[up] & (part[up] == part[level])]
            piece[inner] = piece[parent[inner]]
        below = alive & (piece != part)
        below[centres] = True
        sums = np.zeros_like(values)
        np.add.at(sums, part[below], values[below])
        total[path] += sums[part[path]]
        weight[path] -= np.where(path == centre[part[path]], 0, weight[centre[part[path]]])
        alive[centres], part = False, piece
    return total


def _finish(nodes: DataFrame, names: list[str], task_nodes: int) -> DataFrame:
    """Decompose parts that are small enough for a task, many of them at once."""
    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_pylist()
        part = table.column("part").to_pylist()
        at = {key: i for i, key in enumerate(zip(part, node))}
        parent = np.array([at.get(key, -1) for key in zip(part, table.column("parent").to_pylist())], np.int64)
        values = np.stack([table.column(n).to_numpy() for n in names], axis=1)
        total = decompose(parent, table.column("depth").to_numpy(), table.column("weight").to_numpy(), values)
        return pa.table({"node": table.column("node"), **{
            n: total[:, i] + table.column(f"sum_{n}").to_numpy() for i, n in enumerate(names)}})

    tasks = max(1, -(-nodes.count() // task_nodes))
    return (nodes.groupBy(F.pmod(F.xxhash64("part"), F.lit(tasks)))
            .applyInArrow(run, "node string, " + ", ".join(f"{n} long" for n in names)))


def subtree_totals(tree: DataFrame, paths: DataFrame, names: list[str],
                   part_nodes: int = PART_NODES, task_nodes: int = TASK_NODES) -> DataFrame:
    """node and the totals of the columns ``names`` over each subtree, its top included.

    ``tree`` holds node, parent, depth, conv_id (a conversation that passes the node) and
    weight (rows of ``paths`` at and below the node). The nodes of a part that weigh more
    than half of it are the path from its centroid to its top. Parts of at most
    ``part_nodes`` nodes are finished within tasks.
    """
    nodes = tree.select("node", "parent", "depth", "conv_id", "weight", F.lit(ROOT).alias("part"), *names,
                        *[F.lit(0).cast("long").alias(f"sum_{n}") for n in names])
    small, split = [], []
    while True:
        parts = stored(nodes.groupBy("part").agg(F.count(F.lit(1)).alias("nodes"), F.max("weight").alias("whole"))
                       .where(F.col("nodes") > part_nodes).select("part", "whole"), "trie-parts")
        nodes = join_small(nodes, parts, ["part"], "left")
        small.append(nodes.where("whole IS NULL").drop("whole"))
        if parts.isEmpty():
            break
        nodes = nodes.where("whole IS NOT NULL")
        path = 2 * F.col("weight") > F.col("whole")
        centres = stored(nodes.where(path).groupBy("part").agg(
            F.min_by(F.struct("node", "depth", "weight"), "weight").alias("centre")), "trie-centres")
        # Below a centroid, a node belongs to the child through which its conversation passes.
        below = join_small(paths.select("conv_id", F.col("node").alias("child"), F.col("parent").alias("up")),
                           centres.select(F.col("centre.node").alias("up")), ["up"])
        nodes = join_small(nodes, centres, ["part"]).withColumn("up", F.col("centre.node"))
        nodes = stored(nodes.join(below, ["conv_id", "up"], "left")
                       .withColumn("child", F.when(F.col("depth") > F.col("centre.depth"), F.col("child"))), "trie")
        is_centre = F.col("node") == F.col("centre.node")
        sums = stored(nodes.where(is_centre | F.col("child").isNotNull()).groupBy("part").agg(
            *[F.sum(n).alias(f"add_{n}") for n in names]), "trie-sums")
        nodes = join_small(nodes, sums, ["part"]).select(
            "node", "parent", "depth", "conv_id",
            F.when(path, F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")).alias("weight"),
            F.coalesce("child", "part").alias("part"), *names,
            *[(F.col(f"sum_{n}") + F.when(path, F.col(f"add_{n}")).otherwise(0)).alias(f"sum_{n}") for n in names],
            is_centre.alias("is_centre"))
        nodes = stored(nodes, "trie")
        split.append(nodes.where("is_centre").select("node", *[F.col(f"sum_{n}").alias(n) for n in names]))
        nodes = nodes.where("NOT is_centre").drop("is_centre")
    return reduce(DataFrame.unionByName, split, _finish(stored(reduce(DataFrame.unionByName, small), "trie"), names, task_nodes))


def opening_trie(numbered: DataFrame, conversations: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """Every distinct opening of the conversations, the empty one at the root included.

    ``numbered`` holds conv_id, depth, role and text, as ``numbered_turns`` returns them;
    ``conversations`` names every conversation by its conv_id, also those without turns. A
    node stands for the first ``depth`` turns of its members. Columns: conv_id (its smallest
    member), depth, parent_conv_id (the parent's smallest member, null at the root), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree), saved_tokens
    (characters that sharing saves in its subtree: each text counts once less than it has
    members) and ends_sha256 (SHA-256 of the conv_ids that end here, in rising order, joined
    by commas). Without conversations there are no rows.
    """
    paths = stored(_paths(numbered, conversations), "trie-paths")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("left") + 1).alias("weight")), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    tree = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = stored(tree.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")), "trie")
    totals = subtree_totals(tree, paths, ["n_leaves", "saved_tokens"], part_nodes)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.drop("n_leaves", "saved_tokens").join(totals, "node")
            .join(_id_digests(paths.where("left = 0")), "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
