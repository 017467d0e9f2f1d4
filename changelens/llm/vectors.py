"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into balanced partitions, and a small classifier
learns to tell from a vector which partition its neighbours are in. It files every vector
under its most probable partition, and a query looks into several of them. How many is
measured on the sample, so that it finds the wanted share of the true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.storage import stored

SAMPLE_ROWS = 6000
ROWS_PER_PARTITION = 4000
MOST_PARTITIONS = 256
CANDIDATES, QUERIES = 8192, 2048
RECALL = 0.97


def usable(vector: str) -> Column:
    """Vectors that are not null or zero and hold neither null nor non-finite components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Router:
    """``weights`` give each partition's log-odds; a query looks into ``probes`` of them."""

    weights: np.ndarray
    probes: int

    def partitions(self, x: np.ndarray, count: int) -> np.ndarray:
        odds = np.concatenate([x, np.ones((len(x), 1))], axis=1) @ self.weights
        return np.argsort(-odds, axis=1, kind="stable")[:, :count]


def balanced_partitions(neighbours: np.ndarray, x: np.ndarray, count: int, rng, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into ``count`` partitions of about equal size: nodes move to where
    most of their neighbours are, the surest first, until a partition is full."""
    n = len(x)
    part = np.argmax(x @ x[rng.choice(n, count, replace=False)].T, axis=1)
    room = int(np.ceil(1.1 * n / count))
    for _ in range(rounds):
        votes = np.zeros((n, count))
        np.add.at(votes, (np.repeat(np.arange(n), neighbours.shape[1]), part[neighbours].ravel()), 1)
        votes[np.arange(n), part] += 0.5
        choice, left = np.argsort(-votes, axis=1, kind="stable"), np.full(count, room)
        for i in np.argsort(-votes.max(axis=1), kind="stable"):
            for p in choice[i]:
                if left[p]:
                    part[i], left[p] = p, left[p] - 1
                    break
    return part


def sample_neighbours(x: np.ndarray, near: int, block: int = 500) -> np.ndarray:
    """The ``near`` largest inner products of each row of ``x`` with the others, a block of
    rows at a time, as all of them at once would fill the driver's memory."""
    found = []
    for at in range(0, len(x), block):
        scores = -(x[at:at + block] @ x.T)
        own = np.arange(len(scores))
        scores[own, at + own] = np.inf
        found.append(np.argpartition(scores, near - 1, axis=1)[:, :near].copy())
    return np.concatenate(found)


def learn_router(x: np.ndarray, count: int, near: int = 20, recall: float = RECALL, seed: int = 1) -> Router:
    """Partitions, classifier and number of probes from a sample of vectors."""
    rng = np.random.default_rng(seed)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    if count < 2 or len(x) <= max(near, count):
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    neighbours = sample_neighbours(x, near)
    part = balanced_partitions(neighbours, unit, count, rng)
    # The classifier aims at the partitions of a vector's neighbours, not only at its own.
    aim = np.zeros((len(x), count))
    np.add.at(aim, (np.repeat(np.arange(len(x)), near), part[neighbours].ravel()), 1 / near)
    inputs, w = np.concatenate([unit, np.ones((len(x), 1))], axis=1), np.zeros((x.shape[1] + 1, count))
    for step in range(200):
        z = inputs @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        w += 20 / (1 + step / 50) * inputs.T @ (aim - p / p.sum(axis=1, keepdims=True)) / len(x)
    w[:-1] /= np.linalg.norm(x, axis=1).mean()
    router = Router(w, count)
    order = router.partitions(x, count)
    place = np.argsort(order, axis=1)  # how early each query looks into each partition
    asked = rng.choice(len(x), min(1000, len(x)), replace=False)
    needed = place[asked[:, None], order[neighbours[asked], 0]]
    found = [(needed < m).mean() for m in range(1, count + 1)]
    router.probes = 1 + int(np.argmax(np.array(found) >= recall))
    return router


def nearest(vectors: DataFrame, queries: Column, near: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score: the ``near`` largest inner products of each query.

    ``vectors`` holds vec_id and embedding; rows for which ``queries`` holds are searched
    for among all others. Unusable vectors (see ``usable``) and those of another length than
    most take no part. The index is learned from at most ``sample_rows`` vectors and holds
    all. Equal scores go to the smaller vec_id. Queries and candidates meet in blocks of
    bounded size, so no partition has to fit into one task.
    """
    rows = vectors.where(usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull())
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toPandas()["embedding"]
    size = int(sample.map(len).mode()[0]) if len(sample) else 0
    x = np.stack([v for v in sample if len(v) == size]) if size else np.ones((1, 1))
    total = rows.count()
    router = learn_router(x, min(MOST_PARTITIONS, total // ROWS_PER_PARTITION + 1, len(x) // 20 + 1), near)

    @F.pandas_udf("int")
    def home(embedding: pd.Series) -> pd.Series:
        return pd.Series(router.partitions(np.stack(embedding.to_list()), 1)[:, 0])

    placed = stored(rows.where(F.size("embedding") == size).withColumn("part", home("embedding")), "vectors")
    count = router.weights.shape[1]
    held = np.zeros(count, np.int64)
    for r in placed.groupBy("part").count().collect():
        held[r["part"]] = r["count"]

    @F.pandas_udf("array<int>")
    def probed(embedding: pd.Series) -> pd.Series:
        order = router.partitions(np.stack(embedding.to_list()), count)
        # Further partitions are looked into while those so far hold too few others.
        short = (np.cumsum(held[order], axis=1) <= near).sum(axis=1) + 1
        return pd.Series([line[:max(router.probes, n)] for line, n in zip(order, short)])

    asking = stored(placed.where("asks").withColumn("part", F.explode(probed("embedding"))), "queries")
    sizes = {p: (int(n), 0) for p, n in enumerate(held)}
    for r in asking.groupBy("part").count().collect():
        sizes[r["part"]] = sizes[r["part"]][0], r["count"]
    c_blocks = F.array(*[F.lit(-(-sizes.get(p, (1, 1))[0] // CANDIDATES) or 1) for p in range(count)])
    q_blocks = F.array(*[F.lit(-(-sizes.get(p, (1, 1))[1] // QUERIES) or 1) for p in range(count)])

    def spread(df: DataFrame, own: Column, others: Column, names: tuple[str, str]) -> DataFrame:
        return (df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.get(own, "part")).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.get(others, "part") - 1)))
                .select("part", "c", "q", "vec_id", "embedding"))

    stored_rows = spread(placed, c_blocks, q_blocks, ("c", "q"))
    asked = spread(asking, q_blocks, c_blocks, ("q", "c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            y, q = (np.array(t["embedding"].combine_chunks().flatten()).reshape(-1, size) for t in (left, right))
            for at in range(0, len(q), 256):
                scores = q[at:at + 256] @ y.T
                scores[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
                k = min(near, len(ids))
                least = np.partition(scores, -k, axis=1)[:, -k]
                for i, line in enumerate(scores):
                    some = np.flatnonzero((line >= least[i] - 1e-9 * abs(least[i])) & (line > -np.inf))
                    exact = (y[some] * q[at + i]).sum(axis=1)
                    best = np.lexsort((ids[some], -exact))[:near]
                    out["query_id"].append(np.full(len(best), query_ids[at + i]))
                    out["vec_id"].append(ids[some][best])
                    out["score"].append(exact[best])
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in out.items()})

    found = (stored_rows.groupBy("part", "c", "q").cogroup(asked.groupBy("part", "c", "q"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= near)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector of ``embeddings``."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
