"""Hard negatives of labelled vectors: rows of another label almost as near as a positive.

Anchors and candidates meet in blocks. The exact integer products of a block come from
Strassen's multiplication, and each block keeps a short list of the best rows of every
anchor; such lists merge into that of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.storage import stored
from changelens.operators.joins import join_small

SCALE = 256
MOST_COMPONENT = 65_536.0
CANDIDATES, ANCHORS, TILE = 8192, 2048, 256
SMALL = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices of any shape, from seven products of their
    quarters; odd sides are padded with zeros."""
    m, k, n = *a.shape, b.shape[1]
    if min(m, k, n) <= SMALL:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` largest allowed scores of each row, or all if fewer;
    the smaller column comes first among equals."""
    row, column = np.nonzero(allowed)
    if len(row) > 4 * count * len(scores) and scores.shape[1] > count:
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        least = np.partition(masked, -count, axis=1)[:, -count]
        near = scores[row, column] >= least[row]
        row, column = row[near], column[near]
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled with zeros."""
    sizes = column.combine_chunks().value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.combine_chunks().flatten().to_numpy()
    return out


def _by_blocks(candidates: DataFrame, anchors: DataFrame, group: str, schema: str,
               pick: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """What ``pick`` takes from each tile of scores, for all anchors and candidates whose
    ``group`` is equal. Large groups are cut into blocks, and every two blocks meet in a task."""
    sizes = candidates.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / CANDIDATES).alias("cs"))
    sizes = stored(sizes.join(anchors.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / ANCHORS).alias("qs")), group), "block-counts")

    def dealt(df: DataFrame, own: str, others: str) -> DataFrame:
        return (join_small(df, sizes, [group]).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own + "s")))
                .withColumn(others, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others + "s") - 1))).drop("cs", "qs"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("vec_id")
            width = max(int(max(t["vector"].combine_chunks().value_lengths().to_numpy())) for t in (left, right))
            ids, labels, across = left["vec_id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], width).T
            for at in range(0, right.num_rows, TILE):
                tile = right.slice(at, TILE)
                found.append(pick(tile, ids, labels, strassen(_matrix(tile["vector"], width), across)))
        names = [part.split()[0] for part in schema.split(", ")]
        return pa.table({n: pa.array(np.concatenate([f[n] for f in found]) if found else [], pa.int64()) for n in names})

    keys = [group, "c", "q"]
    return dealt(candidates, "c", "q").groupBy(*keys).cogroup(dealt(anchors, "q", "c").groupBy(*keys)).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` holds vec_id, embedding and an integer label; ``anchors`` tells which rows are
    anchors. A score is the inner product of vectors whose components are floor(256 * x). The
    positives of an anchor are the ``positives`` best other rows of its label. For each of
    them, the result has the ``negatives`` best rows of other labels that score at least
    ``least_percent`` percent of the positive and no more than it. Equal scores are ordered by
    vec_id, and where fewer rows exist, all are taken.

    Rows with a null id, label, vector or component, or with a component that isn't finite or
    is 65,536 or more in size, take no part. Shorter vectors count as filled up with zeros. Of
    rows with the same vec_id, one takes part.
    """
    def fits(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST_COMPONENT)

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = (vectors.where(F.forall("embedding", fits) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"),
                    F.coalesce(anchors, F.lit(False)).alias("asks"), F.lit(0).alias("all")))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks", "all")).alias("r"))
                  .select("vec_id", "r.*"), "vectors")
    asked = stored(rows.where("asks"), "anchors")

    def take_positives(tile, ids, labels, scores):
        own = tile["vec_id"].to_numpy()
        row, column = best(scores, own[:, None] != ids[None, :], positives)
        return {"anchor_id": own[row], "positive_id": ids[column], "positive_score": scores[row, column]}

    def ranked(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = ranked(_by_blocks(rows, asked, "label", "anchor_id long, positive_id long, positive_score long", take_positives),
                  ["anchor_id"], "positive", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores"))

    def take_negatives(tile, ids, labels, scores):
        own, label = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
        known = tile["ids"].combine_chunks()
        sizes, out = known.value_lengths().to_numpy(), []
        first = np.cumsum(sizes) - sizes
        known, limits = known.flatten().to_numpy(), tile["scores"].combine_chunks().flatten().to_numpy()
        others = label[:, None] != labels[None, :]
        for k in range(positives):
            have = np.flatnonzero(sizes > k)
            most = limits[first[have] + k]
            least = most // 100 * least_percent - (-(most % 100) * least_percent) // 100
            some = scores[have]
            row, column = best(some, others[have] & (some >= least[:, None]) & (some <= most[:, None]), negatives)
            out.append((own[have][row], known[first[have] + k][row], ids[column], most[row], some[row, column]))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return dict(zip(names, map(np.concatenate, zip(*out))))

    found = _by_blocks(rows, stored(asked.join(near, "vec_id"), "anchors"), "all",
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                       take_negatives)
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
