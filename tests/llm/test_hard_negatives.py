"""Hard negative mining against a plain computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, c string"


def test_strassen_is_exact_for_any_shape():
    rng = np.random.default_rng(1)
    for m, k, n in ((1, 1, 1), (33, 35, 70), (129, 64, 67), (40, 200, 41), (100, 3, 100)):
        a, b = rng.integers(-10**8, 10**8, (m, k)), rng.integers(-10**8, 10**8, (k, n))
        assert (hn.strassen(a, b) == a @ b).all()


def _rows() -> list[tuple]:
    """Made-up vectors: clusters, many equal ones, zero, short, null and infinite ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 40))
    rows = [(i, (centres[i % 4] + 0.4 * rng.normal(size=40)).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(1000 + i, [0.5] * 40, i % 2) for i in range(60)]
    rows += [(2000, [0.0] * 40, 1), (2010, [1.0, -1.0], 0), (2020, [], 0), (2030, None, 1), (2040, [1.0, None], 1),
             (2050, [float("nan")] * 40, 1), (2060, [float("inf")] * 40, 1), (2070, [1.0] * 40, None), (None, [1.0] * 40, 1),
             (2080, [2.0] * 40, 77)]
    return [(*r, "x", None) for r in rows + rows[:12]]


def _plain(rows: list[tuple]) -> list[tuple]:
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows if i is not None and label is not None
             and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (i for i in known if i % 10 == 0):
        label, q = known[anchor]
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, (_, v) in known.items() if i != anchor)
        for p, positive in [s for s in scores if known[s[1]][0] == label][:5]:
            fits = [(s, i) for s, i in scores if known[i][0] != label and -80 * p <= -100 * s <= -100 * p][:5]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 8192])
def test_negatives_equal_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "CANDIDATES", block)
    monkeypatch.setattr(hn, "ANCHORS", block)
    rows = _rows()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == _plain(rows)


def test_no_vectors_have_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
