"""Chunked ordered operators against brute-force Python, with chunk widths small enough
that every group spans many chunks. Inputs are small rows built here, odd ones included
(duplicate times, single-row groups, negative values)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changelens.operators import ordered, quantiles, ranking
from changelens.operators.windows import multi_grain_counts


def _rows(seed, n=400, groups=3, spread=5000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c"][:groups])
        out.append((g, i, rnd.randint(-spread, spread)))
    out.append(("solo", 0, 7))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
def test_prefix_extreme(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r.g, r.o): r.m for r in
           ordered.prefix_extreme(df, ["g"], "o", "v", "m", width, kind="max").collect()}
    for g, o, _ in rows:
        before = [v for gg, oo, v in rows if gg == g and oo < o]
        assert got[(g, o)] == (max(before) if before else None)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("width", [1, 13, 10_000])
@pytest.mark.parametrize("direction", ["prev", "next"])
def test_neighbour(spark, seed, width, direction):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r.g, r.o): r[f"{direction}_v"] for r in
           ordered.neighbour(df, ["g"], "o", ["v"], width, direction=direction).collect()}
    for g, o, _ in rows:
        same = sorted((oo, v) for gg, oo, v in rows if gg == g)
        idx = [oo for oo, _ in same].index(o)
        j = idx - 1 if direction == "prev" else idx + 1
        want = same[j][1] if 0 <= j < len(same) else None
        assert got[(g, o)] == want


def test_neighbours_meet_without_a_join(spark, capsys):
    """A join would move all rows again for every chunk, most of which hold one row of a group."""
    df = spark.createDataFrame(_rows(4), "g string, o long, v long")
    ordered.neighbour(df, ["g"], "o", ["v"], 13).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan


@pytest.mark.parametrize("width", [1, 9, 1000])
def test_prefix_sum(spark, width):
    rows = [("a", i, i % 5) for i in range(200)] + [("b", -3, 2), ("b", 40, 1)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r.g, r.o): r.s for r in ordered.prefix_sum(df, ["g"], "o", "v", "s", width).collect()}
    for g, o, _ in rows:
        assert got[(g, o)] == sum(v for gg, oo, v in rows if gg == g and oo <= o)


def _brute_sessions(points, gap):
    out = {}
    for g in {p[0] for p in points}:
        ts = sorted(t for gg, t in points if gg == g)
        cur = [ts[0], ts[0], 1]
        for t in ts[1:]:
            if t - cur[1] <= gap:
                cur[1], cur[2] = t, cur[2] + 1
            else:
                out.setdefault(g, []).append(tuple(cur))
                cur = [t, t, 1]
        out.setdefault(g, []).append(tuple(cur))
    return {(g, s, e, n) for g, lst in out.items() for s, e, n in lst}


@pytest.mark.parametrize("width", [1, 10, 1000])
def test_nearest_rank_percentiles(spark, width):
    rnd = random.Random(11)
    rows = [("a", rnd.randint(-50, 500)) for _ in range(333)] + [("b", 5)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in quantiles.nearest_rank_percentiles(
        df, ["g"], "v", [("p50", 0.5), ("p99", 0.99)], chunk_width=width).collect()}
    for g in ("a", "b"):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g].n == n
        assert got[g].p50 == vals[-(-50 * n // 100) - 1]
        assert got[g].p99 == vals[-(-99 * n // 100) - 1]


def test_top_k_spread_equals_plain(spark):
    rnd = random.Random(3)
    rows = [("t", f"k{rnd.randint(0, 300)}", rnd.randint(1, 9)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, key string, n long").groupBy("g", "key") \
        .agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("key")]
    a = ranking.top_k(df, ["g"], order, 5, spread_by="key", spread=16).collect()
    b = ranking.top_k(df, ["g"], order, 5).collect()
    assert sorted(a) == sorted(b) and len(a) == 5


def test_multi_grain_rollup_equals_direct(spark):
    rnd = random.Random(5)
    rows = [("d", rnd.randint(0, 40 * 86_400_000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "database string, ts_ms long")
    sizes = [10_000, 3_600_000, 86_400_000, 7 * 86_400_000, 30 * 86_400_000]
    got = multi_grain_counts(df, ["database"], sizes).collect()
    for size in sizes:
        want = {}
        for _, t in rows:
            s = t - t % size
            want[s] = want.get(s, 0) + 1
        assert {r.start_ms: r["count"] for r in got if r.size_ms == size} == want
