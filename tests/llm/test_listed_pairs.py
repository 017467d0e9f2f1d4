"""Pairs from inverted lists against a comparison of all members."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from changelens.llm import listed_pairs as lp
from changelens.llm import near_duplicates as nd


@pytest.mark.parametrize("cell", [7, 4096])
def test_lists_give_the_pairs_that_sketches_allow(spark, monkeypatch, cell):
    monkeypatch.setattr(lp, "CELL", cell)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 60).astype(np.uint64)
    # Some sets are near the others, most are just too far from each other.
    sets = [np.unique(np.append(base[rng.permutation(60)[:60 - k]], rng.integers(0, 1 << 62, k).astype(np.uint64)))
            for k in (1 if i % 5 == 0 else 14 for i in range(60))]
    row = np.repeat(np.arange(60), [len(s) for s in sets])
    short = lp.short_sketches(row, np.concatenate(sets), 60).to_pylist()
    root = [0 if i < 25 else i for i in range(60)]
    about = spark.createDataFrame([(i, len(s), float(len(s)), bytearray(b)) for i, (s, b) in enumerate(zip(sets, short))],
                                  "node long, size long, weight double, short binary")
    lists = [(k, i, root[i]) for k in range(3) for i in range(k, 60)] + [(9, 1, 0), (9, 2, 0)]
    got = [tuple(r) for r in lp.listed_pairs(spark.createDataFrame(lists, "key long, node long, root long"), about, 0.8).collect()]

    def apart(a, b):
        return (int.from_bytes(short[a], "little") ^ int.from_bytes(short[b], "little")).bit_count()

    want = {(a, b) for a in range(60) for b in range(a + 1, 60) if root[a] != root[b]
            and apart(a, b) <= 0.2 / 1.8 * (len(sets[a]) + len(sets[b])) + 1e-6}
    assert set(got) == want and len(got) == len(want)
    similar = {(a, b) for a in range(60) for b in range(a + 1, 60) if root[a] != root[b]
               and len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= want and len(want) < 60 * 59 / 4


def test_texts_that_share_a_passage_leave_its_lists(spark):
    """Made-up sets of 300 elements: most share only a passage of 40, some are similar."""
    rng = np.random.default_rng(8)
    passage = rng.integers(0, 1 << 62, 40)
    sets = [np.unique(np.append(passage, rng.integers(0, 1 << 62, 260))) for _ in range(60)]
    for i in range(0, 10, 2):  # the next set with up to 32 other elements
        sets[i + 1] = np.unique(np.append(rng.permutation(sets[i])[:299 - 8 * (i // 2)], rng.integers(0, 1 << 62, 1 + 8 * (i // 2))))
    similar = {(a, b) for a in range(60) for b in range(a + 1, 60)
               if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    listed = [(int(k), i, i, 1) for i, s in enumerate(sets) for k in s[:int((0.2 + lp.SPARE) * len(s)) + 1]]
    about = spark.createDataFrame([(i, float(len(s))) for i, s in enumerate(sets)], "node long, weight double")
    rows = lp.needed_lists(spark.createDataFrame(listed, "key long, node long, root long, count int"), about).collect()
    lists: dict = {}
    for key, node, _ in rows:
        lists.setdefault(key, []).append(node)
    met = {(a, b) for nodes in lists.values() for a in nodes for b in nodes if a < b}
    assert len(similar) == 5 and similar <= met and len(met) < 10


def test_common_elements_have_a_sketch_of_their_own(spark):
    """Made-up sets of 15 elements of full weight and 185 that weigh 0.1."""
    rng = np.random.default_rng(9)
    heavy, light = (rng.integers(0, 1 << 62, (12, n)).astype(np.uint64) for n in (15, 185))
    heavy[1], light[3] = heavy[0], light[2]
    short = zip(*(lp.short_sketches(np.repeat(np.arange(12), x.shape[1]), x.ravel(), 12).to_pylist() for x in (heavy, light)))
    about = spark.createDataFrame([(i, 200, 33.5, bytearray(a + b)) for i, (a, b) in enumerate(short)],
                                  "node long, size long, weight double, short binary")
    lists = spark.createDataFrame([(1, i, i) for i in range(12)], "key long, node long, root long")
    assert sorted(tuple(r) for r in lp.listed_pairs(lists, about, 0.8).collect()) == [(0, 1), (2, 3)]


@pytest.mark.parametrize("cell", [7, 4096])
def test_a_crowd_of_texts_that_are_not_quite_similar_makes_few_rows(spark, monkeypatch, cell):
    """Made-up texts: a group that is just not similar enough, and some copies with small edits."""
    monkeypatch.setattr(lp, "CELL", cell)
    rng = np.random.default_rng(5)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(60):
        words = list(base)
        for at in rng.choice(40, 1 if i % 6 == 0 else 4, replace=False):
            words[5 * at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    about = nd.describe(spark.createDataFrame(list(enumerate(texts)), "node long, text string"), nd.Rarity(), 0.8)
    lists = spark.createDataFrame([(k, i, i) for k in range(5) for i in range(60)], "key long, node long, root long")
    column = pa.array(texts)
    similar = nd.similar_texts(column, nd.Rarity(), 0.8)
    everyone = np.arange(60)
    want = list(everyone)
    for a in range(60):
        alike = similar(a, everyone)
        assert alike.tolist() == (nd.similarity(pa.array([texts[a]] * 60), column, nd.Rarity()) >= 0.8).tolist()
        joined = {want[b] for b in np.flatnonzero(alike)}
        want = [min(joined) if r in joined else r for r in want]
    links = lp.listed_links(lists, about, spark.createDataFrame(list(enumerate(texts)), "node long, text string"), 0.8,
                            lambda some: nd.similar_texts(some, nd.Rarity(), 0.8)).collect()
    got = list(everyone)
    for a, b in links:
        assert similar(a, np.array([b])).all()
        joined = {got[a], got[b]}
        got = [min(joined) if r in joined else r for r in got]
    assert got == want and 1 < len(set(want)) < 60
    possible = lp.listed_pairs(lists, about, 0.8).count()
    assert len(links) < possible and (cell == 7 or len(links) == 60 - len(set(want)))
