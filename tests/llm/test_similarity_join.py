"""The shingle similarity join against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from changelens.llm import similarity_join as sj

SCHEMA = "doc_id long, text string, n string, node string, id string"


def _documents() -> list[tuple]:
    """Made-up documents: a large group of near copies, chains of edits, copies in another case,
    a passage that many share, short, empty, null and very long ones."""
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(500)])
    base, passage = rng.choice(words, 120), rng.choice(words, 60)
    texts: list = [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(40)]
    for _ in range(90):
        copy = base.copy()
        copy[rng.integers(0, 120, rng.integers(0, 4))] = "edited"
        texts.append(" ".join(copy))
    chain = rng.choice(words, 150)
    for i in range(8):
        chain = chain.copy()
        chain[i * 15:i * 15 + 3] = f"step{i}"
        texts.append("\t".join(chain))
    texts += [" ".join([*passage, *rng.choice(words, 12)]) for _ in range(30)]
    long = rng.choice(words, 30_000)
    texts += [" ".join(long), " ".join([*long[:29_000], "end"]), texts[0].upper(), "a b c", "A  b\nc", "a b", None, "", " \n",
              None, "\x01 b c d e", "b c d e", "Ä b c d e", "ä b c d e", "a b c d e"]
    return [(7 * i - 100, t, "x", None, "y") for i, t in enumerate(texts)]


def _plain(rows: list[tuple]) -> list[tuple]:
    low = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(low))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low_root, high_root = sorted((root[a], root[b]))
                root = {i: low_root if r == high_root else r for i, r in root.items()}
    return sorted((i, len(s), root[i]) for i, s in sets.items())


@pytest.mark.parametrize("long_list", [4, 64, 1000])
def test_components_equal_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(sj, "LONG_LIST", long_list)
    rows = _documents()
    got = sj.similar_components(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(tuple(r) for r in got) == _plain(rows)


def test_no_documents_have_no_components(spark):
    assert sj.similar_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_finds_every_set_that_shares_enough():
    rng = np.random.default_rng(6)
    for least in (1, 5, 20, 38):
        sets = [np.unique(rng.integers(0, 60, rng.integers(1, 80))).astype(np.uint64) for _ in range(50)]
        query = np.unique(rng.integers(0, 60, 90)).astype(np.uint64)
        found, shared = sj.divide_skip(query, np.append(0, np.cumsum([len(s) for s in sets])), np.concatenate(sets), least)
        want = {i: n for i, s in enumerate(sets) if (n := len(np.intersect1d(s, query))) >= least}
        assert dict(zip(found.tolist(), shared.tolist())) == want
