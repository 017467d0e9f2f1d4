"""Counts of common hashes over a stream of texts."""

from __future__ import annotations

import tracemalloc

import numpy as np

from changelens.llm.text import often_met


def test_common_hashes_are_counted_in_little_memory():
    """Made-up texts of 300 hashes; hash k of the common ones is in every (k + 2)th text."""
    rng = np.random.default_rng(5)
    slack, texts, common = 0.0003, 12_000, np.arange(1, 40, dtype=np.uint64)

    def stream():
        for first in range(0, texts, 500):
            of = [common[i % (np.arange(39) + 2) == 0] for i in range(first, first + 500)]
            yield np.concatenate([*of, rng.integers(1000, 1 << 62, 300 * 500).astype(np.uint64)]), 500

    tracemalloc.start()
    keys, counts, seen = often_met(stream(), slack)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    true = np.array([-(-texts // (k + 2)) for k in range(39)])
    assert seen == texts and np.array_equal(keys[:39], common) and (np.diff(keys.astype(float)) >= 0).all()
    assert (counts[:39] <= true).all() and (counts[:39] >= true - slack * texts - 1e-6).all()
    assert peak < 48 << 20


def test_no_texts():
    assert [len(x) for x in often_met(iter([]), 0.1)[:2]] == [0, 0]
