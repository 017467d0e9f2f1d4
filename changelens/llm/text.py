"""Words of Arrow text columns as 64-bit hashes, computed on the column's bytes.

Nothing here makes a Python object per word: word borders, hashes and shingles are NumPy
arrays over a block of texts, so a task's memory depends on the block size alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
TABLE_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_sizes(texts: pa.Array) -> np.ndarray:
    """The bytes of each text; null texts have none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def blocks(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch whose texts hold about ``max_bytes``; a longer
    text stands alone, whole."""
    ends, start = np.cumsum(text_sizes(batch.column(column)), dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    texts = pa.concat_arrays([texts])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, kept within a process and never sent."""

    def __init__(self):
        self.tables = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) >= n:
            return self.tables
        size, out = -(-n // TABLE_STEP) * TABLE_STEP, []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            out.append(np.multiply.accumulate(table))
        if size <= 4 * BLOCK_BYTES:  # an unusually long text does not keep its tables
            self.tables = tuple(out)
        return out[0], out[1]


_power_tables = _Powers()


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``, equal for equal bytes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte ranges of the words between white space, and for each
    text the position of its first word in them (one more entry closes the last text)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data > 32
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, count) of the distinct runs of ``words`` lower-cased words of each text,
    ordered by row. A shorter text is one run; a text without words has none."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_ranges(data, offsets)
    hashes = np.append(range_hashes(data, starts, ends), np.zeros(words, np.uint64))
    n = np.diff(first)
    runs = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[row]
    total = np.zeros(len(row), np.uint64)
    for k in range(words):
        word = np.where(at + k < first[row + 1], hashes[at + k], np.uint64(0))
        total = (total + word) * np.uint64(_BASE)
    bits = max(1, int(len(n)).bit_length())
    key = (row.astype(np.uint64) << np.uint64(64 - bits)) | (mix(total) >> np.uint64(bits))
    key, count = np.unique(key, return_counts=True)
    # The hash keeps the same 48 bits in every block, whatever the number of its rows.
    if bits > 16:
        raise ValueError("a block holds at most 65,535 texts")
    return ((key >> np.uint64(64 - bits)).astype(np.int64),
            (key << np.uint64(bits)) >> np.uint64(16), count)


def often_met(hashes: Iterator[tuple[np.ndarray, int]], slack: float) -> tuple[np.ndarray, np.ndarray, int]:
    """(keys, counts, texts): the hashes that a stream of texts holds often, in rising order.

    ``hashes`` yields the hashes of some texts, each once for a text, and the number of texts.
    ``slack`` times the texts seen is taken off each count, and hashes without a rest are forgotten: at
    most 1/slack times as many are held as a text has. New hashes are counted by themselves
    and put into their places, so the held ones are never sorted again.
    """
    keys, counts, fresh, seen, texts = np.zeros(0, np.uint64), np.zeros(0), [], 0, 0

    def merge() -> None:
        nonlocal keys, counts
        new, number = np.unique(np.concatenate([np.zeros(0, np.uint64), *fresh]), return_counts=True)
        at = np.searchsorted(keys, new)
        known = np.append(keys, np.uint64(0))[at] == new
        known &= at < len(keys)
        counts[at[known]] += number[known]
        counts = np.insert(counts, at[~known], number[~known])
        keys = np.insert(keys, at[~known], new[~known])
        counts -= slack * seen
        kept = counts > 0
        keys = keys[kept]
        counts = counts[kept]

    for some, number in hashes:
        fresh.append(some)
        seen, texts = seen + number, texts + number
        if sum(map(len, fresh)) > 250_000:
            merge()
            fresh, seen = [], 0
    merge()
    return keys, counts, texts
