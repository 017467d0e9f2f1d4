"""Small sketches of sets that tell how much two of them differ at least."""

from __future__ import annotations

import numpy as np


def parity_sketches(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A sketch for each of ``len(sizes)`` sets; ``hashes`` are their elements, ``row`` the sets
    that hold them. Each bit tells whether an odd number of elements falls on it. ``sizes``
    give a set two to four bits for each element, 64 at least."""
    bits = 64 << np.maximum(0, np.ceil(np.log2(np.maximum(sizes, 1) / 32))).astype(np.int64)
    start = np.cumsum(bits) - bits
    at = start[row] + (hashes % bits[row].astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(bits.sum())) % 2
    packed = np.packbits(odd.astype(bool), bitorder="little").tobytes()
    return [packed[a // 8:(a + b) // 8] for a, b in zip(start.tolist(), bits.tolist())]


def least_difference(a: bytes, b: bytes) -> int:
    """In how many elements two sets differ at least, by their sketches."""
    if len(a) < len(b):
        a, b = b, a
    x, y, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(a)
    while bits > 8 * len(b):
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    return (x ^ y).bit_count()
