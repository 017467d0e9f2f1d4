"""Fingerprints of texts that stay close when the text is edited.

A text is cut where its own characters say so, and every piece is walked through from left
to right: at each step the current character is written out, and a random bit that all texts
share decides whether to go on to the next one. After an edit two walks soon fall into step
again, so edit distance becomes Hamming distance between what they write. Bands of sampled
steps turn each piece into a few features; a fingerprint keeps the smallest feature of each
of its slots, and two fingerprints agree in about as many slots as the texts share features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm.text import blocks, mix

SLOTS = 64
BANDS = 2
LONGEST = 128
_STEPS = 3 * LONGEST
_RANDOM = np.random.default_rng(23)
_WALK = _RANDOM.integers(0, 1 << 32, _STEPS, np.uint32) | np.uint32(1)
_BAND = [[int(m) | 1 if keep else 0 for m, keep in zip(
    _RANDOM.integers(0, 1 << 62, _STEPS), _RANDOM.random(_STEPS) < 0.25)] for _ in range(BANDS)]
for _band in _BAND:
    _band[0] |= 1  # even a text of one character has a sampled step


def pieces(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin: behind certain runs of three characters, and
    at the latest ``LONGEST`` characters after the last border."""
    x = (chars[:-3] * np.uint32(2654435761) + chars[1:-2] * np.uint32(2246822519)
         + chars[2:-1] * np.uint32(3266489917))
    x = (x ^ (x >> np.uint32(15))) * np.uint32(668265263)
    border = np.zeros(len(chars) + 1, bool)
    border[3:-1] = x >> np.uint32(27) == 0
    for behind in (1, 2):  # a border depends on three characters of its own text
        border[np.minimum(offsets + behind, len(chars))] = False
    border[offsets] = True
    starts = np.flatnonzero(border[:-1])
    more = (np.diff(np.append(starts, len(chars))) - 1) // LONGEST
    if more.any():
        starts = np.repeat(starts, more + 1) + LONGEST * (
            np.arange(len(more) + more.sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1))
    return starts


def walk(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The features of each piece: one hash a band of sampled steps of its random walk."""
    ends = np.append(starts[1:], len(chars))
    out = np.zeros((BANDS, len(starts)), np.uint64)
    active, at, stop = np.arange(len(starts)), starts.copy(), ends
    for step in range(_STEPS):
        here = np.where(at < stop, chars[np.minimum(at, len(chars) - 1)] + np.uint32(1), np.uint32(0))
        for band in range(BANDS):
            if _BAND[band][step]:
                out[band, active] += here * np.uint64(_BAND[band][step])
        at = at + ((here * _WALK[step]) >> np.uint32(31))
        if step % 4 == 3:
            going = at < stop
            active, at, stop = active[going], at[going], stop[going]
            if not len(active):
                break
    return out


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """A fingerprint of two hexadecimal digits a slot for each text; null texts are empty."""
    texts = [t or "" for t in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    slots = np.zeros((len(texts), SLOTS), np.uint64)
    if offsets[-1]:
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = pieces(chars, offsets)
        row = np.searchsorted(offsets, starts, side="right") - 1
        for band, value in enumerate(walk(chars, starts)):
            value = mix(value + np.uint64(band))
            slot = row * SLOTS + (value >> np.uint64(58)).astype(np.int64)
            order = np.lexsort((value, slot))
            first = order[np.flatnonzero(np.diff(slot[order], prepend=-1))]
            seen = slots.reshape(-1)[slot[first]]
            slots.reshape(-1)[slot[first]] = np.where(seen == 0, value[first], np.minimum(seen, value[first]))
        # An empty slot borrows from the next filled one, shifted by the distance.
        for distance in range(1, SLOTS):
            empty = slots == 0
            if not (empty & (slots.any(axis=1)[:, None])).any():
                break
            near = np.roll(slots, -1, axis=1)
            slots = np.where(empty & (near != 0), mix(near + np.uint64(1)), slots)
    marks = (mix(slots) >> np.uint64(56)).astype(np.uint8)
    return [line.tobytes().hex() for line in marks]


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint of the whole text in each key of ``columns``, named by its
    value, in place of the text. Equal texts have equal fingerprints; null texts are empty."""
    kept = [f for f in docs.schema.fields if f.name not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, next(iter(columns)), max_bytes=2 << 20):
                yield pa.record_batch(
                    [block.column(f.name) for f in kept]
                    + [pa.array(fingerprint_texts(block.column(c).to_pylist()), pa.string()) for c in columns],
                    names=[*(f.name for f in kept), *columns.values()])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *(f"`{name}` string" for name in columns.values())])
    return docs.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """The share of features that two texts have in common, from 0 to 1, as estimated from
    the slots in which their fingerprints agree."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                    lambda i: F.substr(F.col(a), i * 2 + 1, F.lit(2)) == F.substr(F.col(b), i * 2 + 1, F.lit(2)))
    return 2.0 * F.size(same) / (F.size(same) + F.lit(float(SLOTS)))
