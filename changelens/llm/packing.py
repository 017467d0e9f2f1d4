"""Pack documents into training sequences of a fixed number of tokens.

Each task cuts whole windows off its documents and packs what remains by length: it
enumerates pairs and triples of lengths that fill a window, finds how often to repeat each
by non-negative least squares against the histogram of lengths, rounds, and fills further
windows greedily with the pieces left over, cutting them where a window ends. No row moves
between tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.text import blocks
from changelens.llm.tokens import PieceEncoder, tokenizer_json

WINDOW = 1024
UNIT_TOKENS = 4_000_000
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def fillings(window: int) -> np.ndarray:
    """All pairs and triples of lengths that add up to a window, one a row; pairs end in 0."""
    a, b = np.meshgrid(np.arange(1, window), np.arange(0, window), indexing="ij")
    c = window - a - b
    keep = (a >= c) & (c >= b) & (c > 0)
    return np.stack([a[keep], c[keep], b[keep]], axis=1)


def repeat_counts(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that together they use
    each length about as often as it occurs (``histogram[0]`` is ignored)."""
    weight = np.ones(len(histogram))
    weight[0] = 0
    target = (histogram * weight)[patterns].sum(axis=1)
    x = target / max(1.0, target.max(initial=0))
    for _ in range(rounds):  # multiplicative steps keep every count at zero or more
        used = np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram)) * weight
        x *= target / np.maximum(used[patterns].sum(axis=1), 1e-9)
    return x


def plan_fillings(lengths: np.ndarray, patterns: np.ndarray) -> list[list[int]]:
    """Groups of positions in ``lengths`` that each fill a window exactly, by ``fillings``."""
    left = np.bincount(lengths, minlength=patterns.max(initial=0) + 1)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if not len(patterns):
        return []
    x = repeat_counts(left, patterns)
    order = np.argsort(-x, kind="stable")
    by_length = np.argsort(lengths, kind="stable")
    ends = np.cumsum(left).tolist()
    left, groups = left.tolist(), []
    for (a, b, c), times in zip(patterns[order].tolist(), np.ceil(x[order]).astype(int).tolist()):
        while times and left[a] and left[b] and (not c or left[c]):
            group = []
            for size in (a, b, c) if c else (a, b):
                if not left[size]:
                    break
                left[size] -= 1
                group.append(ends[size] - 1 - left[size])
            else:
                groups.append([int(by_length[i]) for i in group])
                times -= 1
                continue
            for i in group:  # the pattern needs a length twice, and one piece is left
                left[lengths[by_length[i]]] += 1
            break
    return groups


class _Packer:
    """Holds the pieces of one task until they fill windows; emits rows of SCHEMA."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id, self.patterns = window, first_id, fillings(window)
        self.pieces: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            self.emit([(doc_id, at, ids[at:at + self.window], len(ids))])
        if whole < len(ids):
            self.pieces.append((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _fill(self, queue: deque, room: int) -> list[tuple]:
        """Pieces from the queue's front that fill ``room``; the last may be cut."""
        out = []
        while room:
            doc_id, start, ids, total = queue.popleft()
            if len(ids) > room:
                queue.appendleft((doc_id, start + room, ids[room:], total))
                ids = ids[:room]
            out.append((doc_id, start, ids, total))
            room -= len(ids)
        return out

    def pack(self, last: bool = False) -> None:
        lengths = np.array([len(p[2]) for p in self.pieces], np.int64)
        placed = set()
        for group in plan_fillings(lengths, self.patterns):
            self.emit([self.pieces[i] for i in group])
            placed.update(group)
        rest = sorted((p for i, p in enumerate(self.pieces) if i not in placed),
                      key=lambda p: -len(p[2]))
        queue, tokens = deque(rest), sum(len(p[2]) for p in rest)
        while tokens >= self.window:
            self.emit(self._fill(queue, self.window))
            tokens -= self.window
        while last and tokens:  # the end of the task: lengths that need no padding
            size = 1 << (tokens.bit_length() - 1)
            self.emit(self._fill(queue, size))
            tokens -= size
        self.pieces = list(queue)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=[f.split()[0] for f in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   unit_tokens: int = UNIT_TOKENS) -> DataFrame:
    """One row per piece of a document: its ids (little-endian unsigned 32-bit), where it
    starts in its document, and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids and an end id; null and empty texts are the end id alone. Repeated rows are
    packed as often as they occur. Sequences hold ``window`` tokens; only the last few of a
    task are shorter, at powers of two. ``tokenizer`` is the tokenizer's JSON definition.
    An empty table gives no rows.
    """
    definition = tokenizer or tokenizer_json()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(definition)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        held = 0
        for batch in batches:
            for block in blocks(batch):
                ids, offsets = encoder.encode(block.column("text"))
                for doc_id, a, b in zip(block.column("doc_id").to_pylist(), offsets, offsets[1:]):
                    packer.add(doc_id, ids[a:b])
                held += len(ids)
                if held >= unit_tokens:
                    packer.pack()
                    held = 0
                yield packer.take()
        packer.pack(last=True)
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table with a checksum in place of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
