"""Token ids of a corpus as compressed tables that can be read document by document.

Documents lie in ascending order of their ids, in blocks. A block is compressed by its own
grammar: pairs of ids that occur often are replaced by new symbols, again and again, and
each symbol's rule and expanded length are stored with the block. No rule crosses a
document's end, so one document is decoded without its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.ordering import IdParts
from changelens.llm.text import blocks
from changelens.llm.tokens import PieceEncoder, tokenizer_json
from changelens.session import scratch_path

ROUNDS = 4
BLOCK_BYTES = 1 << 20
BLOCK = ("part int, block int, before long, n_tokens long, first_symbol int, doc_ids array<long>, "
         "doc_tokens array<int>, doc_symbols array<int>, rules binary, rule_lengths binary, "
         "wide boolean, symbols binary")
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"
_BUCKETS = 18


def compress(ids: np.ndarray, ends: np.ndarray, first_symbol: int, least: int = 32,
             rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, last, rules): ``ids`` with frequent pairs replaced, whether each symbol is
    the last of its document, and the pair behind each symbol from ``first_symbol`` on.

    Every round replaces all pairs that occur at least ``least`` times, each occurrence once.
    """
    symbols = ids.astype(np.uint64)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    rules: list[np.ndarray] = []
    for _ in range(rounds):
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BUCKETS)).astype(np.int64)
        often = np.bincount(bucket, minlength=1 << _BUCKETS) >= least
        at = np.flatnonzero(often[bucket] & ~last[:-1])
        found, code, count = np.unique(pairs[at], return_inverse=True, return_counts=True)
        at, code = at[count[code] >= least], code[count[code] >= least]
        if not len(at):
            break
        # Of pairs that overlap in a row, every other one is replaced.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        keep = (np.arange(len(at)) - run) % 2 == 0
        at, code = at[keep], code[keep]
        used, code = np.unique(code, return_inverse=True)
        symbols[at] = first_symbol + sum(map(len, rules)) + code
        rules.append(found[used])
        last[at] = last[at + 1]
        symbols, last = np.delete(symbols, at + 1), np.delete(last, at + 1)
    pairs = np.concatenate(rules) if rules else np.zeros(0, np.uint64)
    return symbols.astype(np.uint32), last, np.stack(
        [pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(ruled := np.flatnonzero(symbols >= first_symbol)):
        pair = rules[symbols[ruled] - first_symbol]
        at = ruled + np.arange(len(ruled))
        symbols = np.insert(symbols, ruled + 1, pair[:, 1])
        symbols[at] = pair[:, 0]
    return symbols


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - first_symbol] if a >= first_symbol else 1)
                       + (lengths[b - first_symbol] if b >= first_symbol else 1))
    return np.array(lengths, np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the token ids of every whole text to ``path``, which must not exist.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts are empty;
    every document closes with an end id. Repeated ids lie side by side, ordered by text.
    """
    definition = tokenizer or tokenizer_json()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(definition)
        first_symbol = encoder.tokenizer.get_vocab_size()
        part, block_no, before = None, 0, 0
        for batch in batches:
            for rows in (r for b in blocks(batch, max_bytes=BLOCK_BYTES) for r in _by_part(b)):
                if rows.column("part")[0].as_py() != part:
                    part, block_no, before = rows.column("part")[0].as_py(), 0, 0
                ids, offsets = encoder.encode(rows.column("text"))
                symbols, last, rules = compress(ids, offsets[1:], first_symbol)
                wide = first_symbol + len(rules) > 1 << 16
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block_no, "before": before, "n_tokens": len(ids),
                    "first_symbol": first_symbol, "doc_ids": rows.column("doc_id").to_pylist(),
                    "doc_tokens": np.diff(offsets),
                    "doc_symbols": np.diff(np.flatnonzero(last), prepend=-1), "rules": rules.tobytes(),
                    "rule_lengths": expansion_lengths(rules, first_symbol).tobytes(), "wide": wide,
                    "symbols": symbols.astype(np.uint32 if wide else np.uint16).tobytes()}],
                    schema=_BLOCK_ARROW)
                block_no, before = block_no + 1, before + len(ids)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .withColumn("part", IdParts(docs).part())
               .repartition("part").sortWithinPartitions("part", "doc_id", "text"))
    ordered.mapInArrow(run, BLOCK).write.parquet(path)


_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("first_symbol", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())),
    ("doc_symbols", pa.list_(pa.int32())), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
    ("wide", pa.bool_()), ("symbols", pa.binary())])


def _by_part(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    parts = rows.column("part").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    for a, b in zip(cuts, cuts[1:]):
        yield rows.slice(a, b - a)


def decode_document(block: dict, position: int) -> np.ndarray:
    """The ids of one document of a block, without decoding the others."""
    kind = np.uint32 if block["wide"] else np.uint16
    ends = np.cumsum(block["doc_symbols"])
    symbols = np.frombuffer(block["symbols"], kind)[ends[position] - block["doc_symbols"][position]:ends[position]]
    rules = np.frombuffer(block["rules"], np.uint32).reshape(-1, 2)
    return expand(symbols.astype(np.uint32), rules, block["first_symbol"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: doc_id, start (ids of all documents before it),
    n_tokens and its ids as little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(path)
    order = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (stored.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
             .select("part", F.coalesce(F.sum("_tokens").over(order), F.lit(0)).alias("base")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                symbols = np.frombuffer(row["symbols"], np.uint32 if row["wide"] else np.uint16)
                ids = expand(symbols.astype(np.uint32),
                             np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), row["first_symbol"])
                ends = np.cumsum(row["doc_tokens"], dtype=np.int64)
                starts = ends - row["doc_tokens"]
                offsets = pa.py_buffer(np.append(4 * starts, 4 * ends[-1]).astype(np.int32))
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["before"] + starts),
                    pa.array(ends - starts),
                    pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.join(bases, "part").drop("rule_lengths", "doc_symbols").mapInArrow(run, DOCUMENT)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all ``documents``, write them, and read every document back with a checksum."""
    path = scratch_path(spark, "token-ids")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                           F.crc32("ids").alias("ids_crc32"))
