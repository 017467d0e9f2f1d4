"""Conversations in any layout as canonical turns, and as formatted training text.

A record's layout is recognised by a fingerprint: the hash of its nested field paths. It
selects a declared mapping that says where the turns are. Turns are then written between
control strings; the same strings inside a text are escaped and can be read back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = r"\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|<?/?SYS>>|\|endoftext\|>"

# Each layout: the fields that hold a list of messages (or "" for the record itself), then
# pairs of role and text. A role that starts with "=" is fixed; others name a field.
LAYOUTS = [
    (("conv_id", "role", "text", "turn"), "", (("role", "text"),)),
    (("completion", "prompt"), "", (("=user", "prompt"), ("=assistant", "completion"))),
    (("prompt", "response"), "", (("=user", "prompt"), ("=assistant", "response"))),
    (("instruction", "output"), "", (("=user", "instruction"), ("=assistant", "output"))),
    (("input", "instruction", "output"), "",
     (("=user", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    (("messages", "messages[].content", "messages[].role"), "messages", (("role", "content"),)),
    (("conversations", "conversations[].from", "conversations[].value"), "conversations", (("from", "value"),)),
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value: object, above: str = "") -> set[str]:
    """All nested field paths of a JSON value; ``[]`` stands for the items of a list."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {above + k} | field_paths(v, f"{above}{k}.")}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{above[:-1]}[].")}
    return set()


def fingerprint(paths) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


MAPPINGS = {fingerprint(paths): (items, pairs) for paths, items, pairs in LAYOUTS}


def record_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of a JSON record's turns; None if its layout is not known."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    items, pairs = MAPPINGS.get(fingerprint(field_paths(value)), (None, ()))
    if items is None:
        return None
    out = []
    for item in value[items] if items else [value]:
        for role, text in pairs:
            role = role[1:] if role[0] == "=" else item.get(role) or ""
            out.append((ROLES.get(str(role), str(role)), str(item.get(text) or "")))
    return out


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id, turn, part, role and text from records in any known layout.

    ``records`` holds conv_id, turn (the record's place in its conversation) and record, a
    JSON text; ``part`` counts the turns of one record. Null roles and texts are empty. A
    record of an unknown layout, or none at all, is one turn of role ``unmapped`` that holds
    the record as it is, so that nothing is lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, turn, record in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "record"))):
                turns = record_turns(record)
                for part, (role, text) in enumerate([("unmapped", record or "")] if turns is None else turns):
                    rows.append((conv, turn, part, role, text))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["conv_id", "turn", "part", "role", "text"])

    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record").mapInArrow(
        run, "conv_id long, turn long, part int, role string, text string")


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={CONTROL})", r"$1$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """``formatted`` text of each turn and the span of it that the loss counts.

    A conversation's training text is its formatted turns one after the other, by ``turn``
    and ``part``. The loss counts the texts of assistants: ``loss_length`` characters from
    ``loss_start`` (from 1); other turns have length 0.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    text = escape(F.col("text"))
    return turns.select("conv_id", "turn", "part", F.concat(head, text, F.lit(END)).alias("formatted"),
                        (F.length(head) + 1).alias("loss_start"),
                        F.when(F.col("role") == "assistant", F.length(text)).otherwise(0).alias("loss_length"))


def parse_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and the text under the loss mask, read back from formatted turns."""
    pattern = r"(?s)^<\|im_start\|>(.*?)<\|im_sep\|>(.*)<\|im_end\|>$"
    return formatted.select(
        "conv_id", "turn", "part", F.length("formatted").cast("long").alias("chars"),
        unescape(F.regexp_extract("formatted", pattern, 1)).alias("role"),
        unescape(F.regexp_extract("formatted", pattern, 2)).alias("text"),
        unescape(F.substring("formatted", F.col("loss_start"), F.col("loss_length"))).alias("loss"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of each conversation of ``parse_turns``. Turns stream through in order, so
    a conversation of any length needs no more memory than one of its turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now: list | None = None

        def closed(state: list) -> tuple:
            conv, n, turns_hash, chars, loss_hash, formatted = state
            return conv, n, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), formatted

        for batch in batches:
            done = []
            for conv, role, text, loss, chars in zip(*(batch.column(c).to_pylist() for c in
                                                       ("conv_id", "role", "text", "loss", "chars"))):
                if now is None or now[0] != conv:
                    done += [closed(now)] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[2].update(f"{role}\n{text}\n".encode())
                now[4].update(loss.encode())
                now[1], now[3], now[5] = now[1] + 1, now[3] + len(loss), now[5] + chars
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
        if now:
            yield pa.record_batch([pa.array([v], k) for v, k in zip(closed(now), kinds)], names=names)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
