"""Token ids of whole texts, encoding each distinct piece of text once per task.

Byte-level BPE never merges across the space that opens a word or between a word and the
punctuation behind it, so a text's ids are the ids of its pieces in a row. Pieces are told
apart by a 64-bit hash, and frequent words are looked up instead of encoded again.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changelens.llm.text import range_hashes, text_bytes

SEPARATOR = "<|endoftext|>"
MAX_PIECES = 1_000_000
END_ID = 0

# A piece may open at a space only if what follows is surely not white space: these lead
# bytes can begin a non-ASCII space.
_OPENS = np.zeros(256, bool)
_OPENS[0x21:] = True
_OPENS[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[i for i in range(33, 127) if not chr(i).isalnum()]] = True

# Byte-level vocabularies write printable bytes as themselves, the others from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: b for b in _SHOWN} | {
    b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's definition, read where the job starts and sent along with it.
    ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class PieceEncoder:
    """Encodes blocks of texts, remembering up to ``max_pieces`` pieces."""

    def __init__(self, definition: str, max_pieces: int = MAX_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(self.max_pieces + 1, np.int64)

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        if len(self.known) + len(pieces) > self.max_pieces:
            self._forget()
            self.ends = np.zeros(max(self.max_pieces, len(pieces)) + 1, np.int64)
        model, out = self.tokenizer.model, []
        for piece in pieces:
            # A word alone needs no splitting and goes straight to the merges.
            if piece.decode().removeprefix(" ").isalpha():
                word = piece.decode("latin-1").translate(_BYTE_LETTERS)
                out.append([t.id for t in model.tokenize(word)])
            else:
                out.append(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids)
        n, used = len(self.known), self.ends[len(self.known)]
        ends = used + np.cumsum([len(x) for x in out])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(ends[-1], np.uint32)])
        self.ids[used:ends[-1]] = [i for x in out for i in x]
        self.ends[n + 1:n + 1 + len(out)] = ends
        self.known.update(zip(hashes, range(n, n + len(out))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): the ids of all texts in a row, each text closed by END_ID, and
        where each text begins and the last one ends. Null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked = pc.match_substring(texts, SEPARATOR).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.if_else(pa.array(marked), "", texts))
        after, before = np.append(data[1:], 0), np.concatenate([[0], data[:-1]])
        cut = ((data == 32) & _OPENS[after] | (data == 10) & (before > 32) & (before < 127)
               | _SIGN[data] & _LETTER[before])
        # A single line feed behind a visible character is a piece of its own.
        cut[2:] |= (data[1:-1] == 10) & _OPENS[data[2:]] & (data[:-2] > 32) & (data[:-2] < 127)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        code, distinct = pd.factorize(range_hashes(data, starts, stops))
        first = np.zeros(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        hashes = distinct.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.known]
        if len(self.known) + len(new) > self.max_pieces:
            new = range(len(hashes))
        if new:
            raw = data.tobytes()
            self._learn([hashes[i] for i in new],
                        [raw[starts[k]:stops[k]] for k in first[new].tolist()])
        entry = np.fromiter((self.known[h] for h in hashes), np.int64, len(hashes))[code]
        begin = self.ends[entry]
        size = self.ends[entry + 1] - begin
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        # Close every text with END_ID.
        ends = np.concatenate([[0], ends])[np.searchsorted(starts, offsets[1:])]
        ids = np.insert(ids, ends, END_ID)
        out = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int64)
        return self._with_marked(texts, marked, ids, out) if marked.any() else (ids, out)

    def _with_marked(self, texts, marked, ids, offsets):
        """Texts that hold the separator's own string are encoded whole, in their place."""
        parts = [np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                          + [END_ID], np.uint32) if marked[i] else ids[offsets[i]:offsets[i + 1]]
                 for i in range(len(marked))]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)], dtype=np.int64)
