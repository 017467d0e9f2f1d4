"""Toxicity of documents: a learned lexicon, matched with its misspellings.

The lexicon is a trie of abusive words and word stems. Levenshtein automata intersected with
it give one table of states, which all words of a block walk through together. What is found
is counted apart by whether it is spelled exactly and whether quotation marks stand on both
sides of it within a window. Stems that clean texts hold now and then too, but only toxic
texts repeat, form a lexicon of their own. A logistic model weighs all these counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.quality import scorer
from changelens.llm.text import blocks, mix, range_hashes, text_bytes
from changelens.llm.training import fit_in_task, in_fold

SAMPLE_ROWS = 3000
WINDOW_BYTES = 60
RATE_WORDS = 100
REJECT_FROM = 0.7
STEMS = range(4, 8)
# How often a text must hold a stem that also occurs in clean texts for it to count as a sign.
REPEATS = 3


def punctuation(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to signs beyond ASCII (U+0080 to U+00BF, U+2000 to U+203F), and
    which bytes end a quotation mark of any kind."""
    one, two = np.zeros((2, len(data)), np.uint8)  # the bytes one and two places before
    one[1:], two[2:] = data[:-1], data[:-2]
    short, long = one == 0xC2, (two == 0xE2) & (one == 0x80)
    signs = short | long
    signs[:-1] |= short[1:] | long[1:]
    signs[:-2] |= long[2:]
    quotes = (data == 34) | short & ((data == 0xAB) | (data == 0xBB)) | long & (data >= 0x9C) & (data <= 0x9F)
    return signs, quotes | long & ((data == 0xB9) | (data == 0xBA))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, row) of the runs of letters in lower-cased texts."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ((data >= 97) & (data <= 122) | (data >= 128)) & ~punctuation(data)[0]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | border))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | border))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _stems(texts: pa.Array):
    """(key, row, start, end, kind) of the distinct words (kind 1) and stems (0) of each text,
    and again of the stems that it repeats (2); and the bytes that start and end refer to."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, row = letter_runs(data, offsets)
    out = []
    for size in (0, *STEMS):
        at = np.flatnonzero(ends - starts >= max(size, 4))
        stop = starts[at] + size if size else ends[at]
        key = range_hashes(data, starts[at], stop) ^ np.uint64(size == 0)
        _, once, times = np.unique(mix(key ^ mix(row[at].astype(np.uint64))), return_index=True, return_counts=True)
        out.append((key[once], row[at][once], starts[at][once], stop[once], np.full(len(once), int(size == 0))))
        if size:
            once = once[times >= REPEATS]
            out.append((mix(key[once]), row[at][once], starts[at][once], stop[once], np.full(len(once), 2)))
    return [np.concatenate(c) for c in zip(*out)], data


def learn_terms(texts: pa.Array, toxic: np.ndarray) -> tuple[list[tuple[bytes, bool]], list[tuple[bytes, bool]]]:
    """(term, whole): words, or stems of words, that mark toxic texts; and those that do so
    only where they are repeated.

    Terms are taken one by one, each the one that explains most toxic texts (those explained
    already count half), as long as so many could not be found by chance.
    """
    parts = list(blocks(pa.record_batch([texts], ["text"])))
    first_row = np.cumsum([0] + [p.num_rows for p in parts])
    # Most words are rare. A first pass counts toxic texts by hashed word, so that the second
    # keeps only words that occur in enough of them.
    often, seen = np.zeros((2, 1 << 22))
    for part, at in zip(parts, first_row):
        (key, row, *_), _ = _stems(part.column(0))
        slot = (key >> np.uint64(42)).astype(np.int64)
        often += np.bincount(slot, toxic[row + at], len(often))
        seen += np.bincount(slot, minlength=len(seen))
    # So many toxic texts that hardly any term at all would be in none but these by chance.
    least = next(n for n in count(4) if (seen >= n).sum() * toxic.mean() ** n < 0.05)
    keys, docs, term_of = [], [], {}
    for part, at in zip(parts, first_row):
        (key, row, start, end, kind), data = _stems(part.column(0))
        keep = often[(key >> np.uint64(42)).astype(np.int64)] >= least
        keys.append(key[keep]), docs.append(row[keep] + at)
        for k, i in zip(*np.unique(key[keep], return_index=True)):
            if int(k) not in term_of:
                j = np.flatnonzero(keep)[i]
                term_of[int(k)] = data[start[j]:end[j]].tobytes(), int(kind[j])
    found, code = np.unique(np.concatenate(keys), return_inverse=True)
    doc, terms, open_ = np.concatenate(docs), [], toxic.astype(float)
    if not len(found):
        return [], []
    every = [term_of[k] for k in found.tolist()]
    kinds = np.array([kind for _, kind in every])
    length = np.array([len(term) for term, _ in every]) + 0.5 * (kinds == 1)
    bad = np.bincount(code, toxic[doc], len(found))
    clean = np.bincount(code, 1 - toxic[doc], len(found))
    pure = clean <= np.where(kinds == 2, 0.1, 0.02) * bad
    taken = (bad < least) | ~pure
    while not taken.all():
        gain = np.where(taken, 0, np.bincount(code, open_[doc], len(found)) - 4 * clean)
        best = int(np.argmax(gain + length / 1000 * (gain > 0)))
        if gain[best] < least:
            break
        terms.append(every[best])
        marked = np.zeros(len(toxic))
        marked[doc[code == best]] = 1
        open_ = np.where(marked > 0, 0.5, open_)
        # Longer and shorter forms of a taken term mark the same texts.
        taken |= np.bincount(code, marked[doc], len(found)) >= 0.95 * np.maximum(bad, 1)
    # Stems match exactly; the words behind them are kept too, so that misspellings match.
    stems = tuple(term for term, kind in terms if kind == 0)
    words = {term for term, kind in terms if kind == 1}
    words.update(t for (t, kind), good in zip(every, pure) if kind == 1 and good and t.startswith(stems))
    return ([(t, False) for t in stems] + [(t, True) for t in sorted(words)],
            [(t, False) for t, kind in terms if kind == 2])


def build_automaton(terms: list[tuple[bytes, bool]], edits: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(classes, table, found): the class of each byte, the next state by state and class,
    and what a word that ends in a state is: 0 nothing, 1 a misspelled term, 2 a term.

    Whole words match within ``edits`` insertions, deletions or replacements; stems match
    exactly, whatever follows. State 0 is the end of all hope.
    """
    letters = sorted({b for term, _ in terms for b in term})
    classes = np.zeros(256, np.int64)
    classes[letters] = np.arange(1, len(letters) + 1)
    trie: list[dict[int, int]] = [{}, {}]  # whole words hang below node 0, stems below node 1
    ends: dict[int, bool] = {}
    for term, whole in terms:
        node = 0 if whole else 1
        for b in term:
            if b not in trie[node]:
                trie[node][b] = len(trie)
                trie.append({})
            node = trie[node][b]
        ends[node] = whole
    stems = set()
    todo = [1]
    while todo:
        node = todo.pop()
        stems.add(node)
        todo.extend(trie[node].values())

    def close(states: set[tuple[int, int]]) -> frozenset:
        todo = list(states)
        while todo:
            node, used = todo.pop()
            if used < edits and node not in stems:  # a letter of the term is missing
                for child in trie[node].values():
                    if (child, used + 1) not in states:
                        states.add((child, used + 1))
                        todo.append((child, used + 1))
        return frozenset((n, u) for n, u in states if not any((n, v) in states for v in range(u)))

    hit = frozenset({(-1, 0)})
    start = close({(0, 0), (1, 0)})
    number, order, table = {frozenset(): 0, start: 1, hit: 2}, [frozenset(), start, hit], []
    for state in order:
        line = []
        for b in (-1, *letters):
            after = set()
            for node, used in state:
                if node == -1:
                    after = {(-1, 0)}
                    break
                if b in trie[node]:
                    after.add((trie[node][b], used))
                if used < edits and node not in stems:
                    after.add((node, used + 1))
                    after.update((child, used + 1) for child in trie[node].values())
            after = hit if any(n == -1 or n in stems and n in ends for n, _ in after) else close(after)
            if after not in number:
                number[after] = len(order)
                order.append(after)
            line.append(number[after])
        table.append(line)
    found = [2 if s == hit or any(ends.get(n) and not u for n, u in s)
             else int(any(ends.get(n) for n, _ in s)) for s in order]
    return classes, np.array(table, np.int64), np.array(found, np.int64)


def walk(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: tuple) -> np.ndarray:
    """What each word is to an automaton: 0 nothing, 1 a misspelled term, 2 a term."""
    classes, table, found = automaton
    state = np.ones(len(starts), np.int64)
    active, at = np.arange(len(starts)), starts.copy()
    while len(active):
        state[active] = table[state[active], classes[data[at]]]
        at += 1
        going = (state[active] > 0) & (at < ends[active]) & (state[active] != 2)
        active, at = active[going], at[going]
    return found[state]


@dataclass
class ToxicityModel:
    terms: list[tuple[bytes, bool]]
    repeated: list[tuple[bytes, bool]]
    weights: np.ndarray | None = None
    # Hashes of words that are close to a term but belong to the language of clean texts.
    usual: np.ndarray | None = None

    def __post_init__(self):
        self.automata = build_automaton(self.terms), build_automaton(self.repeated)

    def near_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of each word that is a term misspelled."""
        data, offsets = text_bytes(texts, lower=True)
        starts, ends, row = letter_runs(data, offsets)
        near = walk(data, starts, ends, self.automata[0]) == 1
        return range_hashes(data, starts[near], ends[near]), row[near]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text, how many terms it holds: exact and misspelled, each outside and
        inside quotation marks; then how many stems that count by repetition, in all and for
        every ``RATE_WORDS`` words. On a logarithmic scale."""
        data, offsets = text_bytes(texts, lower=True)
        starts, ends, row = letter_runs(data, offsets)
        kind = walk(data, starts, ends, self.automata[0])
        if self.usual is not None:
            near = np.flatnonzero(kind == 1)
            kind[near[np.isin(range_hashes(data, starts[near], ends[near]), self.usual)]] = 0
        hits = np.flatnonzero(kind)
        marks = np.concatenate([[0], np.cumsum(punctuation(data)[1])])
        first, last = offsets[row[hits]], offsets[row[hits] + 1]
        before = marks[starts[hits]] - marks[np.maximum(starts[hits] - WINDOW_BYTES, first)]
        behind = marks[np.minimum(ends[hits] + WINDOW_BYTES, last)] - marks[ends[hits]]
        column = 2 * (kind[hits] == 1) + ((before > 0) & (behind > 0))
        counts = np.bincount(row[hits] * 4 + column, minlength=4 * len(texts)).reshape(-1, 4)
        again = np.bincount(row[walk(data, starts, ends, self.automata[1]) > 0], minlength=len(texts))
        words = np.bincount(row, minlength=len(texts))
        return np.log1p(np.column_stack([counts, again, again * RATE_WORDS / np.maximum(words, RATE_WORDS)]))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Lexicon and weights from labelled texts."""
    column, y = pa.array(texts, pa.large_string()), np.array(labels, float)
    model = ToxicityModel(*learn_terms(column, y))
    parts = [b.column(0) for b in blocks(pa.record_batch([column], ["text"]))]
    clean = np.split(y == 0, np.cumsum([len(part) for part in parts])[:-1])
    near = [model.near_words(part) for part in parts]
    model.usual = np.unique(np.concatenate([words[ok[row]] for (words, row), ok in zip(near, clean)]))
    x = np.concatenate([model.features(part) for part in parts])
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    hold = np.diag([0.01] * (len(w) - 1) + [1e-6])
    for _ in range(30):  # Newton steps of a lightly held logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (p - y) + hold @ w)
    model.weights = w
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """A model from at most ``rows`` documents of ``labels`` (doc_id, label 0 or 1); None if
    these do not hold both labels."""
    return fit_in_task(docs, labels, rows, ToxicityModel, train)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score for every row of ``docs``: how likely its whole text is toxic.

    Null and empty texts hold no term; without a model every score is 0.5. Columns other
    than doc_id and text are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scorer(model, ["doc_id"]), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(docs, labels.where(~in_fold(3, 1)).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
