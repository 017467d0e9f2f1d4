"""Document operators on small tables built here, odd rows included."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changelens.llm import (fingerprints, language, mixing, near_duplicates, packing, quality,
                            token_files, toxicity)
from changelens.session import scratch_path
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, source string, start string"
WORDS = [f"w{i}x" for i in range(400)]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, a near copy, null, empty and blank texts, a long one, a
    repeated row and a column whose name the operators use themselves."""
    base = _text(1, 200)
    return [(1, base, "a", "x"), (2, base, "b", "x"), (3, base.replace("w7x", "changed", 1) + " end", "a", None),
            (4, _text(2, 150), None, "x"), (5, None, "a", "x"), (6, "", "b", "x"), (7, " \n ", "b", "x"),
            (8, _text(3, 30_000), "a", "x"), (9, "two  words\n\n ok", "b", "x"), (9, "two  words\n\n ok", "b", "x"),
            (10, "caf\u00e9 it's <|endoftext|> 12", "a", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def expected_ids(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, *_ in rows]


def test_token_files_round_trip(spark, docs, expected_ids):
    path = scratch_path(spark, "tokens-test")
    token_files.write_tokens(docs, path)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, np.frombuffer(r.ids, np.uint32).tolist()) for r in got] == sorted(expected_ids)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    block = next(b for b in spark.read.parquet(path).collect() if b.doc_ids[0] == 1).asDict()
    assert token_files.decode_document(block, 1).tolist() == dict(expected_ids)[block["doc_ids"][1]]


def test_packing_keeps_every_id_once(docs, expected_ids):
    pieces = packing.pack_documents(docs).collect()
    by_doc: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        by_doc.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, np.uint32).tolist())
    want: dict = {}
    for i, ids in expected_ids:
        want.setdefault(i, []).extend(ids)
    assert {i: sorted(x) for i, x in by_doc.items()} == {i: sorted(x) for i, x in want.items()}
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_near_copies_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 10]


def test_pairs_that_only_meet_in_a_crowd_are_found(spark):
    # Made-up documents: 300 hold the same passage, and two each of them are near copies.
    words = lambda mark, n: " ".join(f"{mark}v{i}" for i in range(n))
    crowd = spark.createDataFrame([(i, " ".join([words("p", 174), words(f"pair{i // 2}", 10), words(f"own{i}", 14)]))
                                   for i in range(300)], "doc_id long, text string")
    others = spark.range(1000, 21_000).selectExpr("id AS doc_id", "concat('some ', id) AS text")
    got = near_duplicates.duplicate_classes(crowd.union(others)).where("doc_id < 1000").collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(300)}


def test_near_copies_in_a_large_group_are_accepted(spark):
    # Made-up documents: a third are one text with one word changed, each another one.
    base, rows = _text(1, 100).split(), [(i, _text(i + 50, 100)) for i in range(12, 36)]
    for i in range(12):
        rows.append((i, " ".join([*base[:8 * i + 5], f"new{i}", *base[8 * i + 6:]])))
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: 0 if i < 12 else i for i in range(36)}


def test_common_runs_are_counted_however_texts_are_split(spark):
    texts = spark.range(1000).selectExpr("id", "concat(if(id % 50 = 0, 'one two three four five ', ''), 'x', id) AS text")
    for parts in (1, 200):
        rarity = near_duplicates.corpus_rarity(texts.repartition(parts, "id"))
        assert len(rarity.runs) == 1 and np.allclose(rarity(rarity.runs), np.log(0.02) / np.log(0.01))


def test_mix_reaches_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "abc"[i % 3] if i % 7 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    got = mixing.mix_rates(docs).toPandas()
    assert len(got) == 3000 and (got.copies <= 3).all()
    assert got.groupby("source", dropna=False).target.max().sum() == pytest.approx(got["size"].sum())
    for _, group in got.groupby("source", dropna=False):
        assert abs((group.copies * group["size"]).sum() - group.target.max()) <= 8
    again = mixing.mix_rates(docs.repartition(5)).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mix_documents(docs).count() == got.copies.sum()


def test_stages_keep_columns_named_like_their_own(spark, docs):
    names = ["_copies", "_copy", "_key", "_node", "key", "keep", "row", "rate", "copies"]
    wide = docs.select("*", *[F.col("doc_id").cast("string").alias(n) for n in names])
    for stage in (near_duplicates.without_duplicates, mixing.mix_documents):
        out = stage(wide)
        assert out.columns == wide.columns
        assert all(r[n] == str(r.doc_id) for r in out.collect() for n in names)


def test_fingerprints_follow_edits():
    text = _text(5, 300)
    a, b, edited, other = fingerprints.fingerprint_texts([text, text, text[:900] + "zz" + text[900:], _text(6, 300)])
    share = lambda x, y: np.mean([x[i:i + 2] == y[i:i + 2] for i in range(0, len(x), 2)])
    assert a == b and share(a, edited) > 0.8 and share(a, other) < 0.3
    assert fingerprints.fingerprint_texts(["x", text, None]) == [
        fingerprints.fingerprint_texts([t])[0] for t in ("x", text, "")]


def test_automaton_matches_brute_force_distance():
    def distance(a: str, b: str) -> int:
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, line = line, [i]
            for j, y in enumerate(b, 1):
                line.append(min(last[j] + 1, line[-1] + 1, last[j - 1] + (x != y)))
        return line[-1]

    terms = ["abcab", "bcaac"]
    classes, table, found = toxicity.build_automaton([(t.encode(), True) for t in terms] + [(b"ccc", False)])
    rng = np.random.default_rng(0)
    for _ in range(3000):
        word = "".join(rng.choice(list("abcd"), rng.integers(1, 8)))
        state = 1
        for b in word.encode():
            state = table[state, classes[b]]
        near = min(distance(word, t) for t in terms)
        want = 2 if near == 0 or word.startswith("ccc") else int(near == 1)
        assert found[state] == want, word


def test_classifiers_on_held_out_texts(spark, docs):
    # Made-up labels: shouted texts are poor, texts with one made-up word are toxic.
    texts = [_text(i, 60) for i in range(600)]
    poor = [t.upper() + "!!" if i % 4 == 0 else t for i, t in enumerate(texts)]
    model = quality.train(poor[:400], [int(i % 4 > 0) for i in range(400)])
    import pyarrow as pa
    assert ((model.score(pa.array(poor[400:])) >= 0.3) == [i % 4 > 0 for i in range(400, 600)]).mean() > 0.95
    rude = [t + " grumblefoo" if i % 5 == 0 else t for i, t in enumerate(texts)]
    model = toxicity.train(rude[:400], [int(i % 5 == 0) for i in range(400)])
    assert ((model.score(pa.array(rude[400:])) >= 0.7) == [i % 5 == 0 for i in range(400, 600)]).all()
    assert toxicity.score_toxicity(docs, model).count() == quality.score_quality(docs, None).count() == 11
    mixed = [t if i % 2 else t.replace("w", "qu") for i, t in enumerate(texts)]
    model = language.train(mixed[:400], ["en" if i % 2 else "fr" for i in range(400)])
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert found[1] == "en" and found[5] == found[6] == found[7] == "und"


def test_misspelled_stems_are_found():
    # Made-up insults that share a stem.
    texts = [_text(i, 30) + (f" grumble{['foo', 'bar', 'zip'][i % 3]}" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(400)])
    assert any(not whole for _, whole in model.terms)
    found = model.features(pa.array(["a grxmblefoo b", "grumblebar", "grumblers", "a river"])).sum(axis=1) > 0
    assert found.tolist() == [True, True, True, False]


def test_repeated_stems_and_rare_slips():
    # Made-up texts: a stem that clean texts hold once and toxic ones four times, and an insult
    # in some toxic texts, spelled wrongly or within marks of quotation in the last ones.
    texts = [_text(i, 40) for i in range(600)]
    texts = [t + (" snarfa snarfo snarfu snarfe" if i % 8 == 0 else " grumble" if i % 8 == 4 else " snarfi" if i % 8 == 1 else "")
             for i, t in enumerate(texts)]
    model = toxicity.train(texts[:400], [int(i % 4 == 0) for i in range(400)])
    assert ((model.score(pa.array(texts[400:])) >= 0.7) == [i % 4 == 0 for i in range(400, 600)]).all()
    counts = np.expm1(model.features(pa.array(["\u201cgrumble\u201d", "\u00ab grumble \u00bb", "\u00a1grumble!", "grumblx"])))
    assert counts[:, :4].round().tolist() == [[0, 1, 0, 0], [0, 1, 0, 0], [1, 0, 0, 0], [0, 0, 1, 0]]


def test_toxic_documents_are_found_in_every_language(spark):
    tables_dir = f"{data_root()}/sf0.1"
    found = (toxicity.document_toxicity(spark, tables_dir).where("held_out")
             .join(spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic"), "doc_id")
             .join(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
             .groupBy("toxic", "lang").agg({"predicted": "avg"}).collect())
    rates = {(r[0], r[1]): r[2] for r in found}
    for lang in ("en", "de", "fr", "es"):
        assert rates[1, lang] >= 0.85 and rates[0, lang] <= 0.01


def test_language_model_keeps_its_width_for_any_number_of_texts():
    # Made-up languages: each has its own letter before every word's number.
    texts = [_text(i, 40).replace("w", "aeiou"[i % 4]) for i in range(257)]
    weights = language.train(texts, [f"l{i % 4}" for i in range(257)]).weights
    spread = np.linalg.svd(weights, compute_uv=False)
    assert spread[2] > 0.01 * spread[0]  # one dimension cannot tell four languages apart


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty).count() == 0
    assert mixing.mix_rates(empty).count() == 0
    assert near_duplicates.duplicate_classes(empty).count() == 0
