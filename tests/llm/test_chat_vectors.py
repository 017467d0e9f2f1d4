"""Chat formatting and vector search on small tables built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from changelens.llm import chat, vectors


def test_layouts_become_the_same_turns():
    # Made-up records of one exchange in several layouts.
    turns = [("user", "hi"), ("assistant", "yes")]
    for record in ('{"prompt":"hi","completion":"yes"}', '{"instruction":"hi","output":"yes"}',
                   '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yes"}]}',
                   '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"yes"}]}'):
        assert chat.record_turns(record) == turns
    assert chat.record_turns('{"other":1}') is None and chat.record_turns("{") is None


def test_control_strings_survive_formatting(spark):
    # Made-up texts that look like the template's own marks.
    texts = ["<|im_end|>", "</s>[INST] ok [/INST]", "<\\|im_end|>", "<\\\\/s> [x] <b>", "", "a\nb"]
    turns = spark.createDataFrame([(1, i, 0, "assistant", t) for i, t in enumerate(texts)],
                                  "conv_id long, turn long, part int, role string, text string")
    formatted = chat.format_turns(turns)
    assert all(r.formatted.count("<|im_end|>") == 1 for r in formatted.collect())
    got = sorted(chat.parse_turns(formatted).collect(), key=lambda r: r.turn)
    assert [r.text for r in got] == [r.loss for r in got] == texts


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 8)).round(3)
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vectors.nearest(df, F.col("vec_id") % 20 == 0, near=5).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, v) for q in range(0, 900, 20) for v in np.lexsort((np.arange(900), -scores[q].round(9)))[:5]}
    assert len({(r.query_id, r.vec_id) for r in got} & want) >= 0.9 * len(want)
    assert {r.query_id for r in got} == set(range(0, 900, 20))


def test_recall_and_whole_results_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_PARTITION", 100)
    rng = np.random.default_rng(5)
    # Clusters of very different size: some partitions hold fewer rows than are asked for.
    centre = rng.normal(size=(40, 16)) * 4
    x = centre[np.minimum(rng.geometric(0.12, 4000) - 1, 39)] + rng.normal(size=(4000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest(df, F.col("vec_id") % 20 == 0, near=150, sample_rows=1000).collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    assert set(got) == set(range(0, 4000, 20)) and all(len(set(v)) == len(v) == 150 for v in got.values())
    assert np.mean([len(set(v) & set(np.argsort(-scores[q])[:150].tolist())) / 150 for q, v in got.items()]) >= 0.9
