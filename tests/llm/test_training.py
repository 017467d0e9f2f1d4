"""The bounded training sample."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from changelens.llm import quality, toxicity
from changelens.llm.training import training_sample


def test_sample_is_the_lowest_hashes_of_each_label(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 100 == 0, 1).when(F.col("doc_id") % 7 > 0, 0).alias("label"))
    hashed = labels.where("label IS NOT NULL").withColumn("h", F.xxhash64("doc_id")).toPandas().sort_values("h")
    got = training_sample(docs, labels, 300, by_label=True)
    assert set(got["doc_id"]) == set(hashed.groupby("label").head(300)["doc_id"])
    assert Counter(got["label"]) == {0: 300, 1: 200}
    assert set(training_sample(docs, labels, 300)["doc_id"]) == set(hashed.head(300)["doc_id"])
    assert training_sample(docs, labels.limit(0), 300).empty


def test_models_fitted_in_a_task_equal_those_trained_here(spark):
    # Made-up texts: every fifth one holds an invented insult and repeats itself.
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 5 == 0, F.concat(F.lit("you grobblesnark you grobblesnark "), "id"))
        .otherwise(F.concat(F.lit("The river rose at dawn, and boats left "), "id")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    sample = training_sample(docs, labels, 400)
    texts, marks = sample["text"].tolist(), sample["label"].tolist()
    for package in (quality, toxicity):
        got, here = package.fit(docs, labels, 400), package.train(texts, marks)
        column = pa.array(texts)
        assert np.allclose(got.score(column), here.score(column), atol=1e-4)
        assert package.fit(docs, labels.where("label = 1"), 400) is None
        assert package.fit(docs, labels.limit(0), 400) is None
