"""Quality scores on texts that are made up for the tests, junk included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from solarlake.llm import quality


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("aeioudnrst", k=draw.randint(2, 7))) for _ in range(n)) + "."


def junk(draw: random.Random, n: int) -> str:
    return draw.choice([prose(draw, n).replace(" ", "$$ "), " ".join([prose(draw, 1)] * n), prose(draw, n).replace(" ", " | ")])


def examples(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(i, (prose if i % 3 else junk)(draw, draw.choice([20, 60, 400])), int(i % 3 > 0)) for i in range(n)]


def test_held_out_texts_are_told_apart(spark):
    rows = examples(1, 900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (5001, None)], "doc_id long, quality int")
    weights = quality.fit(quality.labelled_documents(docs, labels))
    assert (weights == quality.fit(quality.labelled_documents(docs.repartition(5), labels))).all()
    found = quality.score(docs.where(quality.held_out()), weights, docs.columns).collect()
    right = sum((r.score >= 0.5) == (r.row.doc_id % 3 > 0) for r in found)
    assert len(found) > 250 and right > 0.95 * len(found)


def test_labels_of_held_out_documents_change_nothing(spark):
    rows = examples(2, 200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    other = F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    turned = labels.select("doc_id", other.alias("quality"))
    first, second = (quality.fit(quality.labelled_documents(docs, t)) for t in (labels, turned))
    assert (first == second).all()


def test_more_labels_than_the_limit_are_thinned(spark, monkeypatch):
    monkeypatch.setattr(quality, "MOST_LABELLED", 200)
    docs = spark.range(3000).selectExpr("id doc_id", "'a b' text")
    labels = spark.range(3000).selectExpr("id doc_id", "1 quality")
    assert 140 < quality.labelled_documents(docs, labels).count() < 260


def test_a_score_is_the_dot_product_of_its_text_alone(spark):
    draw = random.Random(3)
    texts = [prose(draw, 50), None, "", " \n", "!!", "a a a", prose(draw, 200_000), "a a a"]
    weights = np.random.default_rng(1).standard_normal((1 << quality.BUCKET_BITS) + 1).astype(np.float32)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = {r.row.doc_id: r.score for r in quality.score(docs, weights, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        ((_, buckets, values),) = quality.hashed_ngrams(pa.array([text], pa.string()))
        assert abs(got[i] - quality.probability(weights[buckets] @ values + weights[-1])) < 1e-5
    assert got[1] == got[2] == got[3] and got[5] == got[7]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    weights = quality.fit(quality.labelled_documents(docs, spark.createDataFrame([], "doc_id long, quality int")))
    assert not weights.any() and quality.score(docs, weights, ["doc_id"]).collect() == []
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert quality.score(one, weights, ["doc_id"]).first().score == 0.5
