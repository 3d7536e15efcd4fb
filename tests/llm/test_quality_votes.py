"""Votes of similar texts: against a plain comparison, and on labelled texts held back."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from crashflow.llm import jobs, quality_votes
from tests.conftest import data_root


def test_votes_equal_those_of_a_plain_comparison():
    rng = np.random.default_rng(8)
    voters = quality_votes.unit(rng.standard_normal((40, 5)).round(0) + 0.1)
    model = quality_votes.VoteModel(np.eye(5), voters, rng.integers(0, 2, 40).astype(float), 7, 0.9)
    texts = np.vstack([rng.standard_normal((50, 5)), np.zeros((1, 5))])
    for text, score in zip(texts, model.score(texts)):
        near = [round(float(text @ v / (np.linalg.norm(text) or 1)), 4) for v in voters]
        votes = [(max(s, 0), label) for s, label in zip(near, model.labels) if s >= sorted(near)[-7]]
        total = sum(v for v, _ in votes)
        assert abs(score - (sum(v * label for v, label in votes) / total if total else 0.9)) < 1e-9


def test_most_held_back_texts_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    found = jobs.quality_classifier_job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    right = found["predicted"] == found["quality"]
    assert right[found["quality"] == 0].mean() > 0.95 and right[found["quality"] == 1].mean() > 0.95


def test_odd_texts_and_tables(spark):
    # All texts are made up for this test.
    good, poor = "a calm sentence about rivers and hills", "BUY!! NOW!! CHEAP!! PILLS!!"
    rows = [(i, text + f" {i}", "own", 1.0) for i in range(40) for text in (good if i % 2 else poor,)]
    docs = spark.createDataFrame(rows + [(90, None, "", 0.0), (91, "", "", 0.0), (None, good, "", 0.0), (92, poor * 50_000, "", 0.0)],
                                 "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(90, 1), (92, None), (None, 0)], "doc_id long, quality int")
    model = quality_votes.learn_votes(docs, labels)
    found = docs.select("doc_id", quality_votes.vote_score(docs, F.col("text"), model).alias("voted")).toPandas().set_index("doc_id")["voted"]
    assert len(found) == len(rows) + 4 and found.between(0, 1).all()
    assert found[1] > 0.8 and found[0] < 0.2 and found[92] < 0.3
    assert found[90] == found[91] == 0.5  # the share of good texts among the labelled ones
    unlearned = quality_votes.learn_votes(docs, labels.limit(0))
    assert docs.select(quality_votes.vote_score(docs, F.col("text"), unlearned).alias("s")).distinct().collect() == [(0.5,)]
    assert docs.limit(0).select(quality_votes.vote_score(docs, F.col("text"), model)).count() == 0
    assert isinstance(quality_votes.TermCounter().weights([]), np.ndarray) and pd.notna(found).all()
