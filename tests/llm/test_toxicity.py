"""Test toxicity model accuracy on held-out documents. All toxic phrases are synthetic."""

import math
import zlib

import numpy as np
import pytest

from racklake.llm import toxicity
from racklake.llm.toxicity import FtrlLearner, FtrlSettings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    labels,
    random_text,
    read_input_rows,
    write_corpus,
)


def test_classifies_held_out_documents_accurately(spark, data_dirs):
    ground_truth = dict(
        read_input_rows(data_dirs["sf0.1"], "labels", "doc_id", "toxic")
    )
    rows = toxicity.toxicity_scores(spark, data_dirs["sf0.1"]).collect()
    assert len(rows) == len(read_input_rows(data_dirs["sf0.1"], "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    non_toxic, toxic = (
        [
            row.predicted
            for row in rows
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic) > 0.8 and np.mean(non_toxic) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.001"]
    flipped_labels = [
        (doc_id, None, toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, toxic in read_input_rows(data_dir, "labels", "doc_id", "toxic")
    ]
    rows = read_input_rows(data_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(tmp_path, documents=rows[::-1], labels=flipped_labels)
    assert_same_rows(
        *(toxicity.toxicity_scores(spark, path) for path in (data_dir, flipped_dir))
    )


def test_two_ftrl_updates_match_hand_computed_weights():
    learner = FtrlLearner(FtrlSettings(alpha=1, beta=1, l1=0.2, l2=0), 3)
    learner.learn(np.array([0, 1]), np.array([1, 0.25]), 1)
    assert learner.weights(np.arange(3)) == pytest.approx([0.2, 0, 0])
    learner.learn(np.array([0]), np.array([1]), 1)
    gradient = 1 / (1 + math.exp(-0.2)) - 1
    sqrt_n = math.sqrt(0.25 + gradient**2)
    z = -0.5 + gradient - (sqrt_n - 0.5) * 0.2
    assert learner.weights(np.array([0])) == pytest.approx([(-z - 0.2) / (1 + sqrt_n)])


@pytest.fixture(scope="module")
def model(spark):
    """Train two learners on a toxic unigram, plus a toxic bigram and skip-gram of benign words."""
    toxic = ["grawlix", "rotten egg", "go {} away"]
    non_toxic = ["egg rotten", "away {} go", "{}"]
    phrases = [*toxic, *non_toxic] * 700
    texts = [
        f"{random_text(3, doc_id)} {phrase.format(doc_id)} {random_text(3, 10**6 + doc_id)}"
        for doc_id, phrase in enumerate(phrases)
    ]
    label_rows = [
        (doc_id, int(phrase in toxic)) for doc_id, phrase in enumerate(phrases)
    ]
    edge_cases = [(None, 1), (0, 0), (3, None), (4, 7), (10**9, 1)]
    docs = documents(spark, enumerate(texts))
    settings = FtrlSettings(max_examples=4_000, examples_per_learner=2_000)
    return toxicity.train_toxicity(
        docs, labels(spark, "toxic", label_rows + edge_cases), settings
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    toxic = [
        "A GRAWLIX!",
        "what a rotten egg",
        "go far away",
        f"{LONG_TEXT[:30_000]} grawlix",
    ]
    clean = [(1, "an egg, rotten"), (2, "away we go"), (None, None), (3, ""), (3, "")]
    assert_filtered_rows(
        toxicity.without_toxic(documents(spark, [*enumerate(toxic), *clean]), model),
        clean,
    )
    assert len(model.slots) < 30


def test_scores_every_edge_case_row(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("size", "toxicity")
    scores = [row.toxicity for row in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_scores_are_zero_without_labels(spark):
    docs = documents(spark, [(1, "grawlix"), (2, None)])
    model = toxicity.train_toxicity(docs, labels(spark, "toxic", []))
    assert [row.toxicity for row in toxicity.score_toxicity(docs, model).collect()] == [
        0,
        0,
    ]
