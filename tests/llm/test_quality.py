"""Test text statistics against a Python reference, and tree held-out accuracy and monotonicity."""

import re
from collections import Counter

import numpy as np
import pytest

from racklake.llm import quality
from racklake.llm.boosted_trees import fit_forest
from racklake.llm.tables import is_held_out
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    random_text,
    read_input_rows,
)


def reference_quality_metrics(text):
    def tokenize(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_query_matches_reference_metrics_and_held_out_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    result_df = quality.quality_verdicts(spark, data_dir)
    rows = read_input_rows(data_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.drop("kept", "quality"), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()

    ground_truth = dict(read_input_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = result_df.filter(is_held_out()).filter("NOT base_failed").collect()
    bad, good = (
        [row.kept for row in held_out if ground_truth.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.2


def test_edge_case_metrics_and_rule_only_filtering_without_labels(spark):
    phrase = random_text(5, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a\n\n \n \na\na \na\r\na\nb <#> é"),
        (21, "a a a a a a"),
        (22, f"{phrase} {random_text(40, 2)} {phrase}"),
        (23, f"{phrase} {random_text(39, 2)} {phrase}"),
        (24, random_text(10, 3)),
        (25, random_text(9, 3)),
    ]
    docs = documents(spark, rows)
    forest = quality.train_quality(
        docs, labels(spark, "quality", [(None, 1), (4, None)])
    )
    expected_metrics = [
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    ]
    result_df = quality.score_quality(docs, forest)
    assert_same_rows(result_df, [(*row, not row[-1], 0.5) for row in expected_metrics])
    assert quality.score_quality(documents(spark, []), forest).collect() == []


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(1)
    features = rng.random((3_000, 2))
    trend = (
        direction * (features[:, 0] - 0.5)
        + 0.3 * np.sin(20 * features[:, 0]) * features[:, 1]
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-0.1, 1.1, 200)] * 2), axis=-1).reshape(
        -1, 2
    )

    def min_signed_step(constraints):
        probabilities = fit_forest(
            features, (trend > 0).astype(int), constraints
        ).chances(grid)
        assert np.ptp(probabilities) > 0.9
        return (direction * np.diff(probabilities.reshape(200, 200))).min()

    assert min_signed_step([direction, 0]) > -1e-12
    assert min_signed_step([0, 0]) < -0.1


def test_trees_learn_xor_interaction():
    features = np.random.default_rng(2).random((4_000, 3))
    targets = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:3_000], targets[:3_000].astype(int), [0, 0, 0])
    assert np.mean((forest.chances(features[3_000:]) > 0.5) == targets[3_000:]) > 0.97
