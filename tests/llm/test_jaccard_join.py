"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from racklake.llm import jaccard_join
from racklake.llm.blocks import BLOCK_BYTES_CONF
from racklake.llm.jaccard_join import JaccardJoin
from racklake.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    from_sql,
    lowered,
    random_text,
)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels):
        member_ids = {
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        } - {None}
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def assert_clusters_match_reference(join, rows, width, threshold):
    actual_df = join.classes().select("doc_id", "n_shingles", "component_id")
    assert_same_rows(actual_df, brute_force_clusters(rows, width, threshold))


def test_query_matches_reference_sql(spark, data_dirs):
    actual_df = jaccard_join.near_duplicate_classes(spark, data_dirs["sf0.01"])
    assert_same_rows(actual_df, from_sql(data_dirs["sf0.01"], "near_duplicate_classes"))


def test_handles_edge_cases_short_texts_and_exact_threshold(spark):
    words = random_text(12, 30).split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} and an end"),
        (21, "Two  words"),
        (22, "two\twords\n"),
        (23, "words two"),
        (24, "X"),
        (25, " ".join(words)),
        (26, " ".join(words[:11])),
        (27, " ".join(words[:10])),
    ]
    threshold = Fraction(9, 10)
    assert_clusters_match_reference(
        JaccardJoin(documents(spark, rows), 3, threshold), rows, 3, threshold
    )


@pytest.mark.parametrize(
    ("width", "threshold", "settings"),
    [(1, Fraction(7, 10), {}), (2, Fraction(4, 5), NO_BROADCASTS)],
)
def test_finds_all_similar_pairs_in_mutated_texts_with_small_vocabulary(
    spark, width, threshold, settings
):
    rng = random.Random(width)
    vocabulary = random_text(40, 1).split()
    texts = [rng.choices(vocabulary, k=rng.randint(8, 40)) for _ in range(6)]
    while len(texts) < 250:
        variant = list(rng.choice(texts))
        pos = rng.randrange(30)
        variant[pos : pos + rng.randrange(4)] = rng.choices(
            vocabulary, k=rng.randrange(4)
        )
        texts.append(variant)
    rows = list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    min_id_by_shingles = {
        shingles(text, width): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected_edges = [
        (
            *sorted([min_id_by_shingles[left], min_id_by_shingles[right]]),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(min_id_by_shingles, 2)
        if meets_jaccard_threshold(left, right, threshold)
    ]
    with session_settings(spark, {BLOCK_BYTES_CONF: "3000", **settings}):
        join = JaccardJoin(
            documents(spark, rows), width, threshold, documents_per_part=16
        )
        assert_clusters_match_reference(join, rows, width, threshold)
        id_exprs = "least(left_id, right_id)", "greatest(left_id, right_id)"
        assert_same_rows(
            join.links().selectExpr(*id_exprs, "overlap", "union"), expected_edges
        )
        expected_duplicates = [
            (doc_id, min_id_by_shingles[shingles(text, width)]) for doc_id, text in rows
        ]
        assert_same_rows(join.copies(), expected_duplicates)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_filter = JaccardJoin._filtered

    def count_and_filter(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_filter(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_filtered", count_and_filter)
    rows = [
        (doc_id, f"{random_text(100, 1)} number{doc_id}") for doc_id in range(1_000)
    ]
    clusters_df = JaccardJoin(documents(spark, rows)).classes()
    assert_same_rows(clusters_df.groupBy("component_id").count(), [(0, 1_000)])
    assert sum(candidate_counts) < 25 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(100, 1)
    expected_rows = [
        (1, text),
        (1, random_text(9, 2)),
        (5, ""),
        (6, ""),
        (7, None),
        (None, random_text(9, 3)),
    ]
    duplicate_rows = [
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (None, random_text(9, 3)),
    ]
    assert_filtered_rows(
        jaccard_join.remove_near_duplicates(
            documents(spark, duplicate_rows + expected_rows)
        ),
        expected_rows,
    )


def test_deduplicates_rows_across_blocks(spark):
    text = random_text(100, 1)
    expected_rows = [(1, text), (3, random_text(100, 2)), (None, None)]
    duplicate_rows = [(1, text), (None, None)] * 150 + [(2, f"{text} more")]
    with session_settings(spark, {BLOCK_BYTES_CONF: "3000"}):
        assert_filtered_rows(
            jaccard_join.remove_near_duplicates(
                documents(spark, duplicate_rows + expected_rows)
            ),
            expected_rows,
        )


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.5), (3, 0), (3, 1.1)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), width, threshold)
