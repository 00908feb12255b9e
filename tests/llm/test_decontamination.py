"""Test that winnowing matches exactly the same words as a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest

from racklake.llm import decontamination
from racklake.llm.texts import ALPHANUMERIC, Texts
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


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        ngram_size = min(len(words), window)
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids - {None}
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        ends = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            matched_item_ids
        ), is_contaminated


def assert_matches_reference(spark, rows, items, window=13):
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, "item_id")
    actual_df = decontamination.find_contamination(docs_df, benchmark_df, window)
    assert_same_rows(
        actual_df.drop("text_hash"), brute_force_contamination(rows, items, window)
    )


def test_query_matches_reference_sql(spark, data_dirs):
    actual_df = decontamination.benchmark_contamination(spark, data_dirs["sf0.001"])
    assert_same_rows(
        actual_df, from_sql(data_dirs["sf0.001"], "benchmark_contamination")
    )
    assert not actual_df.filter("contaminated").isEmpty()


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, " .. "),
        (3, "X"),
        (4, "ÀB AB nul joined LINE"),
        (10, LONG_TEXT[-300:]),
        (9, LONG_TEXT[-300:]),
        (9, random_text(40, 6)),
        (None, random_text(40, 7)),
        (11, f"{random_text(40, 8)[-60:]} {random_text(40, 9)[:60]}"),
    ]
    assert_matches_reference(spark, EDGE_CASE_ROWS, items * 2)


@pytest.mark.parametrize(("window", "settings"), [(13, {}), (6, NO_BROADCASTS)])
def test_handles_ties_and_near_matches_in_two_word_vocabulary(spark, window, settings):
    rng = random.Random(window)

    def generate_text(length):
        return "".join(rng.choice(["a ", "A, ", "b\n"]) for _ in range(length))

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([5, 9, 12, 13, 14, 40, 60])
    ]
    rows = [(doc_id, generate_text(rng.randrange(120))) for doc_id in range(150)]
    with session_settings(spark, settings):
        assert_matches_reference(
            spark, [*rows, (200, "a " * 300)], [*items, (20, "a " * 20)], window
        )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_reference(spark, rows, items)


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    item = random_text(13, 1)
    clean_rows = [
        (2, f"{random_text(248, 2)} {item}"),
        (3, item.rpartition(" ")[0]),
        (1, "twin"),
        (4, None),
    ]
    docs_df = documents(
        spark, [(1, f"{random_text(247, 3)} {item}"), (None, item), *clean_rows]
    )
    benchmark_df = documents(spark, [(1, item)], "item_id")
    assert_filtered_rows(
        decontamination.remove_contaminated(docs_df, benchmark_df), clean_rows
    )


def test_fingerprints_are_sparse_and_cover_every_window():
    words = Texts.of(pa.array([random_text(5_000, 1)])).words(ALPHANUMERIC)
    positions, _ = decontamination.winnow(words, 13)
    assert len(positions) < 5_000 / 3 and max(positions[1:] - positions[:-1]) <= 6
