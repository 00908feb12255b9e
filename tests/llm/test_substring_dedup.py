"""Test suffix arrays and substring deduplication against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from racklake.llm import substring_dedup, suffix_arrays
from racklake.llm.blocks import BLOCK_BYTES_CONF
from racklake.llm.texts import Texts
from racklake.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    digest,
    documents,
    random_text,
    read_input_rows,
)

BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abcabcabc"]), max_size=25
).map(b"".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(BYTES, max_size=5))
def test_suffix_and_lcp_arrays_match_reference(texts):
    texts = texts * 2
    shard = Texts.of(pa.array(texts, pa.binary()))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_array = suffix_arrays.suffix_array(shard)
    assert list(suffix_array) == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sorted_suffixes = sorted(suffixes)
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert list(suffix_arrays.lcp_array(shard, suffix_array)) == expected


def test_merge_sorted_handles_trailing_null_bytes():
    known = np.array([b"a\0", b"c\xff"])
    strings = np.array([b"\0a", b"a\0", b"ab", b"\xffz"])
    merged, is_known = suffix_arrays.merge_sorted(known, strings)
    assert merged.tobytes() == b"\0aa\0abc\xff\xffz"
    assert list(is_known) == [False, True, False, False]


def brute_force_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        content = (text or "").encode()
        is_removed = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                is_removed[start : start + length] = True
            seen.add(content[start : start + length])
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        yield doc_id, len(content), spans, np.frombuffer(content, np.uint8)[
            ~is_removed
        ].tobytes()


def test_query_matches_reference_on_sample_documents(spark, data_dirs):
    rows = read_input_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), digest(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force_substring_dedup(rows, 100)
    ]
    assert_same_rows(
        substring_dedup.repeated_passages(spark, data_dirs["sf0.01"]), expected
    )


def test_edge_case_rows_and_minimum_length_boundary(spark):
    passage = random_text(60, 20).encode("ascii", "replace").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (20, passage),
        (21, f"<{passage[:99]}>"),
        (22, f"({passage[:100]})"),
        (23, passage[150:210]),
        (24, passage[210:270]),
        (25, LONG_TEXT[-20_000:]),
        (26, "é" * 51),
    ]
    result_df = substring_dedup.deduplicate_substrings(documents(spark, rows))
    assert_same_rows(result_df, brute_force_substring_dedup(rows, 100))


@pytest.mark.parametrize(("length", "crowd"), [(1, 9), (12, 3), (30, 10**6), (100, 20)])
def test_matches_reference_with_small_blocks_shards_and_skew_thresholds(
    spark, length, crowd
):
    rng = random.Random(length)
    parts = [random_text(rng.randint(1, 25), seed) for seed in range(12)] + [
        "ab" * 90,
        "\0" * 130,
    ]
    doc_ids = rng.sample(range(1_000), 120)
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(6)))) for doc_id in doc_ids
    ]
    with session_settings(spark, {BLOCK_BYTES_CONF: "2000"}):
        result_df = substring_dedup.deduplicate_substrings(
            documents(spark, rows), length, 400, crowd
        )
    assert_same_rows(result_df, brute_force_substring_dedup(rows, length))


@pytest.mark.parametrize("crowd", [20, 10**6])
def test_duplicate_rows_across_blocks_keep_text_exactly_once(spark, crowd):
    text = f"{random_text(30, 1)} {random_text(20, 2)} {random_text(30, 1)}"
    rows = [(50, text)] * 60 + [
        (doc_id, random_text(doc_id % 25, doc_id)) for doc_id in range(1, 99, 2)
    ]
    with session_settings(spark, {BLOCK_BYTES_CONF: "2000"}):
        result_df = substring_dedup.deduplicate_substrings(
            documents(spark, rows), 100, 400, crowd
        )
    assert_same_rows(result_df, brute_force_substring_dedup(rows, 100))


def test_texts_with_same_id_keep_shared_passage_exactly_once(spark):
    rows = [(1, f"a{random_text(30, 1)}"), (1, f"b{random_text(30, 1)}")]
    lengths_df = substring_dedup.deduplicate_substrings(documents(spark, rows)).select(
        F.length("kept")
    )
    assert_same_rows(lengths_df, [(1,), (len(rows[0][1].encode()),)])


def test_empty_input(spark):
    assert substring_dedup.deduplicate_substrings(documents(spark, [])).collect() == []
