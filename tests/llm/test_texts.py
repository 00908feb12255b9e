"""Test tokenization, hashing and corpus-wide counts against Python references."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from racklake.llm.arrays import chunk_slices, sliding_argmin
from racklake.llm.blocks import (
    BLOCK_BYTES_CONF,
    BlockedCorpus,
    default_block_bytes,
    read_key_counts,
)
from racklake.llm.texts import NOT_SPACE, Texts
from racklake.session import session_settings
from tests.llm.corpus import documents, random_text

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab é\n\x00", max_size=40), max_size=6))
def test_tokens_respect_text_boundaries_and_hashes_match_only_for_equal_tokens(texts):
    words = Texts.of(pa.array(["before", *texts], pa.string())[1:]).words(NOT_SPACE)
    expected = [re.findall("[^ \n]+", text or "") for text in texts]
    tokens = (
        words.texts.cut(words.starts, words.ends)
        .to_arrow()
        .cast(pa.string())
        .to_pylist()
    )
    assert (tokens, list(words.counts)) == (sum(expected, []), list(map(len, expected)))
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=values.__getitem__) for start in starts
    ]
    assert list(sliding_argmin(np.array(values, np.uint64) << 40, width)) == expected


def test_chunks_cover_each_item_once_and_split_after_oversized_item():
    slices = list(chunk_slices(np.array([4, 4, 0, 30, 1, 1]), 10))
    assert slices == [slice(0, 4), slice(4, 6)]


def word_hashes(texts):
    return texts.words(NOT_SPACE).hashes


def test_block_pair_count_grows_at_most_linearly_with_corpus_size():
    assert default_block_bytes(0) == default_block_bytes(30 * 10**9) == 4 << 20
    for corpus_bytes in (10**9, 10**12, 10**14):
        assert (
            corpus_bytes // default_block_bytes(corpus_bytes)
        ) ** 2 <= corpus_bytes / 64


def test_duplicate_rows_are_distributed_across_blocks_without_loss(spark):
    def get_block_rows(block, messages):
        block_ids = np.full(len(block.texts), block.number)
        texts = block.texts.to_arrow()
        return pa.table(
            {"block": block_ids, "doc_id": block.doc_ids, "text": texts.cast("string")}
        )

    rows = (
        [(1, "x" * 68)] * 503
        + [(None, "")] * 400
        + [(2, "y" * 2_500)] * 2
        + [(3, "z")] * 2
    )
    with session_settings(spark, {BLOCK_BYTES_CONF: "1000"}):
        blocks = BlockedCorpus(documents(spark, rows))
    schema = "block long, doc_id long, text string"
    actual = blocks.apply(blocks.census(word_hashes), get_block_rows, schema).collect()
    assert Counter(row[1:] for row in actual) == Counter(rows)
    for doc_id, max_rows in ((1, 10), (None, 31), (2, 1), (3, 2)):
        assert (
            max(Counter(row.block for row in actual if row.doc_id == doc_id).values())
            == max_rows
        )


def test_key_counts_are_aggregated_across_blocks(spark):
    def get_word_counts(block, messages):
        words = block.texts.words(NOT_SPACE)
        tokens = block.texts.cut(words.starts, words.ends).to_arrow()
        return pa.table({"word": tokens, **read_key_counts(words.hashes, messages)})

    texts = [f"hot hot {random_text(5, i % 30)}" for i in range(50)]
    with session_settings(spark, {BLOCK_BYTES_CONF: "200"}):
        blocks = BlockedCorpus(documents(spark, enumerate(texts)))
    key_counts = blocks.census(word_hashes, homes=True)
    actual = (
        blocks.apply(key_counts, get_word_counts, "word binary, totals int, homes long")
        .distinct()
        .collect()
    )
    expected = Counter(" ".join(texts).encode().split())
    assert sorted((bytes(row.word), row.totals) for row in actual) == sorted(
        expected.items()
    )
