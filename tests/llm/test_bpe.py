"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
import re
import struct
import sys

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racklake.llm import bpe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    digest,
    documents,
    read_input_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def test_round_trips_match_reference_tokenizer(spark, data_dirs, tmp_path, library):
    rng = random.Random(1)
    fragments = [
        *"  \n\t\r\x1c\x85\xa0　'sStd1²Ⅷ.!é́中😀𝒜\0",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)
    ]
    rows = [
        *read_input_rows(data_dirs["sf0.001"], "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    rows += enumerate(fuzz_texts, start=10_000)
    expected = []
    for doc_id, text in rows:
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), digest(packed), digest(decoded)))
    assert_same_rows(
        bpe.token_round_trips(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_pre_tokenization_matches_reference_for_all_code_points(library):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [
        match.span() for match in re.finditer(bpe.piece_pattern(), text)
    ] == expected


def test_applies_merges_by_rank_then_position_and_skips_stale_merges():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (11, 23): (3, 1123)}
    assert bpe.apply_merges([1, 1, 2, 3], merges) == [1123]
    assert bpe.apply_merges([1, 1, 1], merges) == [11, 1]
    assert bpe.apply_merges([1, 1, 2], merges) == [1, 12]
    assert bpe.apply_merges([], merges) == []


def test_decodes_arbitrary_token_ids(spark, library, vocabulary):
    rng = random.Random(2)
    sequences = [
        [],
        [50_256, 99_999, 0],
        *(rng.choices(range(300), k=8) for _ in range(300)),
    ]
    expected = [
        (library.decode(token_ids, skip_special_tokens=False),)
        for token_ids in sequences
    ]
    encoded_df = spark.createDataFrame(
        zip([*sequences, None, [None, -5, 0]]), "token_ids array<int>"
    )
    decoded_df = bpe.decode_tokens(encoded_df, vocabulary).select("decoded")
    assert_same_rows(decoded_df, [*expected, ("",), ("!",)])


def test_preserves_extra_columns_and_overwrites_output_columns(spark, vocabulary):
    rows = [(1, "Hello world"), (1, "Hello world"), (None, None)]
    docs_df = documents(spark, rows).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(0)}
    )
    decoded_df = bpe.decode_tokens(bpe.encode_texts(docs_df, vocabulary), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [
        "Hello world",
        "Hello world",
        "",
    ]
    assert_filtered_rows(decoded_df.drop("token_ids", "decoded", "ids_sha256"), rows)
    assert bpe.encode_texts(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
