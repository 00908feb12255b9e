"""End-to-end tests for the corpus pipeline. The toxic term and card number are synthetic."""

import pytest

import corpus_pipeline
from racklake.llm.bpe import Vocabulary, decode_tokens
from racklake.llm.pseudonyms import SECRET_KEY_CONF
from racklake.session import session_settings
from racklake.sources.workspace import written
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    random_text,
    write_corpus,
)

BENCHMARK_ITEM = random_text(30, 1_000)
CARD_NUMBER = "4111111111111111"
CLEAN_ROWS = [(doc_id, random_text(30, doc_id)) for doc_id in range(100, 300)]
TOXIC_ROWS = [
    (doc_id, f"{random_text(30, doc_id)} grawlix") for doc_id in range(300, 400)
]


@pytest.fixture(autouse=True)
def key(spark):
    with session_settings(spark, {SECRET_KEY_CONF: "made up for the test"}):
        yield


@pytest.fixture
def folder(tmp_path):
    shared_text = random_text(100, 2_000)
    injected_rows = [
        (1, f"{shared_text} grawlix"),
        (2, f"{shared_text} {CARD_NUMBER}"),
        (3, shared_text),
        (4, f"{random_text(50, 3_000)} {BENCHMARK_ITEM}"),
        (5, None),
    ]
    label_rows = [
        (row[0], None, int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS
    ]
    rows = injected_rows + CLEAN_ROWS + TOXIC_ROWS
    return write_corpus(
        tmp_path, documents=rows, labels=label_rows, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_removes_only_toxic_duplicate_and_contaminated_documents(spark, folder):
    rows = decode_tokens(
        corpus_pipeline.run(spark, folder), Vocabulary.load()
    ).collect()
    text_by_id = {row.doc_id: row.decoded for row in rows}
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    prefix, _, pseudonym = text_by_id.pop(2).rpartition(" ")
    assert (
        prefix == random_text(100, 2_000)
        and pseudonym != CARD_NUMBER
        and len(pseudonym) == len(CARD_NUMBER)
    )
    assert text_by_id == {5: "", **dict(CLEAN_ROWS)}


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(spark, folder):
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    docs_df = documents(spark, EDGE_CASE_ROWS)
    for _, stage in filter_stages:
        docs_df = written(stage(spark, docs_df, folder))
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] != 2**63 - 1}
    assert_filtered_rows(docs_df, expected_rows)
    assert tokenize_stage(spark, docs_df, folder).filter("round_trips").count() == len(
        expected_rows
    )


def test_pseudonymizes_card_number_with_invalid_checksum(spark, folder):
    invalid_card_number = f"{CARD_NUMBER[:-1]}2"
    docs_df = documents(spark, [(1, invalid_card_number)])
    (row,) = corpus_pipeline.replace_personal_data(spark, docs_df, folder).collect()
    assert row.text != invalid_card_number and len(row.text) == len(invalid_card_number)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
