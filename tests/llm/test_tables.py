"""Test that labelled document sampling respects its size limit when the input has duplicates."""

from racklake.llm.tables import sample_labelled_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, labels


def test_sample_is_deduplicated_by_doc_id(spark):
    rows = [(1, "again")] * 500 + [(2, f"text {i}") for i in range(500)]
    rows += [
        (3, "alone"),
        (4, None),
        (5, None),
        (5, "beside a null"),
        (None, "no id"),
        (6, "none"),
    ]
    labels_df = labels(
        spark, "toxic", [(1, 1), (2, 0), (3, 0), (3, 1), (4, 0), (5, 1), (None, 1)]
    )
    sample_df = sample_labelled_documents(
        documents(spark, rows), labels_df, "toxic", max_ids=10
    )
    expected = [
        ("again", 1),
        ("text 99", 0),
        ("alone", 1),
        ("", 0),
        ("beside a null", 1),
    ]
    assert_same_rows(sample_df.select("text", "label"), expected)


def test_sample_respects_max_ids_and_ignores_row_order(spark):
    rows = [(i % 40, f"text {i}") for i in range(70)]
    labels_df = labels(spark, "toxic", [(doc_id, doc_id % 2) for doc_id in range(40)])
    forward_df, reversed_df = (
        sample_labelled_documents(
            documents(spark, input_rows), labels_df, "toxic", max_ids=25
        )
        for input_rows in (rows, rows[::-1])
    )
    examples = forward_df.collect()
    assert len(examples) == 25
    assert_same_rows(reversed_df, examples)
