"""Tests that published messages match the queued readings and accepted submissions."""

import json
import re

import pytest
from pyspark.sql import functions as F

from racklake.plans.intake import end_to_end, outbox, receipts, submissions
from racklake.schemas import PAYLOAD_SCHEMA
from racklake.sources.generator import generate_outbox
from racklake.sources.snapshots import SnapshotStore
from racklake.sources.tables import read_table
from racklake.sources.topics import FolderLog
from tests.compare import assert_same_rows, run_reference_sql, open_duckdb
from tests.rows import NEW_YEAR_MS, make_input_df, from_epoch_ms


def assert_compact_json(messages_df):
    for row in messages_df.withColumnRenamed("timestamp_ms", "timestamp").collect():
        assert list(json.loads(row.raw_json).items()) == [
            (name, row[name]) for name in PAYLOAD_SCHEMA
        ]
        assert not re.search(r"\s", re.sub(r'"(\\.|[^"\\])*"', "", row.raw_json))


def test_queued_readings_are_published_unchanged_and_in_order(spark, data_dir):
    published_df = outbox.publish_readings(spark, data_dir)
    assert_same_rows(
        published_df.drop("raw_json"), run_reference_sql(data_dir, "queued_readings")
    )
    assert_compact_json(published_df)


def test_accepted_submissions_are_normalised_and_published(spark, data_dir):
    published_df = submissions.submission_intake(spark, data_dir)
    assert_same_rows(
        published_df.drop("raw_json"),
        run_reference_sql(data_dir, "accepted_submissions"),
    )
    assert_compact_json(published_df)


def test_dry_run_publishes_nothing(spark, data_dirs, tmp_path):
    outbox_df = read_table(spark, data_dirs["sf0.001"], "producer_outbox")
    assert (
        outbox.publish_outbox(
            outbox_df, FolderLog(str(tmp_path / "log")), dry_run=True
        ).count()
        > 0
    )
    assert not list(tmp_path.iterdir())


def check_bodies(spark, bodies):
    request = {
        "received_at": from_epoch_ms(NEW_YEAR_MS),
        "content_type": "application/json",
    }
    rows = [
        {**request, "submission_id": index, "body": body}
        for index, body in enumerate(bodies)
    ]
    return submissions.check_submissions(
        make_input_df(spark, "reading_submissions", rows)
    )


def test_validation_reports_first_failed_check(spark):
    # Synthetic request bodies, nearly all deliberately invalid.
    valid_fields = '"sensor":"temperature","value":36.8,"source":"a"'
    cases = {
        "": (201, None, None),
        ',"value":" 3.68e1 ","unit":"C","timestamp":-0': (201, None, None),
        ',"value":true,"extra":{"a":1,"a":2}': (201, None, None),
        "} {": (400, "bad_request", "body"),
        ',"value":NaN': (422, "invalid_value", "range"),
        ',"value":-Infinity': (422, "invalid_value", "range"),
        ',"value":+Infinity': (400, "bad_request", "body"),
        ',"value":NaN0': (400, "bad_request", "body"),
        ',"extra":[NaN, Infinity],"source":"a\\", NaN,","timestamp":true': (
            201,
            None,
            None,
        ),
        ',"sensor":["temperature"]': (400, "bad_request", "sensor_text"),
        ',"sensor":"noise","value":null': (422, "invalid_sensor", "sensor"),
        ',"value":"Infinity"': (422, "invalid_value", "range"),
        ',"value":" -nAn "': (422, "invalid_value", "range"),
        ',"value":"+INF"': (422, "invalid_value", "range"),
        ',"value":"infinite"': (400, "bad_request", "numeric"),
        ',"value":1e999,"source":""': (422, "invalid_value", "range"),
        ',"value":85.001': (422, "invalid_value", "range"),
        ',"source":"\\u2003","unit":"F"': (400, "bad_request", "source"),
        ',"unit":null,"timestamp":null': (422, "invalid_unit", "unit"),
        ',"timestamp":1e3': (400, "bad_request", "timestamp"),
        ',"timestamp":9223372036854775808': (400, "bad_request", "timestamp"),
    }
    validation_df = check_bodies(
        spark, [f"{{{valid_fields}{suffix}}}" for suffix in cases]
    )
    expected = [(index, *result) for index, result in enumerate(cases.values())]
    assert_same_rows(
        validation_df.select(*submissions.VALIDATION_RESULT_COLUMNS), expected
    )


def test_rejections_include_descriptive_error_messages(spark):
    # Synthetic request bodies, all but the first deliberately invalid.
    expected_errors = {
        '{"sensor":"humidity","value":5,"source":"a"}': None,
        '{"sensor":null}': "The body lacks source, value.",
        '{"sensor":"co2","value":5,"source":"a"}': "The sensor type 'co2' is not supported.",
        '{"sensor":"humidity","value":500,"source":"a"}': "No humidity sensor can measure 500.0.",
        '{"sensor":"humidity","value":5,"source":"a","unit":"C"}': "The unit of humidity is '%'.",
    }
    validation_df = check_bodies(spark, expected_errors).select(
        "submission_id", "message"
    )
    assert_same_rows(validation_df, enumerate(expected_errors.values()))


def test_end_to_end_run_writes_rejected_rows_and_report(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.001"]
    stats_df = end_to_end.run_platform(spark, data_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        *submissions.VALIDATION_RESULT_COLUMNS
    )
    assert_same_rows(
        rejected_df,
        run_reference_sql(data_dir, "validate_submissions").filter("status <> 201"),
    )
    report_path = str(tmp_path / "reports" / "sensor_statistics")
    assert_same_rows(
        spark.read.csv(report_path, stats_df.schema, header=True), stats_df
    )


def test_publishing_supports_sparse_ids_across_int64_range(spark, tmp_path):
    ids = [-(2**63), -5, 0, 10**15, 2**63 - 1]
    sparse_id = F.lit(ids).cast("array<bigint>")[F.col("number").cast("int")]
    outbox_df = generate_outbox(spark, 5).withColumn("number", F.col("send_id"))
    outbox_df = outbox_df.withColumns(
        {"send_id": sparse_id, "sensor": F.lit("humidity")}
    )
    published_df = outbox.publish_outbox(outbox_df, FolderLog(str(tmp_path / "queued")))
    assert_same_rows(
        outbox.with_key_sequence(published_df).select("key_sequence", "send_order"),
        enumerate(ids, start=1),
    )

    request = {
        "received_at": from_epoch_ms(NEW_YEAR_MS),
        "content_type": "application/json",
    }
    body = '{"sensor":"humidity","value":5,"source":"a"}'
    rows = [
        {**request, "submission_id": submission_id, "body": body}
        for submission_id in reversed(ids)
    ]
    submissions_df = make_input_df(spark, "reading_submissions", rows)
    log = FolderLog(str(tmp_path / "posted"))
    published_df = submissions.ingest_submissions(
        submissions_df, log, str(tmp_path / "rejects")
    )
    assert_same_rows(
        published_df.select("message_offset", "send_order"), enumerate(ids)
    )


def test_receipts_match_sent_messages_and_continue_from_existing_offsets(
    spark, data_dir
):
    receipts_df = receipts.outbox_delivery_receipts(spark, data_dir)
    columns = ["send_id", "topic", "message_key", "value", "timestamp_ms", "source"]
    assert_same_rows(
        receipts_df.select(*columns),
        run_reference_sql(data_dir, "queued_readings").select(*columns),
    )

    max_offsets_sql = "SELECT topic, partition_id, max(message_offset) FROM sensor_messages GROUP BY ALL"
    max_offsets = {
        row[:2]: row[2] for row in open_duckdb(data_dir).sql(max_offsets_sql).fetchall()
    }
    rows = receipts_df.orderBy("send_id").collect()
    partition_by_key = {}
    for index, row in enumerate(rows):
        assert row.attempt == 1 + (index >= len(rows) // 2)
        assert (
            partition_by_key.setdefault((row.topic, row.message_key), row.partition_id)
            == row.partition_id
        )
        if not any(topic == row.topic for topic, _ in max_offsets):
            max_offsets[row.topic, 0] = -1
        max_offsets[row.topic, row.partition_id] += 1
        assert row.message_offset == max_offsets[row.topic, row.partition_id]


def test_delivery_records_counts_per_attempt_and_retries_without_duplicates(
    spark, tmp_path
):
    outbox_df = generate_outbox(spark, 21)
    log = FolderLog(str(tmp_path / "log"))
    store = SnapshotStore(spark, str(tmp_path / "receipts"))
    with pytest.raises(receipts.DeliveryFailed, match="Attempt 1"):
        receipts.deliver_outbox(outbox_df, receipts.FailingLog(log.path), store)
    assert store.read(receipts.RECEIPTS).count() == 10
    for _ in range(2):
        assert (
            receipts.deliver_outbox(outbox_df, log, store).count()
            == log.read(spark).count()
            == 21
        )
    delivery_counts_df = store.read(receipts.TALLIES)
    assert_same_rows(
        delivery_counts_df.filter("sensor IS NULL").drop("sensor"),
        [(1, 11, 10, 1, 2), (2, 11, 11, 0, 2), (3, 0, 0, 0, 0)],
    )
    assert_same_rows(
        delivery_counts_df.filter("attempt = 1 AND sensor IS NOT NULL").select(
            "sensor", "sent", "failed"
        ),
        [("temperature", 4, 0), ("humidity", 4, 1), ("pressure", 3, 0)],
    )
