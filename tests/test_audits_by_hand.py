"""Test audits and bulk request serving on small inputs with hand-computed results."""

import pytest

from racklake.plans.intake.outbox import redundant_resends
from racklake.plans.serving.bulk import answer_latest_requests
from racklake.plans.serving.outcomes import ZONE_UNAVAILABLE_MESSAGE, serve_requests
from racklake.plans.topic.clocks import timestamp_unit_repair
from racklake.plans.topic.inspection import key_placement_audit
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    MINUTE,
    NEW_YEAR_MS,
    make_input_df,
    from_epoch_ms,
    message,
    payload,
    write_tables,
)


def at(minute):
    return NEW_YEAR_MS + minute * MINUTE


def requests(*specs):
    columns = ["request_id", "requested_at", "endpoint", "sensor_arg"]
    rows = (
        (i, from_epoch_ms(at(minute)), *fields)
        for i, (minute, *fields) in enumerate(specs)
    )
    return [dict(zip(columns, row)) for row in rows]


def test_latest_request_returns_latest_reading_as_of_request_time(spark, tmp_path):
    log = [
        message(0, payload(value=10, timestamp=at(10)), at(10)),
        message(1, payload(value=11, timestamp=at(5)), at(20)),
        message(2, payload(value=12, timestamp=at(999)), at(20)),
        message(3, payload(value=999, timestamp=at(20)), at(20)),
        message(4, payload(value=14, timestamp=at(10)), at(30)),
    ]
    specs = [(minute, "latest", "temperature") for minute in (9, 10, 29, 30, 30)]
    specs += [
        (40, "latest", "humidity"),
        (40, "latest", "co2"),
        (40, "stats", "temperature"),
    ]
    data_dir = write_tables(
        tmp_path, sensor_messages=log, read_requests=requests(*specs)
    )
    result_df = answer_latest_requests(spark, data_dir).select(
        "request_id", "value", "message_offset"
    )
    assert_same_rows(
        result_df, [(1, 10.0, 0), (2, 10.0, 0), (3, 14.0, 4), (4, 14.0, 4)]
    )


def test_serves_only_topic_data_without_curated_zone(spark, tmp_path):
    endpoints = ["sensors", "latest", "stats", "anomalies", "unknown"]
    request_rows = requests(
        *((0, name, "temperature") for name in endpoints), (-1, "latest", "humidity")
    )
    log_df = make_input_df(spark, "sensor_messages", [message(0, payload())])
    with pytest.warns(UserWarning, match="not available"):
        outcomes_df = serve_requests(
            make_input_df(spark, "read_requests", request_rows),
            None,
            log_df,
            str(tmp_path),
        )
    assert_same_rows(
        outcomes_df.drop("endpoint"),
        [
            (0, 200, "answered", 3, None),
            (1, 200, "answered", 1, None),
            (2, 404, "not_available", 0, ZONE_UNAVAILABLE_MESSAGE),
            (3, 200, "empty", 0, ZONE_UNAVAILABLE_MESSAGE),
            (4, 404, "refused", None, None),
            (5, 404, "not_found", 0, None),
        ],
    )
    latest_df = spark.read.parquet(str(tmp_path / "latest"))
    assert_same_rows(latest_df.select("request_id", "value"), [(1, 20.5)])


def test_resend_is_redundant_only_if_topic_contains_identical_reading(spark, tmp_path):
    base_row = {
        "run_id": 7,
        "sensor": "temperature",
        "value": 20.5,
        "unit": "C",
        "timestamp_ms": NEW_YEAR_MS,
        "source": "site-a-rack-1",
        "anomaly": False,
        "send_state": "failed",
        "topic": "racks",
    }
    states = [{"send_state": "pending"}, {"send_state": "delivered"}]
    variants = [{}, *states, {"topic": "other"}, {"value": 20.6}, {"anomaly": None}]
    outbox = [
        {**base_row, "send_id": i, **overrides} for i, overrides in enumerate(variants)
    ]
    log = [
        message(0, payload(), at(2)),
        message(1, payload(), at(1)),
        message(2, payload()[:-1]),
    ]
    data_dir = write_tables(tmp_path, producer_outbox=outbox, sensor_messages=log)
    expected = [
        (0, 7, "failed", 2, from_epoch_ms(at(1))),
        (1, 7, "pending", 2, from_epoch_ms(at(1))),
    ]
    assert_same_rows(redundant_resends(spark, data_dir), expected)


def test_key_placement_picks_most_frequent_partition_with_lowest_id_tiebreak(
    spark, tmp_path
):
    key_partitions = [
        ("a", 2),
        ("a", 2),
        ("a", 0),
        ("b", 5),
        ("b", 3),
        ("", 1),
        (None, 1),
    ]
    log = [
        message(offset, None, message_key=key, partition_id=partition)
        for offset, (key, partition) in enumerate(key_partitions)
    ]
    audit_df = key_placement_audit(
        spark, write_tables(tmp_path, sensor_messages=log)
    ).drop("topic")
    assert_same_rows(audit_df, [("a", 3, 2, 2, 1), ("b", 2, 2, 3, 1), ("", 1, 1, 1, 0)])


def test_timestamp_unit_is_repaired_only_if_result_is_near_ingestion_time(
    spark, tmp_path
):
    event_ms = NEW_YEAR_MS + 1_500
    stale_ms = NEW_YEAR_MS - 91 * DAY
    raw_timestamps = [
        event_ms // 1_000,
        event_ms * 1_000 + 999,
        event_ms * 10**6,
        event_ms,
        0,
        stale_ms // 1_000,
        2**62,
    ]
    log = [
        message(offset, payload(timestamp=ts))
        for offset, ts in enumerate(raw_timestamps)
    ]
    repaired_df = timestamp_unit_repair(
        spark, write_tables(tmp_path, sensor_messages=log)
    )
    event_time = from_epoch_ms(NEW_YEAR_MS + 1_000)
    assert_same_rows(
        repaired_df.select(
            "message_offset", "sent_unit", "event_timestamp_ms", "event_time"
        ),
        [
            (0, "seconds", NEW_YEAR_MS + 1_000, event_time),
            (1, "microseconds", event_ms, event_time),
            (2, "nanoseconds", event_ms, event_time),
        ],
    )
