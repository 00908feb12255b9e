"""Tests for running, stopping and restarting the three-zone ingestion job."""

import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from racklake.functions.clock import MIN_EPOCH_MS, MAX_EPOCH_MS
from racklake.plans.lake.compaction import compact, compact_live_zone
from racklake.plans.reports.summaries import compute_sensor_stats
from racklake.sources import zones
from racklake.sources.topics import FolderLog
from racklake.sources.zones import CONSUMPTION, CURATED, RAW
from racklake.streaming.runner import folder_sink, run_sinks
from racklake.streaming.zone_ingest import (
    DEVICE_FIELDS,
    ingest_available_messages,
    run_zone_ingest,
)
from tests.compare import assert_same_rows
from tests.rows import (
    NEW_YEAR_MS,
    SECOND,
    read_parquet_bytes,
    make_input_df,
    message,
    payload,
)


@pytest.fixture
def log(tmp_path):
    return FolderLog(str(tmp_path / "log"))


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "lake")


def send_messages(spark, log, *seconds, **fields):
    rows = [
        message(second, payload(timestamp=NEW_YEAR_MS + second * SECOND, **fields))
        for second in seconds
    ]
    log.extend(make_input_df(spark, "sensor_messages", rows))


def read_closed_window_counts(spark, lake):
    start_seconds = (F.unix_millis("window_start") - NEW_YEAR_MS) / SECOND
    return dict(
        CONSUMPTION.read(spark, lake)
        .select(start_seconds, "observation_count")
        .collect()
    )


def test_zones_use_snappy_parquet_and_zero_padded_partitions(spark, log, lake):
    send_messages(spark, log, 10, 420)
    ingest_available_messages(spark, log, lake)
    files = read_parquet_bytes(lake)
    assert {str(path.parent.relative_to(lake)) for path in files} == {
        "raw/source=kafka/topic=racks/year=2026/month=01/day=01/hour=00",
        "curated/domain=iot/sensor_type=temperature/year=2026/month=01/day=01",
        "consumption/use_case=sensor_averages/sensor_type=temperature/year=2026/month=01",
    }
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    }
    assert codecs == {"SNAPPY"}
    ingest_available_messages(spark, log, lake)
    assert read_parquet_bytes(lake) == files


def test_windows_close_at_watermark_and_ignore_late_readings(spark, log, lake):
    send_messages(spark, log, 10, 299, 419)
    send_messages(spark, log, 9_999, value=999)
    ingest_available_messages(spark, log, lake)
    assert read_closed_window_counts(spark, lake) == {}

    send_messages(spark, log, 20, 420)
    ingest_available_messages(spark, log, lake)
    assert read_closed_window_counts(spark, lake) == {0: 3}

    send_messages(spark, log, 30, 300, 720)
    ingest_available_messages(spark, log, lake)
    assert read_closed_window_counts(spark, lake) == {0: 3, 300: 3}
    assert (RAW.read(spark, lake).count(), CURATED.read(spark, lake).count()) == (9, 8)


def test_min_and_max_supported_timestamps_are_stored(spark, log, lake):
    rows = [message(ts, payload(timestamp=ts)) for ts in (MIN_EPOCH_MS, MAX_EPOCH_MS)]
    log.extend(make_input_df(spark, "sensor_messages", rows))
    ingest_available_messages(spark, log, lake)
    curated_df = CURATED.read(spark, lake).select("year", F.unix_millis("event_time"))
    assert_same_rows(curated_df, [(1, MIN_EPOCH_MS), (9999, MAX_EPOCH_MS - 999)])
    assert_same_rows(CONSUMPTION.read(spark, lake).select("year", "month"), [(1, 1)])


def test_replaying_uncommitted_batch_does_not_duplicate_rows(spark, log, lake):
    send_messages(spark, log, 10, 20)
    ingest_available_messages(spark, log, lake, [RAW])
    for commit_file in Path(lake, "_checkpoints", "raw", "commits").iterdir():
        commit_file.unlink()
    ingest_available_messages(spark, log, lake, [RAW])
    assert RAW.read(spark, lake).count() == 2


def test_schema_evolution_does_not_rewrite_existing_files(spark, log, lake):
    send_messages(spark, log, 1, battery=10, firmware="old")
    ingest_available_messages(spark, log, lake)
    files_before = read_parquet_bytes(lake)
    send_messages(spark, log, 2, battery=20, firmware=[2, 0])
    send_messages(spark, log, 3, battery="low")
    ingest_available_messages(spark, log, lake, extra_fields=DEVICE_FIELDS)
    assert files_before.items() < read_parquet_bytes(lake).items()
    assert_same_rows(
        CURATED.widened(DEVICE_FIELDS)
        .read(spark, lake)
        .select("message_offset", *DEVICE_FIELDS),
        [(1, None, None), (2, 20, "[2,0]"), (3, None, None)],
    )


def test_timed_run_ingests_one_topic_and_stops_all_sinks(spark, log, lake, tmp_path):
    rows = [message(1, payload()), message(1, payload(), topic="other")]
    log.extend(make_input_df(spark, "sensor_messages", rows))
    start_time = time.monotonic()
    run_zone_ingest(
        spark, log, "racks", lake, str(tmp_path / "progress"), "1 second", 8
    )
    assert time.monotonic() - start_time >= 8
    assert not spark.streams.active
    assert_same_rows(RAW.read(spark, lake).select("topic"), [("racks",)])


def test_sink_failure_stops_other_sinks_and_fails_job(spark, log, lake, tmp_path):
    send_messages(spark, log, 1)
    messages = log.stream(spark)
    failing_df = messages.select(F.raise_error("disk full").cast("int").alias("never"))
    sinks = [
        folder_sink("healthy", messages, lake),
        folder_sink("broken", failing_df, lake),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_sinks(spark, sinks, str(tmp_path / "progress"), "1 second")
    assert not spark.streams.active


def test_batch_append_to_streaming_zone_is_rejected(spark, log, lake):
    send_messages(spark, log, 1)
    ingest_available_messages(spark, log, lake, [RAW])
    with pytest.raises(ValueError, match="belongs to a stream"):
        RAW.write(log.read(spark), lake, append=True)


@pytest.mark.parametrize(("cores_per_file", "most_files"), [(8, 1), (4, 2)])
def test_micro_batch_limits_files_per_partition(
    spark, log, lake, monkeypatch, cores_per_file, most_files
):
    monkeypatch.setattr(zones, "CORES_PER_FILE", cores_per_file)
    rows = [
        message(offset, payload(timestamp=NEW_YEAR_MS + offset * 1_000 * SECOND))
        for offset in range(400)
    ]
    log.extend(make_input_df(spark, "sensor_messages", rows).repartition(16))
    ingest_available_messages(spark, log, lake, [RAW, CURATED])
    assert (
        max(Counter(path.parent for path in read_parquet_bytes(lake)).values())
        == most_files
    )


def test_live_zone_compaction_between_batches_preserves_all_rows(
    spark, log, lake, tmp_path
):
    def assert_curated_offsets(root, expected_offsets):
        curated_df = CURATED.read(spark, root)
        assert_same_rows(curated_df.select("message_offset"), zip(expected_offsets))
        assert compute_sensor_stats(curated_df).first().observation_count == len(
            expected_offsets
        )

    sent_offsets = []
    for seconds, files_before in (([5, 6, 7], 2), ([1, 2, 3], 3)):
        for second in seconds:
            send_messages(spark, log, second)
            ingest_available_messages(spark, log, lake, [CURATED])
        sent_offsets += seconds
        assert_curated_offsets(lake, sent_offsets)
        (compaction_stats,) = compact_live_zone(spark, lake).collect()
        assert (compaction_stats.files_before, compaction_stats.files_after) == (
            files_before,
            1,
        )
        assert_curated_offsets(lake, sent_offsets)
    assert compact_live_zone(spark, lake) is None
    scanned_files = (
        CURATED.scans(spark, lake)[-1].select("_metadata.file_name").distinct()
    )
    assert scanned_files.count() == 1

    compacted_lake = str(tmp_path / "copy")
    compact(spark, lake, compacted_lake)
    with pytest.raises(ValueError, match="written by batches"):
        ingest_available_messages(spark, log, compacted_lake, [CURATED])
    assert_curated_offsets(compacted_lake, sent_offsets)
