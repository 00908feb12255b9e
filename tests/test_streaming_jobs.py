"""Streaming results do not depend on batch boundaries, restarts or replayed batches."""

from collections import Counter
from contextlib import redirect_stdout
from functools import partial
from io import StringIO
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from racklake.operators.joins import MAX_BROADCAST_BYTES_CONF
from racklake.schemas import ARRIVAL_ORDER
from racklake.session import RECOMMENDED_SETTINGS
from racklake.sources.snapshots import SnapshotStore
from racklake.sources.tables import read_history, table_path
from racklake.sources.topics import FolderLog
from racklake.sources.workspace import get_shared_dir
from racklake.streaming import (
    alarms,
    heat_humidity,
    heavy_sources,
    scoring,
    silences,
    state,
    upserts,
    windowed,
)
from racklake.streaming.runner import run_job
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NEW_YEAR_MS,
    SECOND,
    read_parquet_bytes,
    make_input_df,
    from_epoch_ms,
    message,
    payload,
)


class StreamingJobHarness:
    """Runs a streaming job one micro-batch at a time, restarting it before each batch."""

    def __init__(self, spark, folder: Path, job):
        self.spark = spark
        self.job = job
        self.root = folder / "output"
        self.log = FolderLog(str(folder / "log"))
        self.store = SnapshotStore(spark, str(self.root))

    def run(self):
        run_job(self.job, self.log.stream(self.spark), str(self.root))

    def feed(self, rows):
        self.log.extend(make_input_df(self.spark, "sensor_messages", rows))
        self.run()

    def feed_in_parts(self, data_dir, parts=4):
        table = pq.read_table(table_path(data_dir, "sensor_messages"))
        rows = table.sort_by(
            [(name, "ascending") for name in ARRIVAL_ORDER]
        ).to_pylist()
        for part in range(parts):
            self.feed(rows[part * len(rows) // parts : (part + 1) * len(rows) // parts])
            if part == 1:
                self.repeat_last_batch()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between its write and checkpoint commit."""
        for commits_dir in self.root.glob("_checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
        self.run()

    def folder(self, name):
        return self.spark.read.parquet(str(self.root / name))


def test_unusual_readings_are_written_exactly_once(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.01"]
    history = read_history(spark, data_dir)
    harness = StreamingJobHarness(
        spark, tmp_path, partial(scoring.scoring_sinks, history=history)
    )
    harness.feed_in_parts(data_dir, parts=2)
    assert_same_rows(
        harness.folder("unusual"),
        run_reference_sql(data_dir, "stream_baseline_scoring"),
    )


def message_at_minute(minute, value=40, sensor="temperature", **fields):
    timestamp_ms = NEW_YEAR_MS + minute * MINUTE
    return message(minute, payload(sensor, value, timestamp_ms, **fields), timestamp_ms)


@pytest.mark.parametrize(
    ("job", "rows_written"),
    [
        (upserts.deduplication_sinks, 1),
        (upserts.latest_cache_sinks, 1),
        (silences.silence_sinks, 1),
        (heat_humidity.heat_humidity_sinks, 2),
        (alarms.alarm_sinks, 2),
        # One day's windows are rewritten, regardless of the number of racks.
        (upserts.live_average_sinks, 10),
    ],
)
def test_single_row_batch_updates_large_store_incrementally(
    spark, tmp_path, monkeypatch, job, rows_written
):
    def read_folders_spy(store, table, folders):
        hour_partitions_read.extend(
            folders if "epoch_hour" in table.partition_by else []
        )
        return read_folders(store, table, folders)

    harness = StreamingJobHarness(spark, tmp_path, job)
    hour_partitions_read = []
    read_folders = SnapshotStore.read_folders
    anomalies = [(40, "temperature"), (95, "humidity")]
    combinations = product(range(0, 300, 60), anomalies, range(200))
    harness.feed(
        [
            message_at_minute(minute, *anomaly, source=f"rack {rack}")
            for minute, anomaly, rack in combinations
        ]
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files_before = read_parquet_bytes(harness.root)
    temp_paths_before = set(shared_dir.iterdir())
    monkeypatch.setattr(SnapshotStore, "read_folders", read_folders_spy)
    harness.feed([message_at_minute(241, source="rack 7")])
    new_files = read_parquet_bytes(harness.root).keys() - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == rows_written
    assert all(
        folder.endswith(f"epoch_hour={NEW_YEAR_MS // HOUR + 4}")
        for folder in hour_partitions_read
    )
    assert set(shared_dir.iterdir()) <= temp_paths_before


def test_state_updates_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_FOLD", 2)
    harness = StreamingJobHarness(spark, tmp_path, upserts.latest_cache_sinks)
    row_counts = []
    for minute in (1, 3, 2):
        harness.feed([message_at_minute(minute)])
        row_counts.append(harness.store.read(upserts.LATEST_READINGS.table).count())
    assert row_counts == [1, 2, 1]
    assert (
        upserts.LATEST_READINGS.read(harness.store.snapshot()).first().message_offset
        == 3
    )


def test_baselines_too_large_to_broadcast_are_not_shuffled_per_batch(
    spark, data_dirs, tmp_path
):
    spark = spark.newSession()
    data_dir = data_dirs["sf0.001"]
    spark.conf.set(MAX_BROADCAST_BYTES_CONF, 0)
    messages = FolderLog(table_path(data_dir, "sensor_messages")).stream(spark)
    (sink,) = scoring.scoring_sinks(
        messages, str(tmp_path), read_history(spark, data_dir)
    )
    query = sink.writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "done")
    )
    query.awaitTermination()
    with redirect_stdout(StringIO()) as plan:
        query.explain()
    uncached_plan = plan.getvalue().partition("InMemoryRelation")[0]
    assert uncached_plan.count("Exchange hashpartitioning") == 1


def test_anomaly_rate_alert_is_written_exactly_once_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, windowed.anomaly_rate_sinks)
    for rows in (
        [message_at_minute(1), message_at_minute(2, 20)],
        [message_at_minute(3), message_at_minute(4, 20)],
    ):
        harness.feed(rows)
        harness.repeat_last_batch()
    assert harness.folder("alerts").isEmpty()
    for closing_minute, window_starts in ((32, [-45, -30]), (200, [-45, -30, -15, 0])):
        harness.feed([message_at_minute(closing_minute, source="elsewhere")])
        harness.repeat_last_batch()
        alerts = harness.folder("alerts").select(
            "window_start", "observation_count", "anomaly_count"
        )
        assert_same_rows(
            alerts,
            [
                (from_epoch_ms(NEW_YEAR_MS + minute * MINUTE), 4, 2)
                for minute in window_starts
            ],
        )


def test_alarm_counts_three_consecutive_readings_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, alarms.alarm_sinks)
    harness.feed([message_at_minute(1)])
    harness.feed([message_at_minute(3)])
    harness.feed(
        [
            message_at_minute(2, 20),
            message_at_minute(3, 20),
            message_at_minute(4),
            message_at_minute(5, 20),
        ]
    )
    harness.feed([message_at_minute(6, 20), message_at_minute(7, 21)])
    transitions = harness.store.read(alarms.TRANSITIONS).select(
        "event_timestamp_ms", "transition", "value"
    )
    assert_same_rows(
        transitions,
        [
            (NEW_YEAR_MS + 4 * MINUTE, "raised", 40.0),
            (NEW_YEAR_MS + 7 * MINUTE, "cleared", 21.0),
        ],
    )


def test_silence_is_reported_before_rack_resumes_sending(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, silences.silence_sinks)
    harness.feed([message_at_minute(0, source="quiet"), message_at_minute(120)])
    assert silences.read_silences(harness.store.snapshot()).isEmpty()
    harness.feed([message_at_minute(121)])
    start_time = from_epoch_ms(NEW_YEAR_MS)
    assert_same_rows(
        silences.read_silences(harness.store.snapshot()), [("quiet", start_time, None)]
    )
    harness.feed([message_at_minute(180, source="quiet")])
    end_time = from_epoch_ms(NEW_YEAR_MS + 3 * HOUR)
    assert_same_rows(
        silences.read_silences(harness.store.snapshot()),
        [("quiet", start_time, end_time)],
    )


def test_heat_humidity_join_matches_readings_across_midnight(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, heat_humidity.heat_humidity_sinks)
    harness.feed([message_at_minute(-11), message_at_minute(-10)])
    harness.feed([message_at_minute(20, 95, "humidity")])
    harness.feed(
        [
            message_at_minute(20, 96, "humidity"),
            message_at_minute(50),
            message_at_minute(51),
        ]
    )
    assert_same_rows(
        harness.store.read(heat_humidity.ALERTS).select("message_offset"),
        [(-10,), (50,)],
    )


def test_session_window_extends_after_restart_with_recommended_state_store(
    spark, tmp_path
):
    spark = spark.newSession()
    provider_conf = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider_conf, RECOMMENDED_SETTINGS[provider_conf])
    harness = StreamingJobHarness(spark, tmp_path, windowed.anomaly_session_sinks)
    harness.feed([message_at_minute(0)])
    harness.feed([message_at_minute(45, 95, "humidity"), message_at_minute(91)])
    assert harness.folder("sessions").isEmpty()
    harness.feed([message_at_minute(92)])
    first_event_time = from_epoch_ms(NEW_YEAR_MS)
    last_event_time = from_epoch_ms(NEW_YEAR_MS + 45 * MINUTE)
    assert_same_rows(
        harness.folder("sessions"),
        [("site-a-rack-1", first_event_time, last_event_time, 2, 1, 1, 0)],
    )


def test_future_timestamps_are_quarantined_without_advancing_watermark(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, windowed.guarded_average_sinks)
    future_timestamps = [NEW_YEAR_MS + 10 * MINUTE + SECOND, NEW_YEAR_MS + 3_650 * DAY]
    harness.feed(
        [
            message_at_minute(0),
            *(message(ts, payload(timestamp=ts)) for ts in future_timestamps),
        ]
    )
    harness.feed([message_at_minute(1), message_at_minute(7)])
    assert_same_rows(harness.folder("averages").select("observation_count"), [(2,)])
    assert_same_rows(
        harness.folder("quarantine").select("event_timestamp_ms"),
        zip(future_timestamps),
    )


def assert_heavy_hitters(rows, exact_counts: Counter):
    total = exact_counts.total()
    reported_sources = {row.sensor_source for row in rows}
    assert len(reported_sources) == len(rows)
    assert {
        source for source, count in exact_counts.items() if count >= total / 100
    } <= reported_sources
    for row in rows:
        assert row.total_messages == total
        assert exact_counts[row.sensor_source] >= total / 200
        assert abs(row.estimated_count - exact_counts[row.sensor_source]) <= total / 500


def test_approx_heavy_sources_are_within_error_bounds(spark, data_dir):
    sources = run_reference_sql(data_dir, "decode_messages").df()["sensor_source"]
    rows = heavy_sources.approx_heavy_sources(spark, data_dir).collect()
    assert_heavy_hitters(rows, Counter(sources))


def test_heavy_sources_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, heavy_sources.heavy_source_sinks)
    batches = [
        ["early"] * 620 + ["modest"] * 290 + [f"first {i}" for i in range(20_000)],
        [f"second {i}" for i in range(20_000)],
        [f"third {i}" if i % 32 else "" for i in range(20_000)],
    ]
    for sources in batches:
        harness.feed(
            [
                message(offset, payload(source=source))
                for offset, source in enumerate(sources)
            ]
        )
        harness.repeat_last_batch()
    rows = harness.store.read(heavy_sources.HEAVY_SOURCES).collect()
    assert_heavy_hitters(
        rows, Counter(source for sources in batches for source in sources)
    )
    assert {row.sensor_source for row in rows} == {"early", ""}
