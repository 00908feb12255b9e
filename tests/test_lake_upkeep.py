"""Tests that lake maintenance jobs are idempotent and safe to interrupt."""

import pytest
from pyspark.sql import functions as F

from racklake.operators.arrivals import arrival_days, filter_by_ingestion_date
from racklake.operators.curation import valid_readings
from racklake.operators.windows import window_averages
from racklake.plans.lake import (
    atomic_zones,
    backfill,
    compaction,
    consistency,
    daily_table,
    duplicates,
    repair,
    retention,
    versioned_rules,
)
from racklake.plans.topic.progress import catch_up_curated_zone
from racklake.sources import snapshots
from racklake.sources.snapshots import SnapshotStore
from racklake.sources.tables import read_history, read_messages, read_table
from racklake.sources.zones import CONSUMPTION, CURATED, RAW, ZONES, Zone
from tests.compare import assert_same_rows, collect_operator_metrics, run_reference_sql
from tests.rows import (
    DAY,
    HOUR,
    NEW_YEAR_MS,
    read_parquet_bytes,
    make_input_df,
    from_epoch_ms,
    message,
    payload,
    reading,
)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def small(data_dirs):
    return data_dirs["sf0.001"]


def history(spark, *days_and_values):
    rows = [
        reading(offset, NEW_YEAR_MS + day * DAY, value)
        for offset, (day, value) in enumerate(days_and_values)
    ]
    return make_input_df(spark, "curated_history", rows)


def test_backfill_overwrites_only_affected_months(spark, store):
    backfill.backfill_averages(history(spark, (-1, 10), (0, 20), (1, 25)), store)
    averages_df = backfill.backfill_averages(history(spark, (0, 30)), store)
    assert_same_rows(averages_df.select("month", "mean_value"), [(12, 10.0), (1, 30.0)])


def test_merge_preserves_existing_readings_and_files(spark, store):
    duplicates.merge_readings(store, history(spark, (0, 10), (1, 11)))
    files_before = read_parquet_bytes(store.root)
    incoming_df = history(spark, (1, 99), (2, 12), (2, 13))
    duplicates.merge_readings(store, incoming_df)
    files_after = read_parquet_bytes(store.root)
    assert files_before.items() < files_after.items()
    assert [path.parent.name for path in files_after.keys() - files_before.keys()] == [
        "day=2026-01-03"
    ]

    merged_df = duplicates.merge_readings(store, incoming_df).read(
        duplicates.UNIQUE_READINGS
    )
    assert read_parquet_bytes(store.root) == files_after
    assert_same_rows(merged_df.select("value"), [(10.0,), (11.0,), (12.0,)])


def date_from_day_offset(day_offset):
    return from_epoch_ms(NEW_YEAR_MS + day_offset * DAY).date()


def test_merge_report_scans_each_stored_row_once(spark, store):
    before = duplicates.merge_readings(store, history(spark, (0, 10), (1, 11)))
    after = duplicates.merge_readings(store, history(spark, (1, 99), (2, 12)))
    report_df = duplicates.describe_merge(before, after)
    assert sum(collect_operator_metrics(report_df, "Scan", "numOutputRows")) == 3


def test_merge_report_handles_rewritten_and_dropped_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(snapshots, "WRITES_PER_MERGE", 2)
    table = duplicates.UNIQUE_READINGS
    before = duplicates.merge_readings(store, history(spark, (0, 10), (1, 40)))
    draft = store.draft()
    draft.drop(table, {("temperature", "2026-01-01")})
    draft.commit("retention")
    after = duplicates.merge_readings(store, history(spark, (1, 99), (2, 12)))
    assert set(before.folders(table)).isdisjoint(after.folders(table))
    assert_same_rows(
        duplicates.describe_merge(before, after).drop("sensor_type"),
        [
            (date_from_day_offset(1), 1, 0, 1, 40.0, 1),
            (date_from_day_offset(2), 0, 1, 1, 12.0, 0),
        ],
    )


def test_merge_report_handles_empty_input_duplicates_and_nulls(spark, store):
    def merge_rows(*rows):
        return duplicates.merge_readings(
            store, make_input_df(spark, "curated_history", list(rows))
        )

    valid_row = reading(0, NEW_YEAR_MS, 10)
    empty_type_row = reading(1, NEW_YEAR_MS + 1, 40, sensor_type="")
    rows_with_nulls = [
        reading(2, NEW_YEAR_MS + 2, 11, sensor_source=None),
        reading(3, NEW_YEAR_MS + 3, 12, event_time=None),
        {**reading(4, NEW_YEAR_MS + 4, 0), "value": None, "is_anomaly": None},
    ]
    assert_same_rows(duplicates.describe_merge(store.snapshot(), merge_rows()), [])
    before = merge_rows(valid_row, valid_row, empty_type_row, *rows_with_nulls)
    after = merge_rows(valid_row, empty_type_row, reading(5, NEW_YEAR_MS + 5, 20))
    assert_same_rows(
        duplicates.describe_merge(before, after),
        [
            ("temperature", date_from_day_offset(0), 2, 1, 3, 15.0, 0),
            ("temperature", None, 0, 1, 1, 12.0, 0),
            ("", date_from_day_offset(0), 1, 0, 1, 40.0, 1),
        ],
    )


def test_daily_stats_resume_and_apply_each_increment_once(spark, store, small):
    messages_df = read_messages(spark, small)
    days = arrival_days(messages_df)
    daily_table.load_arrival_days(store, filter_by_ingestion_date(messages_df, days[2]))
    daily_table.merge_increment(store, read_history(spark, small), "history")
    daily_table.load_arrival_days(store, messages_df)
    daily_table.load_arrival_days(store, messages_df)
    assert store.latest_version() == len(days) + 1
    assert_same_rows(
        daily_table.read_daily_stats(store),
        run_reference_sql(small, "daily_stats_upsert"),
    )


def make_log_snapshots(spark, data_dir):
    """Return a partial log, cut off at midday and with offset gaps, then the full log twice."""
    messages_df = read_messages(spark, data_dir)
    is_before_cutoff = F.col("ingestion_time") < from_epoch_ms(NEW_YEAR_MS - 12 * HOUR)
    return [
        messages_df.filter(is_before_cutoff & (F.col("message_offset") % 5 > 0)),
        messages_df,
        messages_df,
    ]


def test_daily_stats_complete_partially_loaded_day(spark, store, small):
    daily_table.merge_increment(store, read_history(spark, small), "history")
    for messages_df in make_log_snapshots(spark, small):
        daily_table.load_arrival_days(store, messages_df)
    assert_same_rows(
        daily_table.read_daily_stats(store),
        run_reference_sql(small, "daily_stats_upsert"),
    )


def test_versioned_zones_complete_partially_loaded_day(spark, store, small):
    versions = []
    for messages_df in make_log_snapshots(spark, small):
        atomic_zones.load_new_messages(store, messages_df)
        versions.append(store.latest_version())
    assert versions == [2, 6, 6]
    assert_same_rows(store.read(RAW.table).select(*messages_df.columns), messages_df)
    readings_df = valid_readings(messages_df)
    assert_same_rows(
        store.read(CURATED.table).select(*readings_df.columns), readings_df
    )
    averages_df = window_averages(readings_df)
    assert_same_rows(
        store.read(CONSUMPTION.table).select(*averages_df.columns), averages_df
    )


def test_repair_rewrites_only_inconsistent_partitions_and_is_idempotent(
    spark, store, monkeypatch
):
    def simulate_failure(_):
        raise OSError("executor lost")

    timestamps_ms = [NEW_YEAR_MS + day * DAY for day in (-1, 0, 0, 1)]
    raw_rows = [
        message(offset, payload(timestamp=ms), ms)
        for offset, ms in enumerate(timestamps_ms)
    ]
    intact, duplicated, missing, corrected = (
        reading(offset, ms, 20.5) for offset, ms in enumerate(timestamps_ms)
    )
    misdated = reading(3, NEW_YEAR_MS + 5 * DAY, 20.5)
    expired = reading(-9, NEW_YEAR_MS, 30)
    inconsistent_rows = [
        intact,
        duplicated,
        duplicated,
        duplicated,
        misdated,
        expired,
        expired,
    ]
    averages_df = window_averages(
        make_input_df(spark, "lake_curated", [intact, misdated])
    )
    zone_dfs = (
        make_input_df(spark, "lake_raw", raw_rows * 2),
        make_input_df(spark, "lake_curated", inconsistent_rows),
        averages_df,
    )
    before = repair.import_zones(store, *zone_dfs)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(repair, "window_averages", simulate_failure)
        repair.repair_zones(store)
    assert store.latest_version() == before.version

    after = repair.repair_zones(store)
    expected_df = make_input_df(
        spark, "lake_curated", [intact, duplicated, missing, corrected, expired]
    )
    assert_same_rows(
        after.read(CURATED.table).select(*expected_df.columns), expected_df
    )
    averages_df = window_averages(expected_df)
    assert_same_rows(
        after.read(CONSUMPTION.table).select(*averages_df.columns), averages_df
    )
    quarantined_df = after.read(repair.QUARANTINE).select(
        "message_offset", "copy_count"
    )
    assert_same_rows(quarantined_df, [(1, 2), (3, 1), (-9, 1)])
    unchanged_partitions = [
        set(before.folders(zone.table)) & set(after.folders(zone.table))
        for zone in ZONES
    ]
    assert list(map(len, unchanged_partitions)) == [3, 1, 1]

    files = read_parquet_bytes(store.root)
    assert (repair.repair_zones(store).version, read_parquet_bytes(store.root)) == (
        after.version,
        files,
    )


def test_retention_rolls_up_expired_readings_into_hourly_summaries(spark, store):
    first_batch_df = history(spark, (0, 10), (1, 11), (8, 12))
    retention.load_with_retention(store, first_batch_df, "first")
    files = read_parquet_bytes(store.root)
    rerun_snapshot = retention.load_with_retention(store, first_batch_df, "first")
    assert (rerun_snapshot.version, read_parquet_bytes(store.root)) == (1, files)
    assert_same_rows(
        rerun_snapshot.read(retention.DETAIL).select("value"), [(11.0,), (12.0,)]
    )

    second_snapshot = retention.load_with_retention(
        store, history(spark, (0, 20), (9, 13)), "second"
    )
    assert_same_rows(
        second_snapshot.read(retention.DETAIL).select("value"), [(12.0,), (13.0,)]
    )
    hourly_df = second_snapshot.read(retention.HOURLY).select(
        "mean_value", "observation_count"
    )
    assert_same_rows(hourly_df, [(15.0, 2), (11.0, 1)])


def test_load_failing_after_raw_write_is_not_committed(
    spark, store, small, monkeypatch
):
    def count_zone_rows(snapshot):
        return [snapshot.read(zone.table).count() for zone in ZONES]

    def simulate_failure(_):
        raise OSError("executor lost")

    messages_df = read_messages(spark, small)
    first_day, second_day, *_ = arrival_days(messages_df)
    initial_counts = count_zone_rows(
        atomic_zones.load_day(store, messages_df, first_day)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(atomic_zones, "valid_readings", simulate_failure)
        atomic_zones.load_day(store, messages_df, second_day)
    assert (store.latest_version(), count_zone_rows(store.snapshot())) == (
        1,
        initial_counts,
    )

    for _ in range(2):
        atomic_zones.load_day(store, messages_df, second_day)
    expected = run_reference_sql(small, "atomic_zone_commit").filter("version <= 2")
    assert_same_rows(atomic_zones.describe_versions(store), expected)


def test_curated_catch_up_is_idempotent(spark, tmp_path, data_dirs):
    data_dir = data_dirs["sf0.01"]
    lake_dir = str(tmp_path)
    for _ in range(2):
        catch_up_curated_zone(
            read_table(spark, data_dir, "sink_commits"),
            read_messages(spark, data_dir),
            lake_dir,
        )
    backlog = run_reference_sql(data_dir, "curated_catch_up")
    expected = backlog.filter("is_valid").select("* EXCLUDE is_valid")
    assert_same_rows(CURATED.read(spark, lake_dir).select(*expected.columns), expected)


def test_audit_detects_missing_and_duplicate_readings_when_counts_match(
    spark, tmp_path
):
    lake_dir = str(tmp_path)
    payloads = [payload(), payload(), payload(), payload(value=999)]
    messages_df = make_input_df(
        spark, "sensor_messages", [message(*args) for args in enumerate(payloads)]
    )
    readings_df = valid_readings(messages_df)
    first_df, second_df = (
        readings_df.filter(F.col("message_offset") == offset) for offset in (0, 1)
    )
    RAW.write(messages_df, lake_dir)
    CURATED.write(first_df.union(second_df).union(second_df), lake_dir)
    CONSUMPTION.write(window_averages(first_df), lake_dir)
    expected = [("temperature", from_epoch_ms(NEW_YEAR_MS).date(), 3, 3, 1, 1, 2)]
    assert_same_rows(consistency.audit_zones(spark, lake_dir), expected)


def test_replay_leaves_raw_zone_unchanged(spark, tmp_path, small):
    lake_dir = str(tmp_path / "lake")
    RAW.write(read_messages(spark, small), lake_dir)
    files_before = read_parquet_bytes(lake_dir)
    rules_df = read_table(spark, small, "sensor_rules")
    assert (
        versioned_rules.replay_raw_zone(
            rules_df, lake_dir, str(tmp_path / "new")
        ).count()
        > 0
    )
    assert read_parquet_bytes(lake_dir) == files_before


def test_compaction_preserves_data_and_writes_one_file_per_partition(spark, data_dir):
    expected = run_reference_sql(data_dir, "curated_folder_contents").select(
        "* RENAME (arrival_days AS files_before), 1 AS files_after"
    )
    assert_same_rows(compaction.compact_curated_zone(spark, data_dir), expected)


@pytest.fixture
def fragmented(spark, tmp_path, small):
    """Return the path of a lake built from three appends, the last with an added column."""
    lake_dir = str(tmp_path / "lake")
    readings_df = valid_readings(read_messages(spark, small))
    for batch_df in (
        readings_df,
        readings_df,
        readings_df.withColumn("battery", F.lit(5)),
    ):
        CURATED.write(batch_df, lake_dir, append=True)
    return lake_dir


def test_compaction_splits_large_partitions_and_preserves_added_columns(
    spark, tmp_path, fragmented
):
    target_dir = str(tmp_path / "new")
    extended_zone = CURATED.widened({"battery": "int"})
    file_counts = compaction.compact(
        spark, fragmented, target_dir, target_file_bytes=20_000
    ).collect()
    assert all(1 <= row.files_after <= row.files_before for row in file_counts)
    assert any(row.files_after > 1 for row in file_counts)
    assert_same_rows(
        extended_zone.read(spark, target_dir), extended_zone.read(spark, fragmented)
    )
    with pytest.raises(FileExistsError):
        compaction.compact(spark, fragmented, target_dir)


def test_compaction_does_not_publish_output_with_missing_rows(
    spark, tmp_path, fragmented, monkeypatch
):
    original_write = Zone.write_as_partitioned
    monkeypatch.setattr(
        Zone,
        "write_as_partitioned",
        lambda zone, df, root: original_write(zone, df.dropna(), root),
    )
    files_before = read_parquet_bytes(fragmented)
    target_dir = str(tmp_path / "new")
    with pytest.raises(compaction.CompactionError):
        compaction.compact(spark, fragmented, target_dir)
    assert not CURATED.exists(spark, target_dir)
    assert read_parquet_bytes(fragmented) == files_before
