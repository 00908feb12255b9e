"""Larger inputs increase the task count rather than the task size, without changing results."""

import json
from collections import defaultdict
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from racklake.functions.clock import DAY_MS
from racklake.operators.task_sizes import TASK_INPUT_BYTES_CONF, task_count
from racklake.plans.intake.end_to_end import run_platform
from racklake.plans.lake.compaction import compact, load_by_arrival_day
from racklake.plans.lake.duplicates import (
    deduplicate_readings,
    merge_messages_into_history,
)
from racklake.plans.lake.versioned_rules import reflag_history
from racklake.plans.series.faults import reporting_gaps
from racklake.sources.tables import read_history, table_path
from racklake.sources.topics import open_retained_log
from racklake.sources.zones import CURATED
from racklake.streaming import zone_ingest
from racklake.streaming.runner import OPEN_FILES_PER_TASK
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    NEW_YEAR_MS,
    make_arrow_table,
    message,
    payload,
    reading,
    write_tables,
)

NUM_ROWS = 8_000


@pytest.fixture
def session(spark):
    """Return a Spark session configured to split a few thousand rows across multiple tasks."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    new_session.conf.set("spark.sql.files.openCostInBytes", "1k")
    return new_session


def write_splittable(folder, table_name, rows, **other_tables):
    data_dir = write_tables(folder, **other_tables)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_path(data_dir, table_name),
        row_group_size=100,
    )
    return data_dir


@pytest.fixture(scope="module")
def backlog(tmp_path_factory):
    """Write messages for one sensor type and event day, arriving in the two hours around New Year."""
    rows = [
        message(
            offset,
            payload(timestamp=NEW_YEAR_MS + offset * 100, battery=offset),
            NEW_YEAR_MS - offset % 2,
        )
        for offset in range(NUM_ROWS)
    ]
    return write_splittable(tmp_path_factory.mktemp("backlog"), "sensor_messages", rows)


def assert_writes_balanced(files, zone):
    """Assert that the zone has all rows and no task wrote more than a third of a partition."""
    row_counts_by_partition = defaultdict(list)
    for path in files:
        if zone in path.parts:
            row_counts_by_partition[path.parent].append(pq.read_metadata(path).num_rows)
    assert sum(map(sum, row_counts_by_partition.values())) == NUM_ROWS
    assert all(
        3 * max(counts) <= sum(counts) for counts in row_counts_by_partition.values()
    )


def test_platform_splits_large_partition_across_tasks(session, backlog, tmp_path):
    statistics = run_platform(session, backlog, str(tmp_path))
    assert_same_rows(statistics, run_reference_sql(backlog, "readings_end_to_end"))
    assert_writes_balanced(Path(tmp_path, "lake").rglob("*.parquet"), "curated")


def get_input_files(df):
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_curated_ingest_splits_large_partition_across_tasks(session, backlog):
    curated_df = zone_ingest.curated_zone_ingest(session, backlog)
    assert_same_rows(curated_df, run_reference_sql(backlog, "curated_zone_ingest"))
    assert_writes_balanced(get_input_files(curated_df), "curated")


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write 20 days of readings for 20 racks, each with an outage and some duplicate rows."""
    rows = [
        reading(
            offset,
            NEW_YEAR_MS + offset * 200_000,
            offset % 50,
            sensor_source=f"site-a-rack-{offset % 20}",
        )
        for offset in range(NUM_ROWS + 200)
        if not 1_000 <= offset < 1_200
    ]
    thresholds = {"plausible_low": 0, "plausible_high": 45, "anomaly_above": 30}
    valid_from = rows[500]["event_time"]
    rule = {
        "rule_id": 1,
        "sensor_type": "temperature",
        "valid_from": valid_from,
        "unit": "C",
        **thresholds,
    }
    folder = tmp_path_factory.mktemp("history")
    return write_splittable(
        folder, "curated_history", rows + rows[::9], sensor_rules=[rule]
    )


def configure_task_count(session, data_dir, num_tasks):
    """Size tasks so the history needs `num_tasks` of them, while AQE still considers it small."""
    size_bytes = Path(table_path(data_dir, "curated_history")).stat().st_size
    session.conf.set(TASK_INPUT_BYTES_CONF, size_bytes // num_tasks + 1)
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_task_count_is_based_on_input_file_size(session, history):
    configure_task_count(session, history, 20)
    readings = read_history(session, history)
    assert task_count(readings.select("value")) == 20
    assert task_count(readings.union(readings)) == 40
    assert task_count(session.range(1 << 40)) == session.sparkContext.defaultParallelism


@pytest.mark.parametrize("tasks", [16, 32])
def test_reporting_gaps_sort_parallelism_scales_with_history_size(
    session, history, tasks
):
    configure_task_count(session, history, tasks)
    gaps = reporting_gaps(session, history)
    assert_same_rows(gaps, run_reference_sql(history, "reporting_gaps"))
    assert (gaps.count(), gaps.rdd.getNumPartitions()) == (20, tasks)


@pytest.mark.parametrize("target_file_bytes", [8_000, 1 << 20])
def test_compaction_writes_at_most_one_file_per_task(
    spark, history, tmp_path, target_file_bytes
):
    lake = str(tmp_path / "lake")
    compacted_lake = str(tmp_path / "copy")
    readings = read_history(spark, history).selectExpr(
        "* EXCEPT (ingestion_time)",
        "timestamp_seconds(message_offset % 3 * 86400) AS ingestion_time",
    )
    load_by_arrival_day(readings, lake)
    compact(spark, lake, compacted_lake, target_file_bytes)
    assert_same_rows(
        CURATED.read(spark, compacted_lake).select(*readings.columns), readings
    )
    task_ids = [
        path.name.split("-")[1] for path in Path(compacted_lake).rglob("*.parquet")
    ]
    assert len(set(task_ids)) == len(task_ids)


def test_large_partition_is_split_before_and_after_schema_evolution(session, backlog):
    curated_df = zone_ingest.curated_schema_evolution(session, backlog)
    assert_same_rows(curated_df, run_reference_sql(backlog, "curated_schema_evolution"))
    assert_writes_balanced(get_input_files(curated_df), "curated")


def run_and_count_scan_tasks(session, query, data_dir):
    """Return the query's result and the maximum task count among its single-stage scan jobs."""
    sc = session.sparkContext
    tracker = session.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        result = query(session, data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
    scan_stages = (
        tracker.getStageInfo(job.stageIds[0]) for job in jobs if len(job.stageIds) == 1
    )
    return result, max(stage.numTasks for stage in scan_stages if stage)


def test_reflag_scan_parallelism_scales_with_history_size(session, history):
    configure_task_count(session, history, 32)
    original_conf = session.conf.getAll
    changed_df, num_tasks = run_and_count_scan_tasks(session, reflag_history, history)
    assert session.conf.getAll == original_conf
    assert_same_rows(changed_df, run_reference_sql(history, "reflag_history"))
    assert num_tasks >= 32


def test_restarted_sinks_split_large_partitions_across_tasks(session, backlog):
    daily_df = zone_ingest.three_zone_restart(session, backlog)
    assert_same_rows(daily_df, run_reference_sql(backlog, "three_zone_restart"))
    for zone in ("raw", "curated"):
        assert_writes_balanced(get_input_files(daily_df), zone)


@pytest.mark.parametrize("query", [merge_messages_into_history, deduplicate_readings])
def test_deduplication_parallelism_scales_with_history_size(session, history, query):
    configure_task_count(session, history, 32)
    result, num_tasks = run_and_count_scan_tasks(session, query, history)
    assert_same_rows(result, run_reference_sql(history, query.__name__))
    assert num_tasks >= 32


def assert_tasks_stay_small(session, query, backlog, *zones):
    """Assert that, with a backlog sized for 64 tasks, each writes under half the rows per core."""
    size_bytes = Path(table_path(backlog, "sensor_messages")).stat().st_size
    session.conf.set(TASK_INPUT_BYTES_CONF, size_bytes // 64)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    original_conf = session.conf.getAll
    result = query(session, backlog)
    assert session.conf.getAll == original_conf
    assert_same_rows(result, run_reference_sql(backlog, query.__name__))
    for zone in zones:
        row_counts = [
            pq.read_metadata(path).num_rows
            for path in get_input_files(result)
            if zone in path.parts
        ]
        assert sum(row_counts) == NUM_ROWS
        assert 2 * max(row_counts) < NUM_ROWS / session.sparkContext.defaultParallelism


def test_curated_ingest_sizes_tasks_by_backlog_not_core_count(session, backlog):
    assert_tasks_stay_small(
        session, zone_ingest.curated_zone_ingest, backlog, "curated"
    )


def get_folder_write_order(spark, folder, days):
    """Ingest two passes over the days, latest first; return each task's partitions in write order."""
    rows = [
        message(offset, payload(timestamp=NEW_YEAR_MS - offset % days * DAY_MS))
        for offset in range(2 * days)
    ]
    lake = str(folder / "lake")
    log = open_retained_log(write_tables(folder, sensor_messages=rows))
    zone_ingest.ingest_available_messages(spark, log, lake, [CURATED])
    assert_same_rows(
        CURATED.read(spark, lake).select("message_offset"), zip(range(2 * days))
    )
    _, *entries = (
        Path(CURATED.path(lake), "_spark_metadata", "0").read_text().splitlines()
    )
    partitions_by_task = defaultdict(list)
    for path in (Path(json.loads(entry)["path"]) for entry in entries):
        partitions_by_task[path.name.split("-")[1]].append(path.parent)
    return list(partitions_by_task.values())


def test_task_with_few_output_partitions_skips_sort(spark, tmp_path):
    partitions_by_task = get_folder_write_order(
        spark, tmp_path, days=OPEN_FILES_PER_TASK - 1
    )
    assert any(partitions != sorted(partitions) for partitions in partitions_by_task)


def test_task_with_many_output_partitions_writes_one_file_per_partition(
    spark, tmp_path
):
    partitions_by_task = get_folder_write_order(spark, tmp_path, days=200)
    assert max(map(len, partitions_by_task)) > OPEN_FILES_PER_TASK
    assert sum(map(len, partitions_by_task)) == 200


def test_tasks_stay_small_during_replay_with_schema_evolution(session, backlog):
    assert_tasks_stay_small(
        session, zone_ingest.curated_schema_evolution, backlog, "curated"
    )


def test_failed_run_restores_session_config(session, tmp_path):
    data_dir = write_tables(tmp_path)
    # Force a failure with a log file that is not valid Parquet.
    Path(table_path(data_dir, "sensor_messages")).write_text("not a table of messages")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    original_conf = session.conf.getAll
    with pytest.raises(StreamingQueryException):
        zone_ingest.three_zone_ingest(session, data_dir)
    assert session.conf.getAll == original_conf


def test_tasks_stay_small_when_sinks_catch_up_after_restart(session, backlog):
    assert_tasks_stay_small(
        session, zone_ingest.three_zone_restart, backlog, "raw", "curated"
    )
