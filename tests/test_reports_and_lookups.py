"""Tests for reports and lookups against a populated, empty or missing data lake."""

import re
import time

import pytest
from pyspark.sql import functions as F

from racklake.plans.reports import lake_reports
from racklake.plans.serving import lookups
from racklake.sources.zones import CURATED, ZoneNotAvailable, register_views
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    DAY,
    HOUR,
    NEW_YEAR_MS,
    SECOND,
    read_parquet_bytes,
    make_input_df,
    from_epoch_ms,
    reading,
)


def create_lake(spark, lake_dir, rows) -> str:
    CURATED.write(make_input_df(spark, "curated_history", rows), str(lake_dir))
    return str(lake_dir)


def test_partition_pruning_report(spark, data_dir):
    report_df = lake_reports.partition_pruning_report(spark, data_dir)
    assert_same_rows(
        report_df.drop(*lake_reports.TIMING_COLUMNS),
        run_reference_sql(data_dir, "pruned_counts"),
    )
    full_scan_time, pruned_time, speedup = report_df.select(
        *lake_reports.TIMING_COLUMNS
    ).first()
    assert min(full_scan_time, pruned_time) >= 0
    assert speedup == (full_scan_time / pruned_time if pruned_time else 0)


def test_report_rerun_replaces_previous_output(spark, tmp_path, capsys):
    output_dir = tmp_path / "reports"
    lake_dir = create_lake(spark, tmp_path / "filled", [reading(1, NEW_YEAR_MS, 40)])
    reports = lake_reports.run_reports(spark, lake_dir, str(output_dir))
    stdout = capsys.readouterr().out
    summary = (output_dir / "summary.md").read_text()
    assert len(reports) == 4
    assert all(
        report.title in stdout and f"## {report.title}" in summary for report in reports
    )
    assert "| temperature | 40.0 | 40.0 | 40.0 |  | 100.0 | 1 |" in summary
    plan = (output_dir / lake_reports.EXPLAIN_PLAN_FILE).read_text()
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)

    (output_dir / "top_anomaly_hours" / "part-00000-old.csv").write_text("stale")
    lake_reports.run_reports(
        spark, create_lake(spark, tmp_path / "empty", []), str(output_dir)
    )
    assert [path.read_text() for path in output_dir.glob("_earlier/*/*-old.csv")] == [
        "stale"
    ]
    (hours_csv,) = (output_dir / "top_anomaly_hours").glob("*.csv")
    assert hours_csv.read_text() == "hour_utc,anomaly_count,observation_count\n"
    assert (output_dir / "summary.md").read_text().count("_No rows produced._") == 3


def test_reports_and_daily_stats_raise_with_missing_zone_path(spark, tmp_path):
    path_pattern = re.escape(str(tmp_path / "curated"))
    with pytest.raises(ZoneNotAvailable, match=path_pattern):
        lake_reports.run_reports(spark, str(tmp_path), str(tmp_path / "reports"))
    with pytest.raises(ZoneNotAvailable, match=path_pattern):
        lookups.look_up_daily_stats(spark, str(tmp_path), "humidity")


def test_anomaly_lookup_warns_and_returns_empty_for_missing_zone(spark, tmp_path):
    with pytest.warns(UserWarning, match="not available"):
        assert lookups.look_up_anomalies(spark, str(tmp_path)).collect() == []


def test_lookback_has_second_precision_and_no_upper_bound(spark, tmp_path):
    now = NEW_YEAR_MS + 12 * HOUR
    timestamps = [now - 2 * DAY - SECOND, now - 2 * DAY, now + 9 * DAY]
    lake_dir = create_lake(spark, tmp_path, [reading(ts, ts, 20) for ts in timestamps])
    stats_df = lookups.look_up_daily_stats(
        spark, lake_dir, "temperature", 2, F.lit(from_epoch_ms(now))
    )
    counts_df = stats_df.select("day", "observation_count")
    assert_same_rows(counts_df, [("2025-12-30", 1), ("2026-01-10", 1)])
    assert lookups.look_up_daily_stats(
        spark, lake_dir, "pressure", 2, F.lit(from_epoch_ms(now))
    ).isEmpty()


def test_anomaly_lookup_reads_only_required_day_partitions(spark, tmp_path):
    now = time.time_ns() // 1_000_000
    rows = [
        reading(age_days, now - age_days * DAY, 40 + age_days / 10)
        for age_days in (0, 5, 400)
    ]
    lake_dir = create_lake(
        spark, tmp_path, [*rows, reading(1, now - HOUR, 95, sensor_type="humidity")]
    )

    def get_latest_values(sensor, limit):
        return [
            row.value
            for row in lookups.look_up_anomalies(spark, lake_dir, sensor, limit).take(9)
        ]

    assert get_latest_values("temperature", 3) == [40.0, 40.5, 80.0]
    # Corrupt the oldest file so the lookup fails if it reads that partition.
    min(
        path for path in read_parquet_bytes(lake_dir) if "temperature" in str(path)
    ).write_text("unreadable")
    assert get_latest_values("temperature", 2) == [40.0, 40.5]
    assert get_latest_values(None, 2) == [40.0, 95.0]


def test_zone_with_kafka_column_names_can_be_queried(spark, tmp_path):
    df = make_input_df(
        spark,
        "curated_history",
        [reading(1, NEW_YEAR_MS, 40), reading(2, NEW_YEAR_MS, 20)],
    )
    renamed_df = df.withColumnsRenamed(
        {"partition_id": "partition", "message_offset": "offset"}
    )
    CURATED.write(renamed_df, str(tmp_path))
    assert register_views(spark, str(tmp_path)) == ["curated_readings"]
    assert_same_rows(spark.sql("SELECT avg(value) FROM curated_readings"), [(30.0,)])
    assert lookups.look_up_anomalies(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize(
    ("sensor", "days", "limit"),
    [("Temperature", 7, 50), ("humidity", 0, 0), ("humidity", 91, 1001)],
)
def test_lookups_reject_invalid_arguments(spark, sensor, days, limit):
    with pytest.raises(ValueError):
        lookups.daily_stats(CURATED.empty(spark), [sensor], days)
    with pytest.raises(ValueError):
        lookups.get_latest_anomalies(CURATED.empty(spark), [sensor], limit)
