"""Check time series analyses that have no reference SQL against Python implementations."""

import itertools
import statistics

import numpy as np
import pytest

from racklake.plans.series import (
    baselines,
    calibration,
    episodes,
    incidents,
    signals,
    trends,
)
from racklake.session import session_settings
from racklake.sources.tables import read_history
from tests.compare import assert_same_rows, run_reference_sql, open_duckdb
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NEW_YEAR_MS,
    make_input_df,
    reading,
    write_tables,
)


def group_by_series(rows):
    for series_key, group in itertools.groupby(sorted(rows), lambda row: row[:2]):
        yield series_key, [row[2:] for row in group]


def reference_ewma(data_dir):
    columns = "sensor_source, sensor_type, event_timestamp_ms, value"
    readings = run_reference_sql(data_dir, "first_arrivals").select(columns).fetchall()
    for series_key, points in group_by_series(readings):
        prev_ts, ewma = points[0]
        for ts, value in points:
            decay = 0.5 ** ((ts - prev_ts) / HOUR)
            prev_ts = ts
            ewma = decay * ewma + (1 - decay) * value
            yield *series_key, ts, value, ewma


def test_smoothed_levels_match_reference_ewma(spark, data_dir):
    assert_same_rows(signals.smoothed_levels(spark, data_dir), reference_ewma(data_dir))


def test_ewma_stays_within_running_min_and_max(spark, data_dirs):
    rows = signals.smoothed_levels(spark, data_dirs["awkward"]).collect()
    for _, points in group_by_series(rows):
        _, values, smoothed = np.array(points).T
        assert (np.minimum.accumulate(values) <= smoothed).all()
        assert (smoothed <= np.maximum.accumulate(values)).all()


def reference_sigma_clipping(data_dir):
    query = "SELECT sensor_source, sensor_type, list(value) FROM curated_history GROUP BY ALL"
    for *series_key, values in open_duckdb(data_dir).sql(query).fetchall():
        inliers, passes = values, 0
        while passes < 10 and len(inliers) > 1:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev
            ]
            if next_inliers == inliers:
                break
            inliers, passes = next_inliers, passes + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        yield *series_key, len(inliers), len(values) - len(
            inliers
        ), passes, statistics.mean(inliers), stddev


def test_sigma_clipping_matches_reference(spark, data_dir):
    assert_same_rows(
        baselines.clipped_baselines(spark, data_dir), reference_sigma_clipping(data_dir)
    )


@pytest.mark.parametrize("max_rows_per_task", [0, 3, 1000])
def test_single_task_and_distributed_clipping_match_reference(
    spark, tmp_path, max_rows_per_task
):
    values_by_source = {
        "outlier in every pass": [0.1, 0.2] * 20 + [4.0**power for power in range(13)],
        "equal once clipped": [0.1] * 30 + [80],
        "narrow": [1000 + step / 1000 for step in range(40)],
        "single": [7],
    }
    rows = [
        reading(0, NEW_YEAR_MS, value, sensor_source=source)
        for source, values in values_by_source.items()
        for value in values
    ]
    input_dir = write_tables(tmp_path, curated_history=rows)
    actual_df = baselines.clip_outliers(
        read_history(spark, input_dir), max_rows_per_task
    )
    assert_same_rows(actual_df, reference_sigma_clipping(input_dir))


def test_distributed_clipping_matches_reference_on_full_history(spark, data_dirs):
    actual_df = baselines.clip_outliers(read_history(spark, data_dirs["sf0.01"]), 0)
    assert_same_rows(actual_df, reference_sigma_clipping(data_dirs["sf0.01"]))


def brute_force_change_points(days):
    def cost(segment):
        return statistics.pvariance(segment) * len(segment)

    means = [mean for _, mean in days]
    costs = [(cost(means[:i]) + cost(means[i:]), i) for i in range(2, len(days) - 1)]
    if costs:
        min_cost, split = min(costs)
        mean_before = statistics.mean(means[:split])
        mean_after = statistics.mean(means[split:])
        if min_cost < 0.7 * cost(means) and abs(mean_after - mean_before) > 1:
            yield days[split][0], mean_before, mean_after
            yield from brute_force_change_points(days[:split])
            yield from brute_force_change_points(days[split:])


def test_change_points_match_brute_force_search(spark, data_dir):
    daily_means = open_duckdb(data_dir).sql(
        "SELECT sensor_source, sensor_type, event_time::DATE, avg(value) "
        "FROM curated_history GROUP BY ALL"
    )
    expected = [
        (*series_key, *change_point)
        for series_key, days in group_by_series(daily_means.fetchall())
        for change_point in brute_force_change_points(days)
    ]
    assert_same_rows(trends.level_change_points(spark, data_dir), expected)


def reference_sensor_biases(data_dir):
    hourly_means = run_reference_sql(data_dir, "hourly_means").df()
    for (site, sensor), means in hourly_means.groupby(["site", "sensor_type"]):
        pivot = means.pivot(index="sensor_source", columns="hour_start", values="mean")
        present = pivot.notna().to_numpy(float)
        laplacian = np.diag(present.sum(1)) - present / present.sum(0) @ present.T
        biases = (
            np.linalg.pinv(laplacian, 1e-12)
            @ (pivot - pivot.mean()).sum(axis=1).to_numpy()
        )
        reachable = np.linalg.matrix_power(present @ present.T > 0, len(pivot))
        for source, hours, peers, bias in zip(
            pivot.index, present.sum(1), reachable.sum(1), biases
        ):
            yield source, sensor, site, int(hours), int(peers), float(bias)


def test_calibration_matches_reference(spark, data_dir):
    actual_df = calibration.calibration_offsets(spark, data_dir)
    assert_same_rows(actual_df, reference_sensor_biases(data_dir))


@pytest.mark.parametrize("max_rows_per_task", [2, 1000])
def test_calibration_of_transitively_connected_racks(
    spark, tmp_path, max_rows_per_task
):
    hours_by_rack = {
        1: [0, 1],
        2: [1, 2],
        3: [2, 3],
        4: [3],
        5: [9],
        6: [9, 10],
        7: [20, 21],
    }
    rows = [
        reading(
            0,
            NEW_YEAR_MS + hour * HOUR,
            20 + hour + rack,
            sensor_source=f"a-rack-{rack}",
        )
        for rack, hours in hours_by_rack.items()
        for hour in hours
    ]
    input_dir = write_tables(
        tmp_path, curated_history=[*rows, reading(0, NEW_YEAR_MS, 1)]
    )
    actual_df = calibration.estimate_biases(
        read_history(spark, input_dir), max_rows_per_task
    )
    assert_same_rows(actual_df, reference_sensor_biases(input_dir))
    biases = [row.bias for row in actual_df.orderBy("sensor_source").collect()]
    assert biases[:6] == pytest.approx([-1.5, -0.5, 0.5, 1.5, -0.5, 0.5])
    assert biases[6:] == [0, 0]


def test_distributed_calibration_matches_reference_on_full_history(spark, data_dirs):
    actual_df = calibration.estimate_biases(read_history(spark, data_dirs["sf0.01"]), 0)
    assert_same_rows(actual_df, reference_sensor_biases(data_dirs["sf0.01"]))


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    "excess_of",
    [
        lambda values: values * np.nan,
        lambda values: values + 50 * np.roll(values, 1)[::-1] ** 2,
    ],
    ids=["not a number", "no progress"],
)
def test_bias_solver_raises_on_non_convergence(excess_of):
    measured = np.array([3.0, -1.0, 0.5, -2.5])
    with pytest.raises(ArithmeticError, match="did not converge"):
        calibration.solve_biases(excess_of, measured, np.ones(4), np.zeros(4, int))


@pytest.mark.parametrize("edges_per_batch", [2, 1000])
def test_incidents_cluster_transitively_across_adjacent_racks(spark, edges_per_batch):
    starts = {rack: NEW_YEAR_MS + abs(rack - 9) * 30 * MINUTE for rack in range(1, 21)}
    starts.update({21: starts[20] + 30 * MINUTE + 1, 23: starts[20]})
    rows = [
        reading(rack, ts, 40, sensor_source=f"a-rack-{rack}")
        for rack, ts in starts.items()
    ]
    episodes_df = episodes.find_episodes(make_input_df(spark, "curated_history", rows))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        incidents_df = incidents.cluster_incidents(episodes_df)
    assert_same_rows(
        incidents_df.groupBy("origin_source", "episode_count", "source_count").count(),
        [("a-rack-9", 20, 20, 20), ("a-rack-21", 1, 1, 1), ("a-rack-23", 1, 1, 1)],
    )


def test_multi_day_episode_is_not_split(spark):
    rows = [reading(hour, NEW_YEAR_MS + hour * HOUR, 40) for hour in range(73)]
    (episode,) = episodes.find_episodes(
        make_input_df(spark, "curated_history", rows * 2)
    ).collect()
    assert (episode.end_ms - episode.start_ms, episode.reading_count) == (3 * DAY, 73)
