"""Tests for model quality on held-out days and for look-ahead leakage."""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from racklake.plans.models import (
    climate_pairs,
    daily_profiles,
    fault_classifier,
    next_hour,
)
from racklake.sources.tables import table_path
from tests.compare import assert_same_rows, run_reference_sql, open_duckdb
from tests.rows import HOUR, NEW_YEAR_MS, make_input_df, reading, write_tables

CUTOFF_DAY_SQL = "(SELECT max(ingestion_time)::DATE - 2 FROM curated_history)"
RECENT_HOURS_SQL = f"""
    WITH hours AS (
        SELECT sensor_source, date_trunc('hour', event_time) AS hour_start,
               avg(value) AS mean, bool_or(is_anomaly) AS hot
        FROM curated_history WHERE sensor_type = 'temperature' GROUP BY ALL)
    SELECT sensor_source, own.hour_start, own.mean AS actual, prior.mean AS previous,
           own.hot AS overheated, prior.hot AS was_hot
    FROM hours AS own JOIN hours AS prior USING (sensor_source)
    WHERE own.hour_start = prior.hour_start + INTERVAL 1 HOUR AND own.hour_start >= {CUTOFF_DAY_SQL}
"""
RECENT_DAYS_SQL = f"""
    SELECT sensor_source, sensor_type, day, observation_count, labelled_faulty
    FROM (SELECT sensor_source, sensor_type, event_time::DATE AS day, count(*) AS observation_count
          FROM curated_history GROUP BY ALL)
    LEFT JOIN (SELECT sensor_source, sensor_type, label_day AS day,
                      arg_max(fault, label_id) <> 'none' AS labelled_faulty
               FROM fault_labels WHERE fault IS NOT NULL GROUP BY ALL)
        USING (sensor_source, sensor_type, day)
    WHERE day >= {CUTOFF_DAY_SQL}
"""


@pytest.fixture(scope="module")
def trained(spark):
    """Return a memoised runner so each model query runs once per data directory."""
    return cache(lambda query, data_dir: query(spark, data_dir))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    rank_excess = scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    return rank_excess / (~is_positive).sum()


def relative_mae(
    pdf: pd.DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> float:
    return (pdf[prediction_col] - pdf[label_col]).abs().mean() / (
        pdf[baseline_col] - pdf[label_col]
    ).abs().mean()


def assert_scored_rows(
    result_df, expected, score_col: str, min_score: float, max_score: float
):
    assert_same_rows(
        result_df.drop(score_col), expected.select(*result_df.drop(score_col).columns)
    )
    assert (
        result_df.select(score_col)
        .toPandas()[score_col]
        .between(min_score, max_score)
        .all()
    )


def test_forecast_covers_every_holdout_hour(trained, data_dir):
    expected = open_duckdb(data_dir).sql(RECENT_HOURS_SQL)
    assert_scored_rows(
        trained(next_hour.temperature_forecast, data_dir),
        expected,
        "forecast",
        -99,
        199,
    )


def test_warning_covers_every_holdout_hour_following_non_anomalous_hour(
    trained, data_dir
):
    expected = open_duckdb(data_dir).sql(RECENT_HOURS_SQL).filter("NOT was_hot")
    assert_scored_rows(
        trained(next_hour.overheating_early_warning, data_dir), expected, "risk", 0, 1
    )


def test_fault_scores_cover_every_holdout_day(trained, data_dir):
    expected = open_duckdb(data_dir).sql(RECENT_DAYS_SQL)
    result_df = trained(fault_classifier.fault_classifier, data_dir)
    assert_scored_rows(result_df, expected, "fault_score", 0, 1)


def test_humidity_is_estimated_for_every_rack_with_enough_history(trained, data_dir):
    expected = (
        run_reference_sql(data_dir, "hourly_climate_pairs")
        .select(
            "*, avg(humidity) FILTER (is_past) OVER (PARTITION BY sensor_source) AS usual_humidity,"
            "count(*) FILTER (is_past) OVER (PARTITION BY sensor_source) AS hours"
        )
        .filter("hours >= 24 AND NOT is_past")
    )
    result_df = trained(climate_pairs.virtual_humidity_sensor, data_dir)
    assert_scored_rows(result_df, expected, "estimate", 0, 100)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_persistence_baseline(trained, data_dirs, scale):
    pdf = trained(next_hour.temperature_forecast, data_dirs[scale]).toPandas()
    assert relative_mae(pdf, "actual", "forecast", "previous") <= 0.9


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.55), ("sf0.1", 0.6)])
def test_overheating_risk_meets_minimum_auc(trained, data_dirs, scale, least):
    pdf = trained(next_hour.overheating_early_warning, data_dirs[scale]).toPandas()
    assert area_under_roc(pdf["overheated"], pdf["risk"]) >= least


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fault_scores_meet_minimum_auc(trained, data_dirs, scale):
    pdf = (
        trained(fault_classifier.fault_classifier, data_dirs[scale]).dropna().toPandas()
    )
    assert area_under_roc(pdf["labelled_faulty"], pdf["fault_score"]) >= 0.75


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_virtual_sensor_beats_mean_humidity_baseline(trained, data_dirs, scale):
    pdf = trained(climate_pairs.virtual_humidity_sensor, data_dirs[scale]).toPandas()
    assert relative_mae(pdf, "humidity", "estimate", "usual_humidity") <= 0.92


@pytest.fixture
def with_other_future(data_dirs, tmp_path):
    """Return a factory that copies the edge-case tables with holdout values and labels altered."""
    original_dir = data_dirs["awkward"]
    [(cutoff,)] = open_duckdb(original_dir).sql(f"SELECT {CUTOFF_DAY_SQL}").fetchall()

    def write_perturbed_copy(sensor: str | None) -> tuple[str, str]:
        history, labels = (
            pq.read_table(table_path(original_dir, name)).to_pylist()
            for name in ("curated_history", "fault_labels")
        )
        for row in history:
            if row["sensor_type"] == sensor and row["event_time"].date() >= cutoff:
                row["value"] += 3
        for row in labels:
            if row["label_day"] >= cutoff:
                row["fault"] = "noisy"
        return original_dir, write_tables(
            tmp_path, curated_history=history, fault_labels=labels
        )

    return write_perturbed_copy


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (next_hour.temperature_forecast, "forecast"),
        (next_hour.overheating_early_warning, "risk"),
    ],
)
def test_predictions_ignore_readings_from_target_hour_onward(
    trained, with_other_future, query, score
):
    results = [
        trained(query, data_dir).toPandas()
        for data_dir in with_other_future("temperature")
    ]
    first_hour = results[0]["hour_start"].min()
    original_scores, perturbed_scores = (
        pdf[pdf["hour_start"] == first_hour]
        .sort_values("sensor_source")[score]
        .tolist()
        for pdf in results
    )
    assert original_scores and original_scores == pytest.approx(perturbed_scores)


def test_holdout_labels_do_not_leak_into_fault_scores(trained, with_other_future):
    original_df, perturbed_df = (
        trained(fault_classifier.fault_classifier, data_dir).drop("labelled_faulty")
        for data_dir in with_other_future(None)
    )
    assert_same_rows(original_df, perturbed_df, tolerance=1e-6)


def test_holdout_humidity_does_not_leak_into_estimates(trained, with_other_future):
    original_df, perturbed_df = (
        trained(climate_pairs.virtual_humidity_sensor, data_dir).drop("humidity")
        for data_dir in with_other_future("humidity")
    )
    assert_same_rows(original_df, perturbed_df, tolerance=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_profiles_are_assigned_to_nearest_centroid(spark, data_dirs, scale):
    pdf = daily_profiles.daily_profile_clusters(spark, data_dirs[scale]).toPandas()
    pdf = pdf.sort_values("sensor_source")
    hourly_means = open_duckdb(data_dirs[scale]).sql(
        "SELECT sensor_source, hour(event_time) AS hour, avg(value) AS mean "
        "FROM curated_history WHERE sensor_type = 'temperature' GROUP BY ALL"
    )
    pivoted_pdf = (
        hourly_means.df()
        .pivot(index="sensor_source", columns="hour", values="mean")
        .dropna()
    )
    profiles = np.stack(pdf["profile"])
    assert profiles == pytest.approx(
        pivoted_pdf.sub(pivoted_pdf.mean(axis=1), axis=0).to_numpy()
    )

    clusters = pd.DataFrame(profiles).groupby(pdf["cluster"].to_numpy())
    centroids = clusters.transform("mean").to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert set(pdf["cluster"]) <= {0, 1, 2, 3}
    assert pdf["distance"].to_numpy() == pytest.approx(distances.diagonal())
    assert (distances.diagonal() <= distances.min(axis=1) + 0.01).all()
    assert (pdf["distance"] ** 2).sum() <= 0.65 * (
        (profiles - profiles.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize(("hours", "racks"), [(23, 0), (24, 1)])
def test_clustering_with_fewer_racks_than_clusters(spark, tmp_path, hours, racks):
    rows = [reading(hour, NEW_YEAR_MS + hour * HOUR, hour) for hour in range(hours)]
    profiles_df = daily_profiles.build_daily_profiles(
        make_input_df(spark, "curated_history", rows)
    )
    clustered_df = daily_profiles.cluster_profiles(
        profiles_df, str(tmp_path / "centres")
    )
    assert_same_rows(clustered_df.select("cluster", "distance"), [(0, 0.0)] * racks)
    assert spark.read.parquet(str(tmp_path / "centres")).count() == racks
