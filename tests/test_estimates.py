"""Tests that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from racklake.plans.reports import estimates
from tests.compare import assert_same_rows, open_duckdb


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_sql = "SELECT sensor_type, event_time::DATE, list(value) FROM curated_history GROUP BY ALL"
    groups = {
        row[:2]: np.array(row[2])
        for row in open_duckdb(data_dir).sql(values_sql).fetchall()
    }
    rows = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[:2]]
        assert row.observation_count == len(values)
        for name, probability in estimates.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.002) * len(
                values
            ) - 1


def test_quantiles_stay_accurate_across_many_partitions(spark):
    row_count = 1_000_003
    readings_df = spark.range(row_count, numPartitions=40).select(
        F.lit("temperature").alias("sensor_type"),
        F.timestamp_seconds(F.lit(0)).alias("event_time"),
        (F.col("id") * 7919 % row_count / row_count).alias("value"),
    )
    row = estimates.estimate_daily_quantiles(readings_df).first()
    assert {name: row[name] for name in estimates.QUANTILES} == pytest.approx(
        estimates.QUANTILES, abs=0.002
    )


def test_low_cardinality_source_counts_are_exact(spark, data_dir):
    expected = open_duckdb(data_dir).sql("""
        SELECT sensor_type, day, count(*) FILTER (age = 0) AS observation_count,
               count(DISTINCT sensor_source) FILTER (age = 0) AS day_sources,
               count(DISTINCT sensor_source) FILTER (age BETWEEN 0 AND 6) AS week_sources
        FROM (SELECT *, day - event_time::DATE AS age
              FROM (SELECT DISTINCT sensor_type, event_time::DATE AS day FROM curated_history)
              JOIN curated_history USING (sensor_type))
        GROUP BY ALL
        """)
    assert_same_rows(estimates.approx_active_sources(spark, data_dir), expected)


def test_high_cardinality_source_counts_are_accurate_and_ignore_duplicates(spark):
    sources_per_day, daily_turnover = 100_000, 40_000
    day = F.floor(F.col("id") / sources_per_day)
    readings_df = spark.range(8 * sources_per_day).select(
        F.lit("temperature").alias("sensor_type"),
        F.timestamp_seconds(day * 86_400).alias("event_time"),
        (F.col("id") % sources_per_day + day * daily_turnover)
        .cast("string")
        .alias("sensor_source"),
    )
    counts, counts_with_duplicates = (
        estimates.estimate_active_sources(estimates.build_daily_source_sketches(df))
        .orderBy("day")
        .select("day_sources", "week_sources")
        .collect()
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    expected = [
        (sources_per_day, sources_per_day + min(day, 6) * daily_turnover)
        for day in range(8)
    ]
    assert np.array(counts) == pytest.approx(np.array(expected), rel=0.03)
