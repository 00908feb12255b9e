"""Reporting job for the curated zone, including a partition pruning benchmark."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.columns import union_all
from racklake.plans.reports.summaries import (
    compute_daily_trend,
    compute_sensor_stats,
    get_top_anomaly_hours,
)
from racklake.sources.files import Storage, join_path
from racklake.sources.report_files import Report, deliver_reports
from racklake.sources.tables import literal_table, read_history
from racklake.sources.workspace import new_scratch_path
from racklake.sources.zones import CURATED

EXPLAIN_PLAN_FILE = "partition_pruning_explain.txt"
TIMING_COLUMNS = ("unfiltered_seconds", "filtered_seconds", "speedup_factor")

_MONTH_PARTITION_COLUMNS = ("sensor_type", "year", "month")
_MEASUREMENT_SCHEMA = {
    "filter_description": "string",
    **dict.fromkeys(TIMING_COLUMNS, "double"),
    "unfiltered_count": "bigint",
    "filtered_count": "bigint",
}


def _timed_count(df: DataFrame) -> tuple[int, float]:
    start_time = time.perf_counter()
    return df.count(), time.perf_counter() - start_time


def measure_pruning(df: DataFrame, output_dir: str) -> DataFrame:
    """Benchmark a full count against a count of the largest (sensor type, year, month) partition.

    Finding that partition scans every file first, so neither count pays for a cold start. The query
    plan of the filtered count, which shows its partition filters, is saved in ``output_dir``.
    """
    spark = df.sparkSession
    largest_partition = (
        df.groupBy(*_MONTH_PARTITION_COLUMNS)
        .count()
        .orderBy(F.desc("count"), *_MONTH_PARTITION_COLUMNS)
        .first()
    )
    partition_spec = dict(zip(_MONTH_PARTITION_COLUMNS, largest_partition or ()))
    filtered_df = df
    for name, value in partition_spec.items():
        filtered_df = filtered_df.filter(F.col(name) == value)
    (full_count, full_seconds), (filtered_count, filtered_seconds) = (
        _timed_count(query_df) if partition_spec else (0, 0.0)
        for query_df in (df, filtered_df)
    )
    (plan,) = spark.sql(
        "EXPLAIN EXTENDED SELECT count(*) FROM {month}", month=filtered_df
    ).first()
    Storage(spark, output_dir).write_text(
        join_path(output_dir, EXPLAIN_PLAN_FILE), plan
    )

    description = (
        ", ".join(f"{name}={value}" for name, value in partition_spec.items())
        or "no-data"
    )
    speedup = full_seconds / filtered_seconds if filtered_seconds else 0.0
    measurement = (
        description,
        full_seconds,
        filtered_seconds,
        speedup,
        full_count,
        filtered_count,
    )
    return literal_table(spark, _MEASUREMENT_SCHEMA, [measurement])


def run_reports(spark: SparkSession, lake_root: str, output_dir: str) -> list[Report]:
    """Build and write the four reports for a lake's curated zone. Fail if the zone is missing."""
    curated = CURATED.read(spark, lake_root)
    pruning_metrics = measure_pruning(curated, output_dir)
    reports = [
        Report.of(
            "top_anomaly_hours", "Top 5 anomaly hours", get_top_anomaly_hours(curated)
        ),
        Report.of(
            "sensor_statistics", "Sensor statistics", compute_sensor_stats(curated)
        ),
        Report.of(
            "temperature_daily_evolution",
            "Temperature by day",
            compute_daily_trend(curated),
        ),
        Report.of("partition_pruning_report", "Partition pruning", pruning_metrics),
    ]
    deliver_reports(spark, reports, output_dir)
    return reports


def _read_report_metrics(
    spark: SparkSession, report: Report, output_dir: str
) -> DataFrame:
    label_col, *metric_cols = (
        name for name in report.columns if name not in TIMING_COLUMNS
    )
    report_df = report.read_csv(spark, output_dir).select(
        F.lit(report.name).alias("report"),
        "line",
        F.coalesce(label_col, F.lit("")).alias("label"),
        *(F.col(name).cast("double") for name in metric_cols),
    )
    return report_df.unpivot(
        ["report", "line", "label"], metric_cols, "measure", "amount"
    )


def _build_lake_from_history(spark: SparkSession, data_dir: str) -> str:
    lake_root = new_scratch_path(spark, "lake")
    CURATED.write(read_history(spark, data_dir), lake_root)
    return lake_root


def partition_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a curated zone and measure the speedup from pruning to one month."""
    curated = CURATED.read(spark, _build_lake_from_history(spark, data_dir))
    return measure_pruning(curated, new_scratch_path(spark, "reports"))


def lake_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job on the history and return all written metrics except the timings."""
    output_dir = new_scratch_path(spark, "reports")
    reports = run_reports(spark, _build_lake_from_history(spark, data_dir), output_dir)
    return union_all(
        _read_report_metrics(spark, report, output_dir) for report in reports
    )
