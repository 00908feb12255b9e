"""Standard summary reports over the full history. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import (
    HOUR_MS,
    floor_timestamp,
    utc_date,
    format_utc_timestamp,
)
from racklake.functions.stats import anomaly_count, observation_count, percent
from racklake.sources.tables import read_history


def get_top_anomaly_hours(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the UTC hours with the most anomalies.

    Ties are broken by highest observation count, then by earliest hour.
    """
    return (
        readings.groupBy(floor_timestamp("event_time", HOUR_MS).alias("hour_utc"))
        .agg(anomaly_count(), observation_count())
        .withColumn("hour_utc", format_utc_timestamp("hour_utc"))
        .orderBy(F.desc("anomaly_count"), F.desc("observation_count"), "hour_utc")
        .limit(top_n)
    )


def compute_sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute the mean, range, sample standard deviation and anomaly rate per sensor type."""
    return (
        readings.groupBy("sensor_type")
        .agg(
            F.avg("value").alias("global_mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.stddev("value").alias("stddev_value"),
            percent(F.count_if("is_anomaly"), F.count("*")).alias(
                "anomaly_rate_percent"
            ),
            observation_count(),
        )
        .orderBy("sensor_type")
    )


def compute_daily_trend(
    readings: DataFrame, sensor_type: str = "temperature"
) -> DataFrame:
    """Compute the mean and anomaly count per UTC event date for one sensor type."""
    return (
        readings.filter(F.col("sensor_type") == sensor_type)
        .groupBy(utc_date("event_time").alias("day_utc"))
        .agg(
            F.avg("value").alias(f"mean_{sensor_type}"),
            anomaly_count(),
            observation_count(),
        )
        .orderBy("day_utc")
    )


def top_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours in the history with the most anomalies."""
    return get_top_anomaly_hours(read_history(spark, data_dir))


def sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per sensor type over the full history."""
    return compute_sensor_stats(read_history(spark, data_dir))


def temperature_daily_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean temperature and anomaly count."""
    return compute_daily_trend(read_history(spark, data_dir))
