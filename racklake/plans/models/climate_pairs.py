"""Rack temperature-humidity models: bivariate outlier detection and a virtual humidity sensor."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_timestamp, utc_hour
from racklake.functions.rules import SENSOR_RULES
from racklake.plans.models import linear
from racklake.plans.models.linear import clip
from racklake.sources.files import join_path
from racklake.sources.tables import read_history
from racklake.sources.workspace import materialize, new_scratch_path

MIN_TRAINING_HOURS = 24
MIN_STDDEV = 0.001
MAX_CORRELATION = 0.999
# The 99.9th percentile of the score under a bivariate normal distribution.
OUTLIER_SCORE_THRESHOLD = 13.8

_SENSORS = ["temperature", "humidity"]
_PAIR_COLUMNS = ["sensor_source", "hour_start", *_SENSORS]


def build_hourly_pairs(readings: DataFrame) -> DataFrame:
    """Return mean temperature and humidity per source and UTC hour, for hours that have both."""
    sensor_type = F.col("sensor_type")
    return (
        readings.filter(sensor_type.isin(_SENSORS))
        .groupBy(
            "sensor_source", floor_timestamp("event_time", HOUR_MS).alias("hour_start")
        )
        .agg(
            *(
                F.avg(F.when(sensor_type == name, F.col("value"))).alias(name)
                for name in _SENSORS
            )
        )
        .dropna(subset=_SENSORS)
    )


def train_pair_model(pairs: DataFrame, model_dir: str) -> None:
    """Save the means, standard deviations and correlation for each source.

    Sources with too few hours, near-zero variance or near-perfect correlation are excluded.
    """
    stddevs = [F.stddev(name) for name in _SENSORS]
    correlation = F.try_divide(F.covar_samp(*_SENSORS), math.prod(stddevs))
    models = pairs.groupBy("sensor_source").agg(
        F.count("*").alias("hours"),
        *(F.avg(name).alias(f"{name}_mean") for name in _SENSORS),
        *(stddev.alias(f"{name}_spread") for name, stddev in zip(_SENSORS, stddevs)),
        correlation.alias("correlation"),
    )
    models.filter(
        (F.col("hours") >= MIN_TRAINING_HOURS)
        & (F.least("temperature_spread", "humidity_spread") >= MIN_STDDEV)
        & (F.abs("correlation") <= MAX_CORRELATION)
    ).write.parquet(model_dir)


def score_pairs(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Score each pair by its squared Mahalanobis distance under its source's saved model."""
    temperature_z, humidity_z = (
        (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")
        for name in _SENSORS
    )
    correlation = F.col("correlation")
    score = temperature_z**2 + (humidity_z - correlation * temperature_z) ** 2 / (
        1 - correlation**2
    )
    return pairs.join(
        pairs.sparkSession.read.parquet(model_dir), "sensor_source"
    ).select(
        *_PAIR_COLUMNS,
        score.alias("score"),
        (score > OUTLIER_SCORE_THRESHOLD).alias("is_outlier"),
    )


def _fit_climate_baseline(pairs: DataFrame, model_dir: str) -> None:
    """Save each source's mean temperature and humidity, overall and by hour of day."""
    total_hours = F.sum("hours")
    overall_means = {
        name: F.sum(F.col(name) * F.col("hours")) / total_hours for name in _SENSORS
    }
    hourly_means = F.map_from_entries(
        F.collect_list(F.struct("hour_of_day", F.struct(*_SENSORS)))
    )
    baseline = (
        pairs.groupBy("sensor_source", utc_hour("hour_start").alias("hour_of_day"))
        .agg(
            F.count("*").alias("hours"), *(F.avg(name).alias(name) for name in _SENSORS)
        )
        .groupBy("sensor_source")
        .agg(
            total_hours.alias("hours"),
            *(mean.alias(f"usual_{name}") for name, mean in overall_means.items()),
            hourly_means.alias("by_hour"),
        )
        .filter(F.col("hours") >= MIN_TRAINING_HOURS)
    )
    baseline.write.parquet(join_path(model_dir, "usual_climate"))


def _with_climate_baseline(pairs: DataFrame, model_dir: str) -> DataFrame:
    baseline = pairs.sparkSession.read.parquet(join_path(model_dir, "usual_climate"))
    hourly_baseline = F.try_element_at("by_hour", utc_hour("hour_start"))
    return pairs.join(baseline, "sensor_source").withColumn(
        "this_hour", hourly_baseline
    )


def _humidity_features() -> linear.Features:
    overall_deviation = F.col("temperature") - F.col("usual_temperature")
    hourly_deviation = F.col("temperature") - F.col("this_hour.temperature")
    return {
        "daily_cycle": F.col("this_hour.humidity") - F.col("usual_humidity"),
        "warmth_fine": clip(overall_deviation, -4.0, 4.0),
        "warmth_coarse": clip(overall_deviation, -15.0, 15.0),
        "surprise_fine": clip(hourly_deviation, -1.5, 1.5),
        "surprise_coarse": clip(hourly_deviation, -5.0, 5.0),
    }


def train_virtual_sensor(pairs: DataFrame, model_dir: str) -> None:
    """Fit and save per-source climate baselines and one global model of humidity deviation."""
    _fit_climate_baseline(pairs, model_dir)
    deviation = clip(F.col("humidity") - F.col("usual_humidity"), -12.0, 12.0)
    train_df = _with_climate_baseline(pairs, model_dir)
    estimator = LinearRegression(regParam=1e-3)
    linear.train(estimator, train_df, _humidity_features(), deviation, model_dir)


def estimate_humidity(hourly_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's humidity ``estimate``, given source, ``hour_start`` and temperature."""
    rule = SENSOR_RULES["humidity"]
    deviation = linear.predict(hourly_df.sparkSession, _humidity_features(), model_dir)
    estimate = clip(
        F.col("usual_humidity") + deviation, rule.plausible_low, rule.plausible_high
    )
    return _with_climate_baseline(hourly_df, model_dir).select(
        *hourly_df.columns, "usual_humidity", estimate.alias("estimate")
    )


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history = read_history(spark, data_dir)
    pairs = materialize(build_hourly_pairs(history))
    is_train = F.col("hour_start") < linear.holdout_start(history)
    return pairs.filter(is_train), pairs.filter(~is_train)


def climate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature-humidity outlier scores for each rack and hour of the holdout period."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model_dir = new_scratch_path(spark, "pairing-model")
    train_pair_model(train_df, model_dir)
    return score_pairs(test_df, model_dir)


def virtual_humidity_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate humidity for the holdout period without using its humidity readings."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model_dir = new_scratch_path(spark, "humidity-model")
    train_virtual_sensor(train_df, model_dir)
    return estimate_humidity(test_df, model_dir)
