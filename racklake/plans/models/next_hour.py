"""Predict a rack's mean temperature and overheating risk for the next hour.

Both models use the previous two hours and the rack's hourly baseline, fitted on the training data.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, add_millis, floor_timestamp, utc_hour
from racklake.functions.rules import SENSOR_RULES
from racklake.plans.models import linear
from racklake.plans.models.linear import clip
from racklake.sources.files import join_path
from racklake.sources.tables import read_history
from racklake.sources.workspace import materialize, new_scratch_path


def build_hourly_samples(readings: DataFrame) -> DataFrame:
    """Aggregate temperatures per rack and hour, keeping hours whose previous hour also has data.

    The ``now``, ``before`` and ``earlier`` structs hold the statistics at lags of 0, 1 and 2 hours.
    """
    value = F.col("value")
    hour_start = F.col("hour_start")
    hourly_stats = (
        readings.filter(F.col("sensor_type") == "temperature")
        .groupBy(
            floor_timestamp("event_time", HOUR_MS).alias("hour_start"), "sensor_source"
        )
        .agg(
            F.struct(
                F.avg(value).alias("mean"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                F.max(F.struct("event_timestamp_ms", value))["value"].alias("last"),
                F.bool_or("is_anomaly").alias("overheated"),
            ).alias("now")
        )
    )
    window = Window.partitionBy("sensor_source").orderBy(hour_start)

    def lag_stats(hours: int) -> Column:
        is_expected_hour = F.lag(hour_start, hours).over(window) == add_millis(
            hour_start, -hours * HOUR_MS
        )
        return F.when(is_expected_hour, F.lag("now", hours).over(window))

    samples = hourly_stats.withColumns(
        {"before": lag_stats(1), "earlier": lag_stats(2)}
    )
    return samples.filter(F.col("before").isNotNull()).withColumn(
        "hour_of_day", utc_hour(hour_start)
    )


def _hourly_change() -> Column:
    return F.col("now.mean") - F.col("before.mean")


def _fit_hourly_baseline(samples: DataFrame, model_dir: str) -> None:
    """Save the average previous-hour temperature and hourly change per rack and hour of day."""
    baseline = samples.groupBy("sensor_source", "hour_of_day").agg(
        F.avg("before.mean").alias("usual_level"),
        # Adding 1 to the count shrinks the estimate toward zero for racks with little history.
        (F.sum(clip(_hourly_change(), -1.5, 1.5)) / (F.count("*") + 1)).alias(
            "usual_change"
        ),
    )
    baseline.write.parquet(join_path(model_dir, "usual_day"))


def _with_hourly_baseline(samples: DataFrame, model_dir: str) -> DataFrame:
    baseline = samples.sparkSession.read.parquet(join_path(model_dir, "usual_day"))
    return samples.join(baseline, ["sensor_source", "hour_of_day"], "left")


def _trend_features() -> linear.Features:
    """Build temperature difference features, each clipped to a narrow and a wide range.

    The two ranges let the model distinguish spikes, which revert, from trends, which persist.
    """
    previous_mean = F.col("before.mean")
    differences = {
        "last": F.col("before.last") - previous_mean,
        "low": F.col("before.low") - previous_mean,
        "high": F.col("before.high") - previous_mean,
        "trend": previous_mean - F.col("earlier.mean"),
        "excess": previous_mean - F.col("usual_level"),
    }
    return {
        "usual_change": F.col("usual_change"),
        **{
            f"{name}_fine": clip(value, -1.0, 1.0)
            for name, value in differences.items()
        },
        **{
            f"{name}_coarse": clip(value, -15.0, 15.0)
            for name, value in differences.items()
        },
    }


def _risk_features() -> linear.Features:
    threshold = SENSOR_RULES["temperature"].anomaly_above
    headroom = threshold - F.col("before.last") - F.zeroifnull("usual_change")
    return {
        "headroom_fine": clip(headroom, 0.0, 3.0),
        "headroom_coarse": clip(headroom, 0.0, 12.0),
        "rise": clip(F.col("before.last") - F.col("before.low"), 0.0, 5.0),
        "excess": clip(F.col("before.last") - F.col("usual_level"), 0.0, 10.0),
        "spike_before": F.col("earlier.overheated"),
    }


def train_forecast(samples: DataFrame, model_dir: str) -> None:
    """Fit and save a model of the change in hourly mean temperature.

    The label is clipped because sudden jumps are unpredictable.
    """
    _fit_hourly_baseline(samples, model_dir)
    train_df = _with_hourly_baseline(samples, model_dir)
    label = clip(_hourly_change(), -8.0, 1.5)
    linear.train(
        LinearRegression(regParam=1e-3), train_df, _trend_features(), label, model_dir
    )


def forecast(samples: DataFrame, model_dir: str) -> DataFrame:
    """Return the saved model's forecast for each sample, with the actual and previous means."""
    predicted_change = linear.predict(
        samples.sparkSession, _trend_features(), model_dir
    )
    return _with_hourly_baseline(samples, model_dir).select(
        "sensor_source",
        "hour_start",
        F.col("now.mean").alias("actual"),
        F.col("before.mean").alias("previous"),
        (F.col("before.mean") + predicted_change).alias("forecast"),
    )


def train_overheat_classifier(samples: DataFrame, model_dir: str) -> None:
    """Fit and save a classifier for whether a rack within limits overheats in the next hour."""
    _fit_hourly_baseline(samples, model_dir)
    eligible_df = _with_hourly_baseline(
        samples.filter("NOT before.overheated"), model_dir
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    linear.train(
        estimator, eligible_df, _risk_features(), F.col("now.overheated"), model_dir
    )


def predict_overheat_risk(samples: DataFrame, model_dir: str) -> DataFrame:
    """Predict the overheating probability for samples whose previous hour was within limits."""
    risk = linear.predict_probability(samples.sparkSession, _risk_features(), model_dir)
    eligible_df = _with_hourly_baseline(
        samples.filter("NOT before.overheated"), model_dir
    )
    return eligible_df.select(
        "sensor_source", "hour_start", "now.overheated", risk.alias("risk")
    )


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history = read_history(spark, data_dir)
    samples = materialize(build_hourly_samples(history))
    is_train = F.col("hour_start") < linear.holdout_start(history)
    return samples.filter(is_train), samples.filter(~is_train)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history before the holdout period, then forecast each hour within it."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model_dir = new_scratch_path(spark, "forecast-model")
    train_forecast(train_df, model_dir)
    return forecast(test_df, model_dir)


def overheating_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history before the holdout period, then predict the hourly risk within it."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model_dir = new_scratch_path(spark, "warning-model")
    train_overheat_classifier(train_df, model_dir)
    return predict_overheat_risk(test_df, model_dir)
