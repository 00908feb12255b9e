"""Detect faulty sensors from one day of readings with a classifier trained on technician labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import floor_timestamp, utc_date
from racklake.operators.ordered import TIME_SLICE_MS
from racklake.plans.models import linear
from racklake.plans.models.linear import clip
from racklake.schemas import SERIES_KEY
from racklake.sources.files import join_path
from racklake.sources.tables import read_history, read_table
from racklake.sources.workspace import materialize, new_scratch_path

_SAMPLE_KEY = [*SERIES_KEY, "day"]
_SCALE_COLUMNS = ["spread", "typical_step", "mean_step", "largest_step"]
# Sensors report in hundredths. Used as an offset to avoid log(0).
_RESOLUTION = 0.01


def build_daily_samples(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute statistics per series and day, joined to the latest fault label if there is one.

    A step is the absolute difference between consecutive values within a time slice. A stuck sensor
    repeats values, a noisy one has consistently large steps, and a shifted or aberrant one has a
    high standard deviation relative to its steps.
    """
    slice_window = Window.partitionBy(
        floor_timestamp("event_time", TIME_SLICE_MS), *SERIES_KEY
    ).orderBy("event_time")
    step = F.col("step")

    def safe_log(value):
        return F.log(value + _RESOLUTION)

    daily_stats = (
        readings.groupBy(*SERIES_KEY, "event_time")
        .agg(F.min("value").alias("value"), F.count("*").alias("copies"))
        .withColumn("step", F.abs(F.col("value") - F.lag("value").over(slice_window)))
        .groupBy(*SERIES_KEY, utc_date("event_time").alias("day"))
        .agg(
            F.sum("copies").alias("observation_count"),
            F.avg((step == 0).cast("double")).alias("repeat_share"),
            safe_log(F.stddev("value")).alias("spread"),
            F.avg(safe_log(F.when(step > 0, step))).alias("typical_step"),
            safe_log(F.avg(step)).alias("mean_step"),
            safe_log(F.max(step)).alias("largest_step"),
        )
    )
    latest_labels = (
        labels.filter(F.col("fault").isNotNull())
        .groupBy(*SERIES_KEY, F.col("label_day").alias("day"))
        .agg(F.max_by(F.col("fault") != "none", "label_id").alias("labelled_faulty"))
    )
    return daily_stats.join(latest_labels, _SAMPLE_KEY, "left")


def _features() -> linear.Features:
    """Build scale features relative to the sensor type's baseline.

    The ``high_*`` hinge features give the model a second slope for large positive deviations.
    """
    deviations = {name: F.col(name) - F.col(f"usual.{name}") for name in _SCALE_COLUMNS}
    return {
        "repeat_share": clip(F.col("repeat_share"), 0.05, 0.3),
        **{name: clip(value, -1.0, 3.0) for name, value in deviations.items()},
        **{f"high_{name}": clip(value, 0.4, 3.0) for name, value in deviations.items()},
    }


def _with_baseline_scales(samples: DataFrame, model_dir: str) -> DataFrame:
    baseline = samples.sparkSession.read.parquet(join_path(model_dir, "usual_scales"))
    return samples.join(baseline, "sensor_type", "left")


def train_classifier(samples: DataFrame, model_dir: str) -> None:
    """Save the baseline scales per sensor type and a classifier fitted to the labelled samples."""
    baseline = F.struct(*(F.avg(name).alias(name) for name in _SCALE_COLUMNS)).alias(
        "usual"
    )
    samples.groupBy("sensor_type").agg(baseline).write.parquet(
        join_path(model_dir, "usual_scales")
    )
    label = F.col("labelled_faulty")
    train_df = _with_baseline_scales(samples.filter(label.isNotNull()), model_dir)
    estimator = LogisticRegression(regParam=3e-3, tol=1e-4)
    linear.train(estimator, train_df, _features(), label, model_dir)


def score_samples(samples: DataFrame, model_dir: str) -> DataFrame:
    """Predict each sample's fault probability with the saved model, without using its label."""
    score = linear.predict_probability(samples.sparkSession, _features(), model_dir)
    return _with_baseline_scales(samples, model_dir).select(
        *_SAMPLE_KEY, "observation_count", "labelled_faulty", score.alias("fault_score")
    )


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled samples before the holdout period, then score every series within it."""
    history = read_history(spark, data_dir)
    samples = materialize(
        build_daily_samples(history, read_table(spark, data_dir, "fault_labels"))
    )
    is_train = F.col("day") < utc_date(linear.holdout_start(history))
    model_dir = new_scratch_path(spark, "fault-model")
    train_classifier(samples.filter(is_train), model_dir)
    return score_samples(samples.filter(~is_train), model_dir)
