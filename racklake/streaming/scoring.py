"""Z-score outlier detection for streaming readings against historical baselines."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.rules import is_supported
from racklake.operators.curation import valid_readings
from racklake.operators.joins import Lookup, has_hot_key
from racklake.schemas import POSITION_KEY, SERIES_KEY
from racklake.sources.files import join_path
from racklake.sources.tables import read_history
from racklake.sources.topics import open_retained_log
from racklake.sources.workspace import new_scratch_path
from racklake.streaming.runner import Sink, folder_sink, run_job

MIN_BASELINE_ROWS = 30
UNUSUAL_Z = 3.0


def compute_baselines(history: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation per series and per sensor type (null source)."""
    is_usable = (F.count("*") >= MIN_BASELINE_ROWS) & (F.min("value") < F.max("value"))
    return (
        history.filter(is_supported("sensor_type"))
        .groupingSets([SERIES_KEY, ["sensor_type"]], *SERIES_KEY)
        .agg(
            F.struct(
                F.avg("value").alias("mean"), F.stddev("value").alias("spread")
            ).alias("past"),
            is_usable.alias("usable"),
        )
        .filter("usable")
        .drop("usable")
    )


def _join_series_baseline(
    readings: DataFrame, baselines: Lookup, history: DataFrame
) -> DataFrame:
    """Add the ``of_series`` baseline column without shuffling or sorting baselines in each batch.

    Baselines too large to broadcast are partitioned and cached once. To avoid skew, baselines for
    hot keys in the history are broadcast, and their readings are salted so that they pass through
    the sort-merge join unmatched.
    """
    if baselines.is_small:
        return readings.join(baselines.hinted(), SERIES_KEY, "left")
    keys = [*SERIES_KEY, "salt"]
    is_hot_key = has_hot_key(history, SERIES_KEY)
    num_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        baselines.rows.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    hot_key_df = baselines.rows.filter(is_hot_key).select(
        *SERIES_KEY, F.col("of_series").alias("of_hot_series")
    )
    salt = F.when(
        is_hot_key, F.pmod(F.hash(*POSITION_KEY), F.lit(num_partitions)) + 1
    ).otherwise(0)
    return (
        readings.withColumn("salt", salt)
        .join(F.broadcast(hot_key_df), SERIES_KEY, "left")
        .join(partitioned.hint("merge"), keys, "left")
        .withColumn("of_series", F.coalesce("of_hot_series", "of_series"))
    )


def scoring_sinks(messages: DataFrame, root: str, history: DataFrame) -> list[Sink]:
    """Write readings more than three standard deviations from their baseline to ``unusual``.

    A series without enough history falls back to its sensor type's baseline. Baselines are
    materialized at each startup; otherwise the stream would re-aggregate the history every batch.
    """
    path = join_path(root, "baselines", uuid4().hex)
    unsalted = compute_baselines(history).selectExpr(
        *SERIES_KEY, "past AS of_series", "0 AS salt"
    )
    baselines = Lookup.of(unsalted, path)
    type_baselines = baselines.rows.filter(F.col("sensor_source").isNull())
    baseline = F.coalesce("of_series", "of_type")
    outliers = (
        _join_series_baseline(valid_readings(messages), baselines, history)
        # Safe to broadcast: at most one row per supported sensor type.
        .join(
            F.broadcast(
                type_baselines.selectExpr("sensor_type", "of_series AS of_type")
            ),
            "sensor_type",
        )
        .select(
            *POSITION_KEY,
            *SERIES_KEY,
            "value",
            F.when(F.col("of_series").isNull(), "type")
            .otherwise("series")
            .alias("baseline"),
            F.try_divide(F.col("value") - baseline["mean"], baseline["spread"]).alias(
                "z_score"
            ),
        )
        .filter(F.abs("z_score") > UNUSUAL_Z)
    )
    return [folder_sink("unusual", outliers, root)]


def stream_baseline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed readings that are outliers relative to their historical baselines."""
    root = new_scratch_path(spark, "scoring")
    history = read_history(spark, data_dir)
    messages = open_retained_log(data_dir).stream(spark)
    run_job(partial(scoring_sinks, history=history), messages, root)
    return spark.read.parquet(join_path(root, "unusual"))
