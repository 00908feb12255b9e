"""Approximate daily metrics from mergeable sketches, whose size does not grow with the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.functions.stats import observation_count
from racklake.sources.tables import read_history
from racklake.sources.workspace import new_scratch_path, write_table

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Sketches keep the 2^14 smallest hashes: exact up to that cardinality, about 0.8% error above it.
SKETCH_LOG_SIZE = 14
WEEK_DAYS = 7


def estimate_daily_quantiles(readings: DataFrame) -> DataFrame:
    """Return approximate percentiles per sensor type and day. Each is an observed value."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return readings.groupBy("sensor_type", utc_date("event_time").alias("day")).agg(
        observation_count(),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def build_daily_source_sketches(readings: DataFrame) -> DataFrame:
    """Build a Theta sketch of the active sources per sensor type and day."""
    # Hash the source first: sketches ignore the empty string, which is a valid source.
    sketch = F.theta_sketch_agg(F.xxhash64("sensor_source"), SKETCH_LOG_SIZE)
    return readings.groupBy("sensor_type", utc_date("event_time").alias("day")).agg(
        observation_count(), sketch.alias("sources")
    )


def estimate_active_sources(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct source counts using only the daily sketches."""
    is_current_day = F.col("age") == 0
    weekly_sketch = F.theta_union_agg("sources", SKETCH_LOG_SIZE)
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(WEEK_DAYS)))))
        .groupBy("sensor_type", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("observation_count"))).alias(
                "observation_count"
            ),
            F.max(F.when(is_current_day, F.theta_sketch_estimate("sources"))).alias(
                "day_sources"
            ),
            F.theta_sketch_estimate(weekly_sketch).alias("week_sources"),
        )
        .filter(F.col("observation_count").isNotNull())
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily value percentiles for checking whether the anomaly thresholds suit the fleet."""
    return estimate_daily_quantiles(read_history(spark, data_dir))


def approx_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the history and use them to estimate the number of active racks."""
    sketches = build_daily_source_sketches(read_history(spark, data_dir))
    return estimate_active_sources(
        write_table(sketches, new_scratch_path(spark, "source-sketches"))
    )
