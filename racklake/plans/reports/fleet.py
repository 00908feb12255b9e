"""Reports that compare racks and sites. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.functions.stats import (
    anomaly_count,
    merge_summaries,
    observation_count,
    percent,
    summary_aggregates,
)
from racklake.functions.text import site_of
from racklake.operators.ordered import top_n_per_group
from racklake.schemas import SERIES_KEY
from racklake.sources.tables import read_history
from racklake.sources.workspace import materialize

_TYPE_DAY_KEY = ["sensor_type", "day"]


def roll_up_sites(readings: DataFrame) -> DataFrame:
    """Compute daily statistics at the source, site and fleet levels.

    Readings are aggregated once by source; the higher levels merge those much smaller summaries.
    """
    source_summaries = (
        readings.groupBy(*SERIES_KEY, utc_date("event_time").alias("day"))
        .agg(*summary_aggregates())
        .withColumns({"site": site_of("sensor_source"), "fleet": F.lit("")})
        .withColumnRenamed("sensor_source", "source")
    )
    levels = ["source", "site", "fleet"]
    id_cols = [name for name in source_summaries.columns if name not in levels]
    return (
        source_summaries.unpivot(id_cols, levels, "level", "name")
        .groupBy(*_TYPE_DAY_KEY, "level", "name")
        .agg(F.count("*").alias("source_count"), *merge_summaries())
    )


def get_top_anomaly_sources(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top sources by anomaly count per sensor type and day, with their anomaly share."""
    anomalous_sources = materialize(
        readings.groupBy(*SERIES_KEY, utc_date("event_time").alias("day"))
        .agg(anomaly_count(), observation_count())
        .filter(F.col("anomaly_count") > 0)
    )
    totals = anomalous_sources.groupBy(*_TYPE_DAY_KEY).agg(
        F.sum("anomaly_count").alias("all_anomalies")
    )
    order_by = [F.desc("anomaly_count"), F.desc("observation_count"), "sensor_source"]
    return (
        top_n_per_group(anomalous_sources, _TYPE_DAY_KEY, order_by, top_n)
        .join(totals, _TYPE_DAY_KEY)
        .select(
            *_TYPE_DAY_KEY,
            "place",
            "sensor_source",
            "anomaly_count",
            "observation_count",
            (F.col("anomaly_count") / F.col("all_anomalies")).alias("anomaly_share"),
        )
    )


def audit_flags(readings: DataFrame) -> DataFrame:
    """Compare the producer's anomaly flags with the platform's for each source."""
    platform_flag = F.col("is_anomaly")
    producer_flag = F.col("producer_anomaly")
    missed_count = F.count_if(platform_flag & ~producer_flag)
    return readings.groupBy("sensor_source").agg(
        observation_count(),
        F.count_if(platform_flag & producer_flag).alias("confirmed_count"),
        missed_count.alias("missed_count"),
        F.count_if(producer_flag & ~platform_flag).alias("false_alarm_count"),
        percent(F.count_if(platform_flag != producer_flag), F.count("*")).alias(
            "disagreement_percent"
        ),
        percent(missed_count, F.count_if(platform_flag)).alias("missed_percent"),
    )


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the history into daily statistics at the rack, site and fleet levels."""
    return roll_up_sites(read_history(spark, data_dir))


def worst_sources_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five racks with the most anomalies per day and sensor type, for maintenance."""
    return get_top_anomaly_sources(read_history(spark, data_dir))


def producer_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the false negatives and false positives in each producer's anomaly flags."""
    return audit_flags(read_history(spark, data_dir))
