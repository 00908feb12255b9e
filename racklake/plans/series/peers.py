"""Compare racks within a site to distinguish sensor faults from changes in ambient conditions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.text import site_of
from racklake.operators.means import hourly_means
from racklake.schemas import SERIES_KEY
from racklake.sources.tables import read_history

MIN_PEERS = 3


def compute_peer_deviation(readings: DataFrame) -> DataFrame:
    """Summarize how far each series' hourly means deviate from its site's hourly median.

    Each site is partitioned by hour and sensor type, with one row per rack in each partition.
    The median uses a sort, which can spill to disk, rather than an in-memory list.
    """
    rank_window = Window.partitionBy("hour_start", "site", "sensor_type").orderBy(
        "mean"
    )
    peer_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = F.abs(F.col("rank").cast("bigint") * 2 - F.col("peers") - 1) <= 1
    median = F.avg(F.when(is_median_row, F.col("mean"))).over(peer_window)
    return (
        hourly_means(readings)
        .withColumn("site", site_of("sensor_source"))
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "peers": F.count("*").over(peer_window),
            }
        )
        .filter(F.col("peers") >= MIN_PEERS)
        .withColumn("deviation", F.col("mean") - median)
        .groupBy(*SERIES_KEY, "site")
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("deviation").alias("mean_deviation"),
            F.avg(F.abs("deviation")).alias("mean_abs_deviation"),
            F.max(F.abs("deviation")).alias("max_abs_deviation"),
        )
    )


def site_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rack's deviation from its site peers over the history."""
    return compute_peer_deviation(read_history(spark, data_dir))
