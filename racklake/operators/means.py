"""Downsample series to hourly or daily means.

Partial aggregation runs before the shuffle, and the result has at most one row per series and hour
or day, regardless of sampling rate. This makes it safe to process each series in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_timestamp, utc_date
from racklake.schemas import SERIES_KEY


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` value per series and UTC hour of event time (``hour_start``)."""
    hour = floor_timestamp("event_time", HOUR_MS).alias("hour_start")
    return readings.groupBy(*SERIES_KEY, hour).agg(F.avg("value").alias("mean"))


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` value per series and UTC ``day`` of event time."""
    day = utc_date("event_time").alias("day")
    return readings.groupBy(*SERIES_KEY, day).agg(F.avg("value").alias("mean"))
