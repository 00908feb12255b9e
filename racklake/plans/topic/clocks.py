"""Repair timestamps that were sent in a unit other than milliseconds.

When parsed as milliseconds, epoch seconds date a reading to 1970 and finer units cause it to be
rejected. The units are a factor of 1,000 apart, so the unit can be inferred from ingestion time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import DAY_MS, to_event_time, floor_div
from racklake.operators.curation import decode_complete_messages
from racklake.schemas import POSITION_KEY, SERIES_KEY
from racklake.sources.tables import read_messages

MAX_CLOCK_SKEW_MS = 90 * DAY_MS


def repair_time_units(
    decoded: DataFrame, max_skew_ms: int = MAX_CLOCK_SKEW_MS
) -> DataFrame:
    """Return messages with non-millisecond timestamps, converted to milliseconds.

    The inferred unit is the first that puts the timestamp within ``max_skew_ms`` of ingestion time.
    """
    raw_timestamp = F.col("event_timestamp_ms")
    ingestion_ms = F.unix_millis("ingestion_time")
    millis_by_unit = {
        "milliseconds": raw_timestamp,
        "seconds": F.try_multiply(raw_timestamp, F.lit(1_000)),
        "microseconds": floor_div(raw_timestamp, 1_000),
        "nanoseconds": floor_div(raw_timestamp, 1_000_000),
    }

    def match_unit(unit: str, millis: Column) -> Column:
        is_within_skew = millis.between(
            ingestion_ms - max_skew_ms, ingestion_ms + max_skew_ms
        )
        return F.when(
            is_within_skew, F.struct(F.lit(unit).alias("unit"), millis.alias("millis"))
        )

    inferred = F.coalesce(
        *(match_unit(*candidate) for candidate in millis_by_unit.items())
    )
    return decoded.filter(inferred["unit"] != "milliseconds").select(
        *POSITION_KEY,
        *SERIES_KEY,
        "value",
        raw_timestamp.alias("sent_timestamp"),
        inferred["unit"].alias("sent_unit"),
        inferred["millis"].alias("event_timestamp_ms"),
        to_event_time(inferred["millis"]).alias("event_time"),
    )


def timestamp_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and correct message timestamps sent in seconds, microseconds or nanoseconds."""
    return repair_time_units(decode_complete_messages(read_messages(spark, data_dir)))
