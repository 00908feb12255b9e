"""Ingestion-time helpers for batch jobs, which cannot rely on producers' clocks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.functions.clock import DAY_MS, utc_midnight, add_millis, utc_date


def latest_ingestion_time(df: DataFrame) -> Column:
    """Return the maximum ``ingestion_time`` as a literal to enable predicate pushdown."""
    micros = df.agg(F.unix_micros(F.max("ingestion_time"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def lookback_start(df: DataFrame, days: int) -> Column:
    """Return UTC midnight ``days`` days before the latest ingestion date."""
    return utc_midnight(F.date_sub(utc_date(latest_ingestion_time(df)), days))


def arrival_days(df: DataFrame) -> list[date]:
    """Return the distinct UTC ingestion dates in ascending order."""
    return sorted(
        day for (day,) in df.select(utc_date("ingestion_time")).distinct().collect()
    )


def filter_by_ingestion_date(df: DataFrame, day: date) -> DataFrame:
    """Filter to one UTC ingestion date, using a range predicate to enable data skipping."""
    start = utc_midnight(F.lit(day))
    ingestion_time = F.col("ingestion_time")
    return df.filter(
        (ingestion_time >= start) & (ingestion_time < add_millis(start, DAY_MS))
    )
