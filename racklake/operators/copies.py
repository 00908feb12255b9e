"""Deduplication of readings under at-least-once delivery.

These operators use aggregations, so each task deduplicates locally before the shuffle and a heavily
retried reading cannot overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.schemas import ARRIVAL_ORDER, POSITION_KEY, READING_KEY, SERIES_KEY


def sortable_struct(sort_columns: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``sort_columns`` and also contains ``columns``.

    Selecting a row with its ``min`` or ``max`` costs about half of ``min_by`` over two structs.
    """
    return F.struct(
        *sort_columns, *(name for name in columns if name not in sort_columns)
    )


def first_arrivals(
    readings: DataFrame, columns: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by reading key, keeping ``columns`` from the earliest arrival.

    ``aggregates`` are computed over all rows with the same key.
    """
    first_arrival = F.min(sortable_struct(ARRIVAL_ORDER, columns)).alias("first")
    # A downstream join would add this null filter to only one side, preventing shuffle reuse.
    keyed_readings = readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in READING_KEY)
    )
    # Structs use sort-based aggregation; putting the timestamp first avoids most string comparisons.
    grouped = keyed_readings.groupBy("event_timestamp_ms", *SERIES_KEY).agg(
        first_arrival, *aggregates
    )
    first_values = (F.col("first")[name].alias(name) for name in columns)
    return grouped.select(
        *READING_KEY, *first_values, *grouped.columns[len(READING_KEY) + 1 :]
    )


def deduplicate_by_position(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per log position with ``columns``, assuming duplicates are identical."""
    return readings.select(*POSITION_KEY, *columns).distinct()
