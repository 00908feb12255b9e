"""Find runs of equal state (gaps and islands) without shuffling a whole series to one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from racklake.functions.clock import floor_div
from racklake.operators.ordered import TIME_SLICE_MS
from racklake.schemas import SERIES_KEY


def find_runs(
    readings: DataFrame,
    state_col: str,
    keep: Column,
    max_pause_ms: int | None = None,
    width: int = TIME_SLICE_MS,
) -> DataFrame:
    """Return the maximal runs of equal ``state_col`` values in each series that satisfy ``keep``.

    ``readings`` must have one row per series and ``event_timestamp_ms``. Readings with a null state
    belong to no run, and a gap longer than ``max_pause_ms`` also ends a run. Each run has the state
    column, ``start_ms``, ``end_ms``, ``reading_count``, ``min_value`` and ``max_value``, all of
    which ``keep`` may reference.

    Runs are first detected within time slices. Only those at a slice boundary, at most two per
    slice, are then shuffled by series and merged.
    """
    event_ms = F.col("event_timestamp_ms")
    at_boundary = F.col("at_edge")
    keep &= F.col(state_col).isNotNull()
    window = Window.partitionBy("scope", *SERIES_KEY).orderBy("start_ms")
    continues_run = F.col(state_col) == F.lag(state_col).over(window)
    if max_pause_ms is not None:
        continues_run &= (
            F.col("start_ms") - F.lag("end_ms").over(window) <= max_pause_ms
        )

    prev_start, next_start = (func("start_ms").over(window) for func in (F.lag, F.lead))
    singleton_runs = (
        readings.withColumns(
            {
                "scope": floor_div(event_ms, width),
                "start_ms": event_ms,
                "end_ms": event_ms,
            }
        ).withColumns(
            {
                "at_edge": prev_start.isNull() | next_start.isNull(),
                "continues": continues_run,
                "may_go_on": F.col(state_col) == F.lead(state_col).over(window),
                "reading_count": F.lit(1),
                "min_value": F.col("value"),
                "max_value": F.col("value"),
            }
        )
        # Most readings are single-row runs that fail the filter, so drop them before aggregating.
        .filter(at_boundary | keep | F.col("continues") | F.col("may_go_on"))
    )
    # Partial runs from the same slice are always distinct, even if rows between them were dropped.
    crosses_boundary = F.col("slice") != F.lag("slice").over(window)
    partial_runs = (
        _merge_partial_runs(singleton_runs, state_col, window)
        .filter(at_boundary | keep)
        .withColumns(
            {"slice": F.col("scope"), "scope": F.when(~at_boundary, F.col("scope"))}
        )
        .withColumn("continues", continues_run & crosses_boundary)
    )
    return (
        _merge_partial_runs(partial_runs, state_col, window)
        .filter(keep)
        .drop("scope", "at_edge")
    )


def _merge_partial_runs(
    partial_runs: DataFrame, state_col: str, window: WindowSpec
) -> DataFrame:
    """Merge each partial run flagged with ``continues`` into the preceding run."""
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial_runs.withColumn(
            "run", F.count_if(~F.col("continues").eqNullSafe(True)).over(frame)
        )
        .groupBy("scope", *SERIES_KEY, "run", state_col)
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("reading_count").alias("reading_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.bool_or("at_edge").alias("at_edge"),
        )
        .drop("run")
    )
