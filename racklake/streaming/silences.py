"""Silence detection: ingestion-time gaps of more than two hours in a rack's valid readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, add_millis, floor_timestamp
from racklake.operators.columns import union_all
from racklake.operators.curation import valid_readings
from racklake.operators.joins import Lookup
from racklake.sources.snapshots import Draft, Snapshot, SnapshotStore, Table
from racklake.streaming.runner import Sink, run_on_retained_log, store_sink
from racklake.streaming.state import KeyedState

SILENCE_THRESHOLD_MS = 2 * HOUR_MS

LAST_ARRIVALS = KeyedState(
    Table("last_arrivals", {"sensor_source": "string", "last_arrival": "timestamp"}),
    keys=["sensor_source"],
    order=["last_arrival"],
)
ENDED_SILENCES = Table(
    "ended_silences",
    {"sensor_source": "string", "silent_since": "timestamp", "resumed_at": "timestamp"},
)


def silence_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Track each rack's latest ingestion time in the store and append silences once they end."""
    arrivals = valid_readings(messages).select("sensor_source", "ingestion_time")
    return [store_sink("silences", arrivals, root, _update_silence_state)]


def read_silences(snapshot: Snapshot) -> DataFrame:
    """Return all silences detected so far; ``resumed_at`` is null for ongoing ones."""
    last_arrivals = LAST_ARRIVALS.read(snapshot).withColumnRenamed(
        "last_arrival", "silent_since"
    )
    max_ingestion_time = last_arrivals.select(F.max("silent_since")).scalar()
    ongoing_silences = last_arrivals.filter(
        _is_silence("silent_since", max_ingestion_time)
    )
    return union_all([snapshot.read(ENDED_SILENCES), ongoing_silences])


def _is_silence(start_col: str, end_time: Column) -> Column:
    return end_time > add_millis(start_col, SILENCE_THRESHOLD_MS)


def _update_silence_state(draft: Draft, arrivals: DataFrame) -> None:
    # A silence cannot fit in a threshold-sized bucket, so each bucket's min and max times suffice.
    buckets = arrivals.groupBy(
        "sensor_source",
        floor_timestamp("ingestion_time", SILENCE_THRESHOLD_MS).alias("span"),
    ).agg(
        F.min("ingestion_time").alias("resumed_at"),
        F.max("ingestion_time").alias("last_arrival"),
    )
    preceding_window = (
        Window.partitionBy("sensor_source")
        .orderBy(F.asc_nulls_first("span"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with Lookup.held(buckets) as bucket_lookup:
        stored_arrivals = LAST_ARRIVALS.read(
            draft, bucket_lookup.selected("sensor_source")
        )
        previous_arrival = F.max("last_arrival").over(preceding_window)
        gaps = union_all([buckets, stored_arrivals]).withColumn(
            "silent_since", previous_arrival
        )
        draft.append(
            ENDED_SILENCES,
            gaps.filter(_is_silence("silent_since", F.col("resumed_at"))),
        )
        LAST_ARRIVALS.update(draft, buckets)


def stream_silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ended and ongoing silences longer than two hours in the message stream."""
    root = run_on_retained_log(spark, data_dir, silence_sinks)
    return read_silences(SnapshotStore(spark, root).snapshot())
