"""Detect episodes (runs of consecutive anomalous readings) and derive a quality status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_div
from racklake.operators.copies import deduplicate_by_position, first_arrivals
from racklake.operators.joins import join_lookup
from racklake.operators.runs import find_runs
from racklake.schemas import POSITION_KEY, READING_KEY, SERIES_KEY
from racklake.sources.tables import read_history
from racklake.sources.workspace import materialize, new_scratch_path, write_table

MAX_GAP_MS = HOUR_MS
SUSTAINED_MS = 2 * HOUR_MS


def _build_episodes(deduped: DataFrame) -> DataFrame:
    flagged = deduped.withColumn("is_anomaly", F.when(F.col("is_anomaly"), True))
    runs = find_runs(flagged, "is_anomaly", keep=F.lit(True), max_pause_ms=MAX_GAP_MS)
    is_sustained = F.col("end_ms") - F.col("start_ms") >= SUSTAINED_MS
    return runs.drop("is_anomaly").withColumn("is_sustained", is_sustained)


def find_episodes(readings: DataFrame) -> DataFrame:
    """Return each series' anomaly runs. A normal reading or a gap of over an hour ends a run."""
    return _build_episodes(first_arrivals(readings, ["value", "is_anomaly"]))


def with_quality_status(readings: DataFrame) -> DataFrame:
    """Return each stored message once, as ``ok``, ``anomalous``, ``suspect`` or ``duplicate``.

    Readings in episodes of at least two hours are suspect; later copies are duplicates.
    """
    columns = [*POSITION_KEY, *READING_KEY, "value"]
    has_duplicates = (F.count("*") > 1).alias("has_copies")
    payload_columns = [*POSITION_KEY, "value", "is_anomaly"]
    deduped = materialize(first_arrivals(readings, payload_columns, [has_duplicates]))

    # Bucket by hour so that each reading is checked against at most two sustained episodes.
    event_ms = F.col("event_timestamp_ms")
    hours = F.sequence(
        *(floor_div(F.col(bound), HOUR_MS) for bound in ("start_ms", "end_ms"))
    )
    sustained = (
        _build_episodes(deduped)
        .filter("is_sustained")
        .withColumn("hour", F.explode(hours))
        .groupBy(*SERIES_KEY, "hour")
        .agg(F.collect_list(F.struct("start_ms", "end_ms")).alias("episodes"))
    )
    is_suspect = F.exists(
        "episodes", lambda span: event_ms.between(span["start_ms"], span["end_ms"])
    )
    status = (
        F.when(is_suspect, "suspect")
        .when(F.col("is_anomaly"), "anomalous")
        .otherwise("ok")
    )
    originals = join_lookup(
        deduped.withColumn("hour", floor_div(event_ms, HOUR_MS)),
        sustained,
        [*SERIES_KEY, "hour"],
        "left",
    ).select(*columns, status.alias("quality_status"))

    position = F.struct(*POSITION_KEY)
    duplicate_keys = deduped.filter("has_copies").select(
        *READING_KEY, position.alias("first_position")
    )
    later_copies = join_lookup(readings, duplicate_keys, READING_KEY).filter(
        position != F.col("first_position")
    )
    duplicates = deduplicate_by_position(later_copies, *READING_KEY, "value")
    return originals.unionByName(
        duplicates.withColumn("quality_status", F.lit("duplicate"))
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's episodes per series, marking those of two hours or more as sustained."""
    return find_episodes(read_history(spark, data_dir))


def mark_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with a quality status as a new table, and return it."""
    labelled = with_quality_status(read_history(spark, data_dir))
    return write_table(labelled, new_scratch_path(spark, "quality-status"))
