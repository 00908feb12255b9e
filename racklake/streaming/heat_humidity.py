"""Alerts for racks with both high temperature and high humidity within 30 minutes.

A stream-stream join would compare every hot reading of a rack with every humid one. Instead, time
is bucketed into 30-minute slots, and humid readings are aggregated to two bounds per rack and slot:
a hot reading matches if it is at or before ``matches_until_ms``, or at or after
``matches_from_ms``. Each hot reading then joins to a single aggregated row.

Hot readings and slots are stored append-only. An alert is emitted in the first batch in which the
slot's bounds cover the reading, so it is written once, however late the humid reading arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import MINUTE_MS, floor_timestamp
from racklake.operators.curation import valid_readings
from racklake.operators.joins import Lookup
from racklake.schemas import POSITION_KEY, reading_columns
from racklake.sources.snapshots import Draft, SnapshotStore, Table
from racklake.sources.workspace import held
from racklake.streaming.runner import Sink, run_on_retained_log, store_sink
from racklake.streaming.state import TimedState

MATCH_WINDOW_MS = 30 * MINUTE_MS

ALERTS = Table(
    "alerts",
    {
        **reading_columns(*POSITION_KEY, "sensor_source", "event_time"),
        "temperature": "double",
    },
)
# A slot is identified by its start time in epoch milliseconds.
HOT_READINGS = TimedState("hot_readings", {**ALERTS.schema, "slot": "bigint"}, "slot")
HUMID_SLOTS = TimedState(
    "humid_slots",
    {
        "sensor_source": "string",
        "slot": "bigint",
        "matches_until_ms": "bigint",
        "matches_from_ms": "bigint",
    },
    "slot",
)
_SLOT_KEY = ["sensor_source", "slot"]


def heat_humidity_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Append each hot reading to the alerts table as soon as a humid reading matches it."""
    extremes = valid_readings(messages).filter(
        F.col("is_anomaly") & F.col("sensor_type").isin("temperature", "humidity")
    )
    extremes = extremes.select(
        *POSITION_KEY, "sensor_source", "sensor_type", "event_time", "value"
    )
    return [store_sink("heat-humidity", extremes, root, _match_batch)]


def _event_slot() -> Column:
    return F.unix_millis(floor_timestamp("event_time", MATCH_WINDOW_MS))


def _expand_to_adjacent_slots(humid_df: DataFrame) -> DataFrame:
    event_ms = F.unix_millis("event_time")
    step = F.col("step")
    return (
        humid_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "sensor_source", (_event_slot() + step * MATCH_WINDOW_MS).alias("slot")
        )
        .agg(
            F.max(F.when(step >= 0, event_ms + MATCH_WINDOW_MS)).alias(
                "matches_until_ms"
            ),
            F.min(F.when(step <= 0, event_ms - MATCH_WINDOW_MS)).alias(
                "matches_from_ms"
            ),
        )
    )


def _compute_slot_coverage(slots: DataFrame) -> DataFrame:
    """Compute each slot's match bounds over all rows (``now``) and stored rows (``before``)."""

    def aggregate_bounds(condition: Column) -> Column:
        return F.struct(
            F.max(F.when(condition, F.col("matches_until_ms"))).alias("until"),
            F.min(F.when(condition, F.col("matches_from_ms"))).alias("from"),
        )

    return slots.groupBy(*_SLOT_KEY).agg(
        aggregate_bounds(F.lit(True)).alias("now"),
        aggregate_bounds(F.col("is_stored")).alias("before"),
    )


def _is_covered(bounds: Column) -> Column:
    event_ms = F.unix_millis("event_time")
    return ((event_ms <= bounds["until"]) | (event_ms >= bounds["from"])).eqNullSafe(
        True
    )


def _match_batch(draft: Draft, extremes: DataFrame) -> None:
    slots = _expand_to_adjacent_slots(
        extremes.filter(F.col("sensor_type") == "humidity")
    )
    hot_df = extremes.filter(F.col("sensor_type") == "temperature")
    hot_df = hot_df.withColumns({"temperature": F.col("value"), "slot": _event_slot()})
    affected_keys = hot_df.select(*_SLOT_KEY).union(slots.select(*_SLOT_KEY)).distinct()

    with held(extremes), Lookup.held(affected_keys) as key_lookup:

        def union_with_state(state: TimedState, df: DataFrame) -> DataFrame:
            stored = state.read_near(draft, key_lookup.rows).join(
                key_lookup.hinted(), _SLOT_KEY, "semi"
            )
            incoming = df.select(*state.columns, F.lit(False).alias("is_stored"))
            return stored.withColumn("is_stored", F.lit(True)).unionByName(incoming)

        with Lookup.held(
            _compute_slot_coverage(union_with_state(HUMID_SLOTS, slots))
        ) as coverage:
            matched = coverage.join(union_with_state(HOT_READINGS, hot_df), _SLOT_KEY)
            was_alerted = F.col("is_stored") & _is_covered(F.col("before"))
            draft.append(
                ALERTS, matched.filter(_is_covered(F.col("now")) & ~was_alerted)
            )
        HOT_READINGS.append(draft, hot_df)
        HUMID_SLOTS.append(draft, slots)


def stream_heat_humidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot readings whose rack also had high humidity within 30 minutes before or after."""
    root = run_on_retained_log(spark, data_dir, heat_humidity_sinks)
    return SnapshotStore(spark, root).read(ALERTS)
