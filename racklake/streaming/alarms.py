"""Debounced alarms. A transition needs three consecutive matching readings, which filters spikes.

Running a state machine per series would send a high-volume rack's entire batch to a single task.
Time-sliced windows give the same result without that skew. State is carried between micro-batches
as regular rows: the last two readings and the last transition of each series in the batch.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.columns import union_all
from racklake.operators.copies import first_arrivals
from racklake.operators.curation import valid_readings
from racklake.operators.joins import Lookup
from racklake.operators.ordered import (
    TIME_SLICE_MS,
    filter_with_lag,
    top_n_per_group,
    with_running,
)
from racklake.schemas import ARRIVAL_ORDER, READING_KEY, SERIES_KEY, reading_columns
from racklake.sources.snapshots import Draft, SnapshotStore, Table
from racklake.sources.workspace import held
from racklake.streaming.runner import Sink, run_on_retained_log, store_sink
from racklake.streaming.state import KeyedState

TRANSITIONS = Table(
    "transitions",
    {**reading_columns(*READING_KEY), "transition": "string", "value": "double"},
)
ALARM_STATE = KeyedState(
    Table(
        "alarm_state",
        {
            **reading_columns(*READING_KEY, "is_anomaly"),
            "is_switch": "boolean",
            "place": "int",
        },
    ),
    keys=[*SERIES_KEY, "is_switch", "place"],
    order=["event_timestamp_ms"],
)


def alarm_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Build the sink that appends each series' raised and cleared alarms to ``TRANSITIONS``."""
    readings = valid_readings(messages).select(
        *READING_KEY, *ARRIVAL_ORDER, "value", "is_anomaly"
    )
    return [store_sink("alarms", readings, root, _process_alarm_batch)]


def _drop_out_of_order(readings: DataFrame) -> DataFrame:
    """Deduplicate by first arrival and drop readings that arrived after a newer one in the series.

    Readings restored from state have null arrival columns, so they sort first.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    with_min_arrival = with_running(
        first_arrivals(readings, [*ARRIVAL_ORDER, "value", "is_anomaly"]),
        SERIES_KEY,
        order=-F.col("event_timestamp_ms"),
        totals={"first_newer": (F.min, arrival)},
        width=TIME_SLICE_MS,
    )
    in_order = F.col("first_newer").isNull() | (arrival <= F.col("first_newer"))
    return with_min_arrival.filter(in_order).select(*READING_KEY, "value", "is_anomaly")


def _find_transitions(readings: DataFrame, last_transitions: DataFrame) -> DataFrame:
    """Return readings whose anomaly flag matches the previous two but not the alarm state."""
    flag = F.col("is_anomaly")
    time_col = "event_timestamp_ms"
    matches_previous = (flag == F.col("second.is_anomaly")) & (
        flag == F.col("first.is_anomaly")
    )
    # Only the third reading of a run can trigger a transition, so filter out later ones early.
    is_third = matches_previous & ~flag.eqNullSafe(F.col("before_run.is_anomaly"))
    lag_cols = ["second", "first", "before_run"]
    candidates = filter_with_lag(
        readings, SERIES_KEY, time_col, is_third, ["is_anomaly"], lag_cols
    )

    states = union_all([candidates.drop(*lag_cols), last_transitions])
    state_changed = flag != F.coalesce("previous.is_anomaly", F.lit(False))
    transitions = filter_with_lag(
        states, SERIES_KEY, time_col, state_changed, ["is_anomaly"]
    )
    return transitions.filter(F.col("value").isNotNull()).drop("previous")


def _process_alarm_batch(draft: Draft, batch: DataFrame) -> None:
    def get_latest(df: DataFrame, n: int, is_transition: bool) -> DataFrame:
        latest = top_n_per_group(df, SERIES_KEY, [F.desc("event_timestamp_ms")], n)
        return latest.withColumn("is_switch", F.lit(is_transition))

    with ExitStack() as stack:
        batch = stack.enter_context(held(batch))
        series_keys = stack.enter_context(
            Lookup.held(batch.select(*SERIES_KEY).distinct())
        )
        state = stack.enter_context(
            held(ALARM_STATE.read(draft, series_keys).drop("place"))
        )
        last_readings = state.filter("NOT is_switch").drop("is_switch")
        last_transitions = state.filter("is_switch").drop("is_switch")

        readings = stack.enter_context(
            held(_drop_out_of_order(union_all([batch, last_readings])))
        )
        transitions = stack.enter_context(
            held(_find_transitions(readings, last_transitions))
        )
        transition_type = F.when(F.col("is_anomaly"), "raised").otherwise("cleared")
        draft.append(TRANSITIONS, transitions.withColumn("transition", transition_type))
        ALARM_STATE.update(
            draft,
            get_latest(readings, 2, False).unionByName(
                get_latest(transitions, 1, True)
            ),
        )


def stream_alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alarm job on the retained log and return all raised and cleared transitions."""
    root = run_on_retained_log(spark, data_dir, alarm_sinks)
    return SnapshotStore(spark, root).read(TRANSITIONS)
