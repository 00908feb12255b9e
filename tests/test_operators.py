"""Sliced operators match the results of a plain window partitioned by key."""

import itertools
import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from racklake.operators import as_of, ordered
from racklake.operators.components import connected_components
from racklake.operators.joins import (
    MAX_BROADCAST_BYTES_CONF,
    Lookup,
    join_lookup,
    join_skew_aware,
)
from racklake.operators.ordered import (
    filter_with_lag,
    explode_overlapping_slices,
    top_n_per_group,
    with_running,
)
from racklake.operators.percentiles import exact_percentiles
from racklake.operators.runs import find_runs
from racklake.session import session_settings
from racklake.sources.tables import literal_table
from tests.compare import assert_same_rows, get_physical_plan

WIDTHS = [1, 4, 1000]


def random_rows(seed: int, with_ties: bool) -> list[tuple]:
    rng = random.Random(seed)
    sample_fn = rng.choices if with_ties else rng.sample
    return [
        (key, ts, rng.choice([None, *range(-2, 3)]))
        for key, size in (("hot", 120), ("sparse", 9), ("", 1))
        for ts in sample_fn(range(-80, 80), k=size)
    ]


def make_df(spark, rows):
    return literal_table(
        spark, {"key": "string", "at": "bigint", "value": "bigint"}, rows
    )


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize(
    "keep", ["true", "value > back_1.value", "NOT back_1.value <=> back_2.value"]
)
def test_filter_with_lag_matches_window_lag(spark, width, keep):
    df = make_df(spark, random_rows(width, with_ties=False))
    window = Window.partitionBy("key").orderBy("at")
    lags = {f"back_{n}": F.lag(F.struct("at", "value"), n).over(window) for n in (1, 2)}
    sliced_df = filter_with_lag(
        df, ["key"], "at", F.expr(keep), ["value"], list(lags), width
    )
    assert_same_rows(sliced_df, df.withColumns(lags).filter(keep))


@pytest.mark.parametrize("width", WIDTHS)
def test_overlapping_slices_include_all_lookback_rows(spark, width):
    time_col = "event_timestamp_ms"
    df = make_df(spark, random_rows(width, with_ties=True)).withColumnRenamed(
        "at", time_col
    )

    def with_rolling_sum(readings_df, *keys):
        window = Window.partitionBy(*keys).orderBy(time_col).rangeBetween(-6, 0)
        return readings_df.withColumn("recent", F.sum("value").over(window))

    sliced_df = with_rolling_sum(
        explode_overlapping_slices(df, 6, width), "key", "slice"
    )
    deduplicated_df = sliced_df.filter("NOT is_repeat").drop("slice", "is_repeat")
    assert_same_rows(deduplicated_df, with_rolling_sum(df, "key"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("key", "max_bytes", "joins"),
    [
        ("if(id < 1000, 7, id)", 1 << 20, {"BroadcastHashJoin"}),
        ("if(id < 1000, 7, id)", 100, {"BroadcastHashJoin", "SortMergeJoin"}),
        ("if(id < 1000, NULL, id)", 100, {"BroadcastHashJoin", "SortMergeJoin"}),
        ("id", 100, {"SortMergeJoin"}),
    ],
)
def test_large_lookup_broadcasts_only_hot_keys(spark, key, max_bytes, joins, how):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set(MAX_BROADCAST_BYTES_CONF, max_bytes)
    df = spark.range(3_000).withColumn("key", F.expr(key).cast("int"))
    lookup_df = spark.range(1, 2_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert set(re.findall(r"\) (\w+Join)", get_physical_plan(joined_df))) == joins
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_match_cumulative_window(spark, width, inclusive):
    df = make_df(spark, random_rows(width, with_ties=True))
    frame_end = Window.currentRow if inclusive else -1
    key_window = Window.partitionBy("key").orderBy("at")
    window = key_window.rangeBetween(Window.unboundedPreceding, frame_end)
    aggregates = {
        agg_fn.__name__: (agg_fn, F.col("value")) for agg_fn in (F.sum, F.min, F.max)
    }
    expected_cols = {
        name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregates.items()
    }
    sliced_df = with_running(df, ["key"], F.col("at"), aggregates, width, inclusive)
    assert_same_rows(sliced_df, df.withColumns(expected_cols))


@pytest.mark.parametrize("width", WIDTHS)
def test_exact_percentiles_use_nearest_rank(spark, width):
    rows = random_rows(width, with_ties=True)
    percents = {f"p{percent}": percent for percent in (0, 1, 50, 95, 100)}
    expected = []
    for key, group in itertools.groupby(rows, lambda row: row[0]):
        values = sorted(ts for _, ts, _ in group)
        ranks = (
            max(math.ceil(percent * len(values) / 100), 1)
            for percent in percents.values()
        )
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    actual_df = exact_percentiles(make_df(spark, rows), ["key"], "at", percents, width)
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("width", [1, 7, 30, 1000])
@pytest.mark.parametrize("max_pause", [None, 2])
def test_runs_are_independent_of_slice_width(spark, width, max_pause):
    rng = random.Random(width)
    timestamps = sorted(rng.sample(range(-150, 150), 200))
    rows = [
        ("rack", "type", ts, rng.random() < 0.75, rng.random()) for ts in timestamps
    ]
    runs = []
    for *_, ts, state, value in rows:
        if (
            not runs
            or runs[-1][0] != state
            or ts - runs[-1][1][-1] > (max_pause or math.inf)
        ):
            runs.append((state, [], []))
        runs[-1][1].append(ts)
        runs[-1][2].append(value)
    expected = [
        (
            "rack",
            "type",
            state,
            times[0],
            times[-1],
            len(times),
            min(values),
            max(values),
        )
        for state, times, values in runs
        if len(times) >= 3
    ]
    columns = ["sensor_source", "sensor_type", "event_timestamp_ms", "state", "value"]
    readings_df = spark.createDataFrame(rows, columns)
    actual_df = find_runs(
        readings_df, "state", F.col("reading_count") >= 3, max_pause, width
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("edges_per_batch", [5, 1000])
def test_connected_components_of_chains_stars_and_self_loops(spark, edges_per_batch):
    chain = [f"link {i}" for i in random.Random(3).sample(range(60), 60)]
    star = ["hub", *(f"spoke {i}" for i in range(20))]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", node) for node in star),
        ("loop", "loop"),
    ]
    edges_df = spark.createDataFrame(
        random.Random(4).sample(edges, len(edges)), ["left", "right"]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        labels_df = connected_components(edges_df)
    members_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    expected = [(sorted(nodes),) for nodes in (chain, star, ["loop"])]
    assert_same_rows(members_df.drop("component"), expected)


def test_large_top_n_applies_group_limit_before_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ordered, "written", lambda df: plans.append(get_physical_plan(df)) or df
    )
    df = spark.range(5_000).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], ["id"], 1_001)
    assert_same_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(2_002)])
    assert "WindowGroupLimit" in plans[0]


def test_ranks_are_consecutive_across_range_partitions(spark):
    key_col = F.when(F.col("id") % 10 > 0, F.least(F.col("id") % 10, F.lit(3)))
    df = spark.range(3_000).select(
        key_col.alias("key"), F.xxhash64("id").alias("order")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ordered.with_rank(df, ["key"], "order")
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy("order")) - 1
    assert_same_rows(ranked_df, df.withColumn("rank", expected_rank))


def test_max_as_of_preaggregates_events_by_query_time_before_windowing(
    spark, monkeypatch
):
    window_input_counts = []

    def with_running_spy(df, *args, **kwargs):
        window_input_counts.append(df.count())
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr(as_of, "with_running", with_running_spy)
    events_df = spark.range(50_000).selectExpr(
        "0 AS key", "timestamp_millis(id) AS moment", "id"
    )
    query_times = [-1, 0, *range(7, 49_000, 500), 10**12]
    queries_df = spark.createDataFrame(zip(query_times * 2), "at long")
    queries_df = queries_df.selectExpr("0 AS key", "timestamp_millis(at) AS moment")
    actual_df = as_of.max_as_of(events_df, queries_df, ["key"], "id")
    expected = [(ts, min(ts, 49_999) if ts >= 0 else None) for ts in query_times]
    assert_same_rows(actual_df.select(F.unix_millis("moment"), "id"), expected)
    assert window_input_counts[0] < 2 * len(query_times)


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark):
    compressible_df = spark.range(2_000).withColumn(
        "numbers", F.array_repeat(F.lit(7), 1_000)
    )
    assert Lookup.of(compressible_df.limit(100)).is_small
    assert not Lookup.of(compressible_df).is_small


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000).withColumn("key", F.least("id", F.lit(100)))
    lookup_df = spark.range(300).selectExpr("id % 101 AS key", "id AS other")
    settings = {
        MAX_BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_skew_aware(
            skewed_df, Lookup.of(lookup_df), ["key"], spread=F.col("id")
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
        assert (
            joined_df.filter("key = 100")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
