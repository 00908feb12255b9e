"""Rolling baselines avoid extra shuffles and are unaffected by duplicate or incomplete rows."""

import statistics

from racklake.operators.task_sizes import TASK_INPUT_BYTES_CONF, task_count
from racklake.plans.series.faults import find_outliers, rolling_outliers
from racklake.sources.tables import read_history
from tests.compare import assert_same_rows, collect_operator_metrics
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NEW_YEAR_MS,
    make_input_df,
    reading,
    write_tables,
)


def test_slice_aggregation_reuses_window_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    num_readings, num_slices = 288, 8
    rows = [
        reading(i, NEW_YEAR_MS + i * 10 * MINUTE, 20 + i % 3)
        for i in range(num_readings)
    ]
    outliers_df = rolling_outliers(
        session, write_tables(tmp_path, curated_history=rows)
    )
    row_counts = sorted(
        collect_operator_metrics(outliers_df, "Exchange", "shuffleRecordsWritten")
    )
    assert row_counts == [num_slices, num_slices, num_readings, 2 * num_readings]


def test_window_partition_count_scales_with_input_size(spark, data_dirs):
    session = spark.newSession()
    session.conf.set(TASK_INPUT_BYTES_CONF, 4 << 10)
    history_df = read_history(session, data_dirs["sf0.001"])
    assert task_count(history_df) > session.sparkContext.defaultParallelism
    assert find_outliers(history_df).rdd.getNumPartitions() == task_count(history_df)


def test_baseline_ignores_duplicate_and_incomplete_rows(spark):
    start_ms = NEW_YEAR_MS + HOUR
    values = {hour: 20.0 + hour % 3 for hour in (*range(5), *range(11, 24))}
    baseline_rows = [
        reading(hour, start_ms + hour * HOUR, value) for hour, value in values.items()
    ]
    spike = reading(30, start_ms + DAY, 50)
    rows = [
        *baseline_rows,
        *baseline_rows,
        spike,
        {**spike, "message_offset": 31, "value": 21.0},
        reading(32, start_ms - 1, 80),
        {**reading(33, start_ms + 7 * HOUR, 0), "value": None},
        {**reading(34, start_ms + DAY + 1, 0), "value": None},
        reading(35, start_ms + MINUTE, 80, event_timestamp_ms=None),
        *({**row, "sensor_source": None} for row in (*baseline_rows, spike)),
        *({**row, "sensor_type": None} for row in (*baseline_rows, spike)),
        *({**row, "sensor_source": ""} for row in (*baseline_rows, spike)),
    ]
    mean = statistics.mean(values.values())
    stddev = statistics.stdev(values.values())
    expected = (
        "temperature",
        start_ms + DAY,
        50.0,
        len(values),
        mean,
        (50 - mean) / stddev,
    )
    outliers_df = find_outliers(make_input_df(spark, "curated_history", rows))
    assert_same_rows(outliers_df, [("site-a-rack-1", *expected), ("", *expected)])


def test_empty_input_has_no_outliers(spark):
    assert_same_rows(find_outliers(make_input_df(spark, "curated_history", [])), [])
