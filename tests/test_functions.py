"""Tests for column functions, using Python's arithmetic and parsing as the reference."""

import json
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from racklake.functions import clock, payload, stats, text
from tests.compare import collect_rows
from tests.rows import NEW_YEAR_MS, from_epoch_ms


def evaluate(spark, data_type, values, function):
    df = spark.createDataFrame([(value,) for value in values], f"given {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("given"))))]


def test_floor_div_rounds_down_across_int64_range(spark):
    numbers = [-(2**63), -1001, -1000, -1, 0, 999, 1000, 2**63 - 1]
    actual = evaluate(
        spark, "bigint", numbers, lambda number: clock.floor_div(number, 1000)
    )
    assert actual == [number // 1000 for number in numbers]


def test_event_time_truncates_toward_zero_and_is_null_when_out_of_range(spark):
    cases = {
        -1500: -1,
        -500: 0,
        1999: 1,
        clock.MIN_EPOCH_MS: clock.MIN_EPOCH_MS // 1000,
        clock.MAX_EPOCH_MS: clock.MAX_EPOCH_MS // 1000,
        clock.MIN_EPOCH_MS - 1: None,
        clock.MAX_EPOCH_MS + 1: None,
        2**62: None,
    }
    actual = evaluate(
        spark, "bigint", cases, lambda ms: F.unix_seconds(clock.to_event_time(ms))
    )
    assert actual == list(cases.values())


def test_timestamps_are_formatted_in_utc_despite_session_dst_gap(spark):
    dst_gap_ms = 1_772_937_000_000
    timestamps_ms = [
        clock.MIN_EPOCH_MS,
        -1000,
        NEW_YEAR_MS,
        dst_gap_ms,
        clock.MAX_EPOCH_MS - 999,
    ]
    actual = evaluate(
        spark,
        "bigint",
        timestamps_ms,
        lambda ms: clock.format_iso_timestamp(F.timestamp_millis(ms)),
    )
    assert actual == [from_epoch_ms(ms).isoformat() for ms in timestamps_ms]


def test_rounding_uses_exact_binary_value(spark):
    rng = random.Random(1)
    ties = [number / 1000 for number in range(-40_005, 1_100_000, 10)]
    neighbours = [
        math.nextafter(tie, direction)
        for tie in ties[::7]
        for direction in (-math.inf, math.inf)
    ]
    values = (
        ties
        + neighbours
        + [rng.uniform(-0.02, 0.02) for _ in range(1000)]
        + [1e-300, 0.0005]
    )
    actual = evaluate(spark, "double", values, text.round_to_hundredth)
    assert actual == [round(value, 2) for value in values]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.parse_integer,
            {" +07\n": 7, "-3": -3, "": None, "1.0": None, "9" * 20: None},
        ),
        (
            text.parse_decimal,
            {" 1e2 ": 100.0, "5.": 5.0, "-.5": -0.5, "1d": None, "nano": None},
        ),
        (
            text.parse_decimal,
            {"-inf": -math.inf, " +INFINITY": math.inf, "infinite": None},
        ),
        (
            lambda column: F.isnan(text.parse_decimal(column)),
            {"nan": True, " -NaN": True, "1": False},
        ),
        (text.strip_space, {"  a  b\x85\n": "a  b", "　": "", "​a": "​a"}),
        (text.site_of, {"a-rack-1-rack-2": "a", "a_r1": "a_r1", "-rack-": "", "": ""}),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, "string", cases, function) == list(cases.values())


def test_rack_number_requires_one_to_nine_trailing_digits(spark):
    cases = {
        "a-rack-007": 7,
        "a-rack-1\n": None,
        "a-rack-1234567890": None,
        "a-rack-": None,
    }
    actual = evaluate(
        spark, "string", cases, lambda source: text.parse_rack_address(source)[1]
    )
    assert actual == list(cases.values())


def test_strict_parsing_matches_json_module(spark):
    # Synthetic JSON objects, plus deliberately corrupted copies.
    rng = random.Random(2)
    valid_documents = [
        r'{"a":"5","b":5,"c":[{"x":1,"x":2}],"a":null,"":true,"q\"\\":"\\"}',
        ' {"seal": 1e999, "s": {}, "t": "true", "u": -0.5}\n',
        "{}",
    ]
    documents = valid_documents + [
        f"{valid_documents[1]}{suffix}" for suffix in ("]", ",{}", ',{"seal":0}]', "x")
    ]
    documents += ['{"a":NaN}', "{'a':1}", "null", "[]", "", '{"a":"\t"}']
    for _ in range(3000):
        original = rng.choice(valid_documents)
        index = rng.randrange(len(original))
        replacement = rng.choice(['"', "\\", ",", "}", "]", ""])
        documents.append(original[:index] + replacement + original[index + 1 :])

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_types_with_python(document):
        type_names = {
            str: "string",
            bool: "boolean",
            dict: "object",
            list: "array",
            type(None): "null",
        }
        try:
            entries = json.loads(document, parse_constant=reject_constant).items()
        except (ValueError, AttributeError):
            return None
        return sorted(
            f"{key} {type_names.get(type(value), 'number')}" for key, value in entries
        )

    def format_entry(entry):
        name = payload.token_string(entry["key"])
        return F.concat_ws(" ", name, payload.token_type(entry["value"]))

    def parse_types_with_spark(column):
        entries = payload.keep_last_per_key(payload.parse_strict_entries(column))
        return F.sort_array(F.transform(entries, format_entry))

    actual = dict(
        zip(documents, evaluate(spark, "string", documents, parse_types_with_spark))
    )
    assert actual == {
        document: parse_types_with_python(document) for document in documents
    }


def test_merge_moments_is_numerically_stable_with_large_mean_and_small_variance(spark):
    values = [1e9 + number / 1024 for number in range(50)]
    df = spark.createDataFrame(list(enumerate(values)), "number int, value double")
    left, right, empty = (
        stats.moments(F.when(F.expr(predicate), F.col("value")))
        for predicate in ("number < 7", "number >= 7", "false")
    )
    partial_moments_df = df.agg(
        stats.merge_moments(empty, left).alias("left"), right.alias("right")
    )
    merged_df = partial_moments_df.select(
        stats.merge_moments(F.col("left"), F.col("right")).alias("merged")
    )
    stddev = merged_df.select(stats.sample_stddev(F.col("merged"))).first()[0]
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-5)
