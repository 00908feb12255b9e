"""Serve a table of point-in-time lookups, each as of its request timestamp.

A range join of requests to readings would cost O(requests * readings). These jobs instead union the
request timestamps with the readings, compute running aggregates in time order, and join each
request to only its result rows. The work scales with the readings plus the output rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import DAY_MS, HOUR_MS, floor_div
from racklake.functions.stats import anomaly_count, observation_count
from racklake.operators.as_of import max_as_of
from racklake.operators.columns import union_all
from racklake.operators.copies import sortable_struct
from racklake.operators.curation import is_future_dated, valid_readings
from racklake.operators.joins import join_lookup
from racklake.operators.ordered import top_n_per_group, with_running
from racklake.plans.serving.arguments import LIMIT, OK, validate_requests
from racklake.plans.serving.lookups import (
    ALL_SENSORS,
    explode_anomalies_by_filter,
    newest_first,
)
from racklake.schemas import ARRIVAL_ORDER, POSITION_KEY, SERIES_KEY, SUMMARY_SCHEMA
from racklake.sources.tables import read_history, read_messages, read_table
from racklake.sources.workspace import materialize

_HOUR_MICROS = HOUR_MS * 1_000
_DAY_MICROS = DAY_MS * 1_000

# Identifies the part of a day up to a timestamp (direction 1) or from it onwards (-1). The edge is
# timestamp * direction, so both cases are a running aggregate up to the edge.
_DAY_PART_KEY = ["sensor_type", "day_number", "direction", "edge"]


def _requested_day_parts(requests: DataFrame) -> DataFrame:
    end = F.unix_micros("requested_at")
    start = end - F.col("day_count") * _DAY_MICROS
    first_day = floor_div(start, _DAY_MICROS)
    day = F.col("day_number")
    day_end = (day + 1) * _DAY_MICROS - 1
    return (
        validate_requests(requests)
        .filter(F.col("day_count").isNotNull())
        .withColumn(
            "day_number", F.explode(F.sequence(first_day, floor_div(end, _DAY_MICROS)))
        )
        .withColumn("direction", F.when(day == first_day, -1).otherwise(1))
        .withColumn(
            "edge", F.when(day == first_day, -start).otherwise(F.least(end, day_end))
        )
        .select("request_id", *_DAY_PART_KEY)
    )


def serve_stats(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return daily statistics over the lookback window of each valid ``stats`` request."""
    aggregations = {
        "value_sum": F.sum,
        "min_value": F.min,
        "max_value": F.max,
        "observation_count": F.sum,
        "anomaly_count": F.sum,
    }
    timestamp_stats = materialize(
        readings.groupBy("sensor_type", F.unix_micros("event_time").alias("edge")).agg(
            F.sum("value").alias("value_sum"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            observation_count(),
            anomaly_count(),
        )
    )
    directional_stats = timestamp_stats.withColumn(
        "direction", F.explode(F.lit([1, -1]))
    ).withColumns(
        {
            "day_number": floor_div(F.col("edge"), _DAY_MICROS),
            "edge": F.col("edge") * F.col("direction"),
        }
    )
    day_parts = _requested_day_parts(requests)
    query_points = (
        day_parts.select(*_DAY_PART_KEY)
        .distinct()
        .withColumn("is_question", F.lit(True))
    )
    running_stats = with_running(
        union_all([directional_stats, query_points]),
        keys=_DAY_PART_KEY[:-1],
        order=F.col("edge"),
        totals={
            name: (agg_func, F.col(name)) for name, agg_func in aggregations.items()
        },
        width=_HOUR_MICROS,
        inclusive=True,
    ).filter("is_question AND observation_count > 0")
    return (
        join_lookup(day_parts, running_stats, _DAY_PART_KEY)
        .withColumn("mean_value", F.col("value_sum") / F.col("observation_count"))
        .withColumn("day", F.date_from_unix_date(F.col("day_number").cast("int")))
        .select("request_id", "day", *SUMMARY_SCHEMA)
    )


def serve_anomalies(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the most recent anomalies as of each valid ``anomalies`` request.

    Anomalies are ranked newest first per sensor filter. Each request skips those after its
    timestamp and fetches the following ranks with an equi-join.
    """
    output_columns = [*SERIES_KEY, "value", "event_time"]
    as_of_key = ["sensor_filter", "moment"]
    # Cap the rows per timestamp at the maximum limit, since no request can return more.
    candidates = top_n_per_group(
        explode_anomalies_by_filter(readings).withColumn("moment", F.col("event_time")),
        as_of_key,
        newest_first(),
        LIMIT.maximum,
    ).select(
        *as_of_key,
        *output_columns,
        F.col("place").alias("place_in_moment"),
        F.lit(1).alias("one"),
    )
    valid_requests = (
        validate_requests(requests)
        .filter(F.col("row_limit").isNotNull())
        .select(
            "request_id",
            "row_limit",
            F.coalesce("sensor_type", F.lit(ALL_SENSORS)).alias("sensor_filter"),
            F.col("requested_at").alias("moment"),
        )
    )
    timeline = with_running(
        union_all(
            [materialize(candidates), valid_requests.select(*as_of_key).distinct()]
        ),
        keys=["sensor_filter"],
        order=-F.unix_micros("moment"),
        totals={"newer": (F.sum, F.col("one"))},
        width=_HOUR_MICROS,
    )
    timeline = materialize(timeline.fillna({"newer": 0}))
    is_anomaly = F.col("place_in_moment").isNotNull()
    ranked = timeline.filter(is_anomaly).select(
        "sensor_filter",
        (F.col("newer") + F.col("place_in_moment")).alias("rank"),
        *output_columns,
    )
    requested_ranks = (
        join_lookup(
            valid_requests,
            timeline.filter(~is_anomaly).select(*as_of_key, "newer"),
            as_of_key,
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), "row_limit")))
        .withColumn("rank", F.col("newer") + F.col("place"))
    )
    results = join_lookup(requested_ranks, ranked, ["sensor_filter", "rank"])
    return results.select("request_id", "place", *output_columns)


def serve_latest(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest reading already ingested at the time of each valid ``latest`` request.

    Future-dated readings are excluded, as they could remain the latest for years. Timestamp ties
    go to the last arrival. A request that predates all arrivals returns no row.
    """
    as_of_key = ["sensor_type", "moment"]
    output_columns = [
        "sensor_source",
        "event_timestamp_ms",
        "value",
        "unit",
        "is_anomaly",
        *POSITION_KEY,
    ]
    reading = sortable_struct(["event_timestamp_ms", *ARRIVAL_ORDER], output_columns)
    arrivals = readings.filter(~is_future_dated()).select(
        "sensor_type", F.col("ingestion_time").alias("moment"), reading.alias("latest")
    )
    valid_requests = (
        validate_requests(requests)
        .filter((F.col("endpoint") == "latest") & (F.col("status") == OK))
        .select("request_id", "sensor_type", F.col("requested_at").alias("moment"))
    )
    results = max_as_of(arrivals, valid_requests, ["sensor_type"], "latest")
    results = results.filter(F.col("latest").isNotNull())
    return join_lookup(valid_requests, results, as_of_key).select(
        "request_id", "sensor_type", *(f"latest.{name}" for name in output_columns)
    )


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all daily-statistics requests from the history."""
    return serve_stats(
        read_table(spark, data_dir, "read_requests"), read_history(spark, data_dir)
    )


def answer_anomaly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all recent-anomaly requests from the history."""
    requests = read_table(spark, data_dir, "read_requests")
    return serve_anomalies(requests, read_history(spark, data_dir))


def answer_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all latest-reading requests from the topic, as of each request's timestamp."""
    requests = read_table(spark, data_dir, "read_requests")
    return serve_latest(requests, valid_readings(read_messages(spark, data_dir)))
