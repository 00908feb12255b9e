"""Serve a request log in batch and record each request's response and outcome."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.rules import SUPPORTED_SENSORS
from racklake.operators.columns import union_all
from racklake.operators.curation import valid_readings
from racklake.plans.serving.arguments import NOT_FOUND, OK, validate_requests
from racklake.plans.serving.bulk import serve_anomalies, serve_latest, serve_stats
from racklake.sources.files import join_path
from racklake.sources.tables import read_history, read_messages, read_table
from racklake.sources.workspace import new_scratch_path, write_table
from racklake.sources.zones import CURATED

ZONE_UNAVAILABLE_MESSAGE = "The curated zone is not available."


def serve_requests(
    requests: DataFrame,
    readings: DataFrame | None,
    messages: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write response items to one table per endpoint, then write and return ``outcomes``.

    The outcome is ``refused`` for invalid arguments and ``answered`` if the response has items.
    With no items, it is ``empty`` for anomalies and ``not_found`` for other endpoints.

    ``readings`` is None if the curated zone is missing. Valid statistics requests are then
    ``not_available``, valid anomaly requests are ``empty``, and both include a warning.
    """
    endpoint = F.col("endpoint")
    validated = validate_requests(requests)
    is_zone_missing = F.lit(readings is None) & endpoint.isin("stats", "anomalies")
    if readings is None:
        warnings.warn(ZONE_UNAVAILABLE_MESSAGE, stacklevel=2)
        readings = CURATED.empty(requests.sparkSession)
    sensor_types = F.explode(F.lit(SUPPORTED_SENSORS)).alias("sensor_type")
    responses = {
        "sensors": validated.filter(endpoint == "sensors").select(
            "request_id", sensor_types
        ),
        "latest": serve_latest(requests, valid_readings(messages)),
        "stats": serve_stats(requests, readings),
        "anomalies": serve_anomalies(requests, readings),
    }
    tables = (
        write_table(items, join_path(output_dir, name))
        for name, items in responses.items()
    )
    counts = (
        union_all(items.select("request_id") for items in tables)
        .groupBy("request_id")
        .count()
    )

    is_valid = F.col("status") == OK
    outcome = (
        F.when(~is_valid, "refused")
        .when(F.col("count") > 0, "answered")
        .when(endpoint == "anomalies", "empty")
        .when(is_zone_missing, "not_available")
        .otherwise("not_found")
    )
    status = F.when(outcome.startswith("not_"), NOT_FOUND).otherwise(F.col("status"))
    outcomes = validated.join(counts, "request_id", "left").select(
        "request_id",
        "endpoint",
        status.alias("status"),
        outcome.alias("outcome"),
        F.when(is_valid, F.zeroifnull("count").cast("int")).alias("item_count"),
        F.when(is_valid & is_zone_missing, ZONE_UNAVAILABLE_MESSAGE).alias("warning"),
    )
    return write_table(outcomes, join_path(output_dir, "outcomes"))


def serve_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every logged request from the history and the topic, and return the outcomes."""
    requests = read_table(spark, data_dir, "read_requests")
    history = read_history(spark, data_dir)
    messages = read_messages(spark, data_dir)
    return serve_requests(
        requests, history, messages, new_scratch_path(spark, "answers")
    ).drop("warning")
