"""Data quality metrics, payload profiling and quarantine for incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_timestamp
from racklake.functions.payload import (
    keep_last_per_key,
    parse_strict_entries,
    token_string,
    token_type,
)
from racklake.functions.rules import SUPPORTED_SENSORS, is_supported
from racklake.functions.stats import percent
from racklake.operators import curation
from racklake.operators.columns import evaluate_once, union_all
from racklake.schemas import (
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    POSITION_KEY,
    READING_SCHEMA,
)
from racklake.sources.files import join_path
from racklake.sources.tables import read_messages
from racklake.sources.workspace import materialize, new_scratch_path, write_table
from racklake.sources.zones import CURATED


def curate_with_quarantine(messages: DataFrame, lake_root: str) -> DataFrame:
    """Write valid readings to a new curated zone and rejects, with a reason, to ``quarantine``.

    Returns the quarantined messages. Payloads are decoded once for both outputs.
    """
    validated = materialize(
        curation.decode(messages).withColumn("reason", curation.reject_reason())
    )
    is_valid = F.col("reason").isNull()
    CURATED.write(
        curation.flag_anomalies(validated.filter(is_valid)).select(*READING_SCHEMA),
        lake_root,
    )
    content_cols = [name for name in MESSAGE_SCHEMA if name not in POSITION_KEY]
    rejected = validated.filter(~is_valid).select(
        *POSITION_KEY, "reason", *content_cols
    )
    return write_table(rejected, join_path(lake_root, "quarantine"))


def compute_hourly_quality(messages: DataFrame) -> DataFrame:
    """Count complete, valid and incorrectly keyed messages per topic and ingestion hour."""
    key = F.col("message_key")
    is_complete = curation.is_complete()
    is_valid = F.col("is_valid")
    return (
        curation.decode(messages)
        .withColumn("is_valid", curation.is_valid())
        .groupBy(
            "topic", floor_timestamp("ingestion_time", HOUR_MS).alias("hour_start")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_complete).alias("complete_count"),
            F.count_if(is_valid).alias("valid_count"),
            F.count_if(key.isNull()).alias("null_key_count"),
            F.count_if(is_complete & (key != F.col("sensor_type"))).alias(
                "wrong_key_count"
            ),
            percent(F.count_if(~is_valid), F.count("*")).alias("reject_percent"),
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types of payloads that are strict JSON objects."""
    parsed = evaluate_once(messages, "entries", parse_strict_entries(F.col("raw_json")))
    return (
        parsed.select("ingestion_time", F.inline(keep_last_per_key(F.col("entries"))))
        .groupBy(
            token_string(F.col("key")).alias("field_name"),
            token_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*PAYLOAD_SCHEMA))
    )


def catalog_sensors(messages: DataFrame) -> DataFrame:
    """Summarize every sensor type that is supported or appears in a complete message."""
    source_stats = (
        curation.decode_complete_messages(messages)
        .groupBy("sensor_type", "sensor_source", "unit")
        .agg(F.count("*").alias("messages"), F.max("ingestion_time").alias("last_seen"))
    )
    supported = messages.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(SUPPORTED_SENSORS)).alias("sensor_type"),
        F.lit(0).alias("messages"),
    )
    return (
        union_all([source_stats, supported])
        .groupBy("sensor_type", is_supported("sensor_type").alias("is_supported"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.count_distinct("sensor_source").alias("source_count"),
            F.sort_array(F.collect_set("unit")).alias("units"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded fields of every complete message, before any plausibility checks."""
    complete = curation.decode_complete_messages(read_messages(spark, data_dir))
    return complete.select(
        *POSITION_KEY, *curation.FIELD_COLUMNS.values(), "event_time"
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message that curation rejects, with its rejection reason."""
    return curate_with_quarantine(
        read_messages(spark, data_dir), new_scratch_path(spark, "lake")
    )


def ingest_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly rejection rate and number of incorrectly keyed messages."""
    return compute_hourly_quality(read_messages(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and types in use to detect schema drift."""
    return profile_payload_fields(read_messages(spark, data_dir))


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensor types in use to detect new ones that curation drops."""
    return catalog_sensors(read_messages(spark, data_dir))
