"""Reprocess stored data using a versioned rules table instead of the built-in thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.operators.curation import decode_complete_messages
from racklake.operators.joins import broadcast_if_small
from racklake.operators.task_sizes import scoped_parallelism
from racklake.schemas import MESSAGE_SCHEMA, POSITION_KEY, SERIES_KEY
from racklake.sources.tables import read_history, read_messages, read_table
from racklake.sources.workspace import new_scratch_path, write_table
from racklake.sources.zones import CURATED, RAW

REPLAYED = CURATED.widened({"rule_id": "bigint"})


def apply_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule_id`` effective at each reading's event time and the resulting ``new_status``.

    Both are null if no rule applies. When versions share a ``valid_from``, the highest ``rule_id``
    takes precedence because the others get an empty validity interval.
    """
    version_window = Window.partitionBy("sensor_type").orderBy("valid_from", "rule_id")
    dated_rules = rules.withColumn(
        "valid_until", F.lead("valid_from").over(version_window)
    )
    rule_lookup = broadcast_if_small(
        dated_rules.select(F.struct("*").alias("rule")),
        new_scratch_path(rules.sparkSession, "rules"),
    )
    rule = F.col("rule")
    value = F.col("value")
    event_time = F.col("event_time")
    join_condition = (
        (F.col("sensor_type") == rule["sensor_type"])
        & (event_time >= rule["valid_from"])
        & (rule["valid_until"].isNull() | (event_time < rule["valid_until"]))
    )
    is_plausible = (
        (F.col("unit") == rule["unit"])
        & ~F.isnan(value)
        & value.between(rule["plausible_low"], rule["plausible_high"])
    )
    is_anomalous = (value < rule["anomaly_below"]) | (value > rule["anomaly_above"])
    status = F.when(is_plausible, _anomaly_status(is_anomalous)).when(
        rule.isNotNull(), "implausible"
    )
    return (
        readings.join(rule_lookup, join_condition, "left")
        .withColumns({"rule_id": rule["rule_id"], "new_status": status})
        .drop("rule")
    )


def _anomaly_status(is_anomalous: Column) -> Column:
    return F.when(is_anomalous, "anomalous").otherwise("normal")


def replay_raw_zone(rules: DataFrame, lake_root: str, new_lake_root: str) -> DataFrame:
    """Reprocess the raw zone into a new lake using ``rules`` and return the curated readings."""
    spark = rules.sparkSession
    decoded = decode_complete_messages(
        RAW.read(spark, lake_root).select(*MESSAGE_SCHEMA)
    )
    readings = (
        apply_rules(decoded, rules)
        .filter(F.col("new_status") != "implausible")
        .withColumn("is_anomaly", F.col("new_status") == "anomalous")
    )
    REPLAYED.write(readings.select(*REPLAYED.columns), new_lake_root)
    return REPLAYED.read(spark, new_lake_root)


def reflag_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate readings and add their old and new status, which match if no rule applies."""
    return (
        apply_rules(readings.distinct(), rules)
        .withColumn("old_status", _anomaly_status(F.col("is_anomaly")))
        .withColumn("new_status", F.coalesce("new_status", "old_status"))
    )


def write_reflagged(readings: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write the result of ``reflag_readings`` to a new table.

    Tasks are kept small because each one holds its rows in memory to deduplicate them.
    """
    with scoped_parallelism(readings):
        return write_table(reflag_readings(readings, rules), path)


def raw_zone_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to a raw zone and rebuild the curated readings using the rules table."""
    lake_root = new_scratch_path(spark, "lake")
    RAW.write(read_messages(spark, data_dir), lake_root)
    rules = read_table(spark, data_dir, "sensor_rules")
    return replay_raw_zone(
        rules, lake_root, new_scratch_path(spark, "replayed-lake")
    ).select(
        *POSITION_KEY,
        *SERIES_KEY,
        "value",
        "unit",
        "event_time",
        "rule_id",
        "is_anomaly"
    )


def reflag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reflag the history using the rules table, write it, and return rows whose status changed."""
    history = read_history(spark, data_dir)
    rules = read_table(spark, data_dir, "sensor_rules")
    reflagged = write_reflagged(history, rules, new_scratch_path(spark, "reflagged"))
    return reflagged.filter(F.col("new_status") != F.col("old_status")).select(
        *POSITION_KEY,
        "sensor_type",
        "value",
        "event_time",
        "rule_id",
        "old_status",
        "new_status"
    )
