"""Repair a lake's curated and consumption zones from its raw zone.

The zones are tables in one store, so all fixes commit atomically: an interrupted run changes nothing,
and the pre-repair version stays readable. Only inconsistent partitions are rewritten.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.functions.stats import merge_summaries
from racklake.operators.columns import union_all
from racklake.operators.curation import valid_readings
from racklake.operators.joins import Lookup
from racklake.operators.windows import window_averages
from racklake.schemas import (
    MESSAGE_SCHEMA,
    POSITION_KEY,
    READING_SCHEMA,
    WINDOW_AVERAGE_SCHEMA,
)
from racklake.sources.snapshots import Draft, Snapshot, SnapshotStore, Table
from racklake.sources.tables import TABLES, read_table
from racklake.sources.workspace import new_scratch_path, written
from racklake.sources.zones import CONSUMPTION, CURATED, RAW, ZONES

# Rows removed from the curated zone by repairs, each with the number of copies removed.
QUARANTINE = Table(
    "quarantine",
    {**TABLES["lake_curated"], "copy_count": "bigint", "version": "int"},
    ("version",),
)
# Tolerance for floating-point differences between means caused by summation order.
MEAN_TOLERANCE = 1e-9

_COMPARED_COLUMNS = list(TABLES["lake_curated"])
_TYPE_DAY_KEY = ["sensor_type", "day"]


def import_zones(
    store: SnapshotStore, raw: DataFrame, curated: DataFrame, averages: DataFrame
) -> Snapshot:
    """Import the three zones into a new store as is; do nothing if they are already imported."""

    def append_zones(draft: Draft) -> None:
        for zone, df in zip(ZONES, (raw, curated, averages)):
            missing_columns = zone.columns.keys() - set(df.columns)
            aligned = df.withColumns(
                {name: F.lit(None).cast(zone.schema[name]) for name in missing_columns}
            )
            draft.append(zone.table, zone.with_folders(aligned))

    return store.apply_once(append_zones, "import")


def _find_count_mismatches(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the distinct rows whose curated count differs from the expected count, ``wanted``."""
    expected = valid_readings(raw).select(*_COMPARED_COLUMNS, F.lit(1).alias("implied"))
    candidates = (
        union_all([expected, curated.select(*_COMPARED_COLUMNS)])
        .groupBy(*_COMPARED_COLUMNS)
        .agg(
            F.max("implied").alias("implied"),
            F.count_if(F.isnull("implied")).alias("found"),
        )
        .filter(~F.col("implied").eqNullSafe(F.col("found")))
    )
    # Keep one copy of an unmatched curated row only if the raw zone has no message at its position.
    raw_positions = raw.select(*POSITION_KEY).distinct().withColumn("refuted", F.lit(0))
    return (
        candidates.join(raw_positions, POSITION_KEY, "left")
        .select(
            *_COMPARED_COLUMNS,
            "found",
            F.coalesce("implied", "refuted", F.lit(1)).alias("wanted"),
        )
        .filter(F.col("found") != F.col("wanted"))
    )


def _repair_curated(draft: Draft) -> bool:
    table = CURATED.table
    row_struct = F.struct(*_COMPARED_COLUMNS).alias("row")
    raw = draft.read(RAW.table).select(*MESSAGE_SCHEMA)
    mismatches = Lookup.of(
        _find_count_mismatches(raw, draft.read(table)).select(
            row_struct, "found", "wanted"
        )
    )
    partitions = table.partitions_of(
        CURATED.with_folders(mismatches.rows.select("row.*"))
    )
    if not partitions:
        return False

    existing = mismatches.join(
        draft.read(table, partitions).select(*READING_SCHEMA, row_struct),
        ["row"],
        "left",
    )
    missing_positions = (
        mismatches.hinted()
        .filter("found = 0")
        .select(*(f"row.{name}" for name in POSITION_KEY))
    )
    restored = valid_readings(raw.join(missing_positions, POSITION_KEY, "semi"))
    deduplicated = restored.union(
        existing.filter("wanted = 1").select(*READING_SCHEMA)
    ).dropDuplicates(_COMPARED_COLUMNS)
    unchanged = existing.filter(F.isnull("wanted")).select(*READING_SCHEMA)
    draft.drop(table, partitions)
    draft.append(table, CURATED.with_folders(unchanged.union(deduplicated)))

    removed = mismatches.rows.filter("found > wanted").withColumn(
        "version", F.lit(draft.version + 1)
    )
    draft.append(
        QUARANTINE,
        removed.selectExpr("row.*", "found - wanted AS copy_count", "version"),
    )
    return True


def _repair_averages(draft: Draft) -> bool:
    table = CONSUMPTION.table
    expected = written(window_averages(draft.read(CURATED.table)))
    actual = (
        draft.read(table)
        .select(*WINDOW_AVERAGE_SCHEMA)
        .withColumnRenamed("mean_value", "stored")
    )
    abs_error = F.abs(F.max("stored") - F.max("mean_value"))
    mismatches = (
        union_all([expected, actual])
        .groupBy(*(name for name in WINDOW_AVERAGE_SCHEMA if name != "mean_value"))
        .agg(
            ((F.count("stored") == 1) & (abs_error < MEAN_TOLERANCE)).alias("is_sound")
        )
        .filter(~F.col("is_sound").eqNullSafe(True))
    )
    affected_months = written(
        CONSUMPTION.with_folders(mismatches).select(*CONSUMPTION.folders).distinct()
    )
    if partitions := table.partitions_of(affected_months):
        draft.drop(table, partitions)
        draft.append(
            table,
            CONSUMPTION.with_folders(expected).join(
                affected_months, affected_months.columns, "semi"
            ),
        )
    return bool(partitions)


def repair_zones(store: SnapshotStore) -> Snapshot:
    """Repair the curated zone to hold each valid raw reading exactly once, and recompute the averages.

    Curated rows whose raw message has expired are kept and deduplicated. Removed rows go to
    ``QUARANTINE``. No version is created if the lake is already consistent.
    """
    draft = store.draft()
    changed = [_repair_curated(draft), _repair_averages(draft)]
    return (
        draft.commit("repair", draft.version)
        if any(changed)
        else store.snapshot(draft.version)
    )


def describe_repair(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return a repair's added and removed row counts and new averages, per sensor type and day."""

    def group_by_type_and_day(
        df: DataFrame, time_column: str = "event_time"
    ) -> GroupedData:
        return df.groupBy("sensor_type", utc_date(time_column).alias("day"))

    removed = after.read(QUARANTINE).filter(F.col("version") > before.version)
    grouped_averages = group_by_type_and_day(
        after.read(CONSUMPTION.table), "window_start"
    )
    daily_metrics = [
        group_by_type_and_day(before.read(CURATED.table)).agg(
            F.count("*").alias("rows_before")
        ),
        group_by_type_and_day(removed).agg(F.sum("copy_count").alias("removed_count")),
        group_by_type_and_day(after.read(CURATED.table)).agg(
            F.count("*").alias("rows_after")
        ),
        grouped_averages.agg(F.count("*").alias("window_count"), *merge_summaries()),
    ]
    count_columns = [
        "rows_before",
        "removed_count",
        "rows_after",
        "window_count",
        "anomaly_count",
    ]
    agg_exprs = [F.zeroifnull(F.max(name)).alias(name) for name in count_columns]
    added_count = F.col("rows_after") - F.col("rows_before") + F.col("removed_count")
    return (
        union_all(daily_metrics)
        .groupBy(*_TYPE_DAY_KEY)
        .agg(*agg_exprs, F.max("mean_value").alias("mean_value"))
        .select(
            *_TYPE_DAY_KEY,
            count_columns[0],
            added_count.alias("added_count"),
            *count_columns[1:],
            "mean_value",
        )
    )


def zone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the inconsistent lake, repair it, and report the changes per day."""
    store = SnapshotStore(spark, new_scratch_path(spark, "repaired-lake"))
    zones = (read_table(spark, data_dir, f"lake_{zone.name}") for zone in ZONES)
    return describe_repair(import_zones(store, *zones), repair_zones(store))
