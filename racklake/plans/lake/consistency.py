"""Reconcile the zones, which can diverge because each is committed independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.operators.columns import union_all
from racklake.operators.curation import valid_readings
from racklake.schemas import MESSAGE_SCHEMA, POSITION_KEY
from racklake.sources.tables import read_table
from racklake.sources.zones import ZONES

_TYPE_DAY_KEY = ["sensor_type", "day"]


def compare_zones(raw: DataFrame, curated: DataFrame, averages: DataFrame) -> DataFrame:
    """Reconcile the downstream zones against the raw zone, per sensor type and event date.

    ``expected_count`` is the number of distinct log positions with a valid reading in the raw zone.
    Those absent from the curated zone are missing; duplicate or orphaned curated rows are surplus.
    ``unaveraged_count`` counts curated rows not included in the averages, such as late arrivals; it
    is negative where averages were written twice.
    """

    def select_counts(
        df: DataFrame, time_column: str, alias: str, weight: Column, *keys: str
    ) -> DataFrame:
        return df.select(
            "sensor_type",
            utc_date(time_column).alias("day"),
            *keys,
            weight.alias(alias),
        )

    def sum_or_zero(column: Column | str) -> Column:
        return F.zeroifnull(F.sum(column))

    expected = valid_readings(raw.select(*MESSAGE_SCHEMA))
    position_counts = (
        union_all(
            select_counts(df, "event_time", alias, F.lit(1), *POSITION_KEY)
            for alias, df in (("expected", expected), ("found", curated))
        )
        .groupBy(*_TYPE_DAY_KEY, *POSITION_KEY)
        .agg(
            F.zeroifnull(F.max("expected")).alias("expected"),
            sum_or_zero("found").alias("found"),
        )
    )
    window_counts = select_counts(
        averages, "window_start", "averaged", F.col("observation_count")
    )
    count_diff = F.col("expected") - F.col("found")
    return (
        union_all([position_counts, window_counts])
        .groupBy(*_TYPE_DAY_KEY)
        .agg(
            sum_or_zero("expected").alias("expected_count"),
            sum_or_zero("found").alias("curated_count"),
            sum_or_zero(F.greatest(count_diff, F.lit(0))).alias("missing_count"),
            sum_or_zero(F.greatest(-count_diff, F.lit(0))).alias("surplus_count"),
            (sum_or_zero("found") - sum_or_zero("averaged")).alias("unaveraged_count"),
        )
    )


def audit_zones(spark: SparkSession, lake_root: str) -> DataFrame:
    """Reconcile the three zones of the lake at ``lake_root``."""
    return compare_zones(*(zone.read(spark, lake_root) for zone in ZONES))


def zone_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reading counts across the zone tables in ``data_dir``."""
    return compare_zones(
        *(read_table(spark, data_dir, f"lake_{zone.name}") for zone in ZONES)
    )
