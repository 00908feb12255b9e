"""Cluster overheating episodes that spread across adjacent racks into incidents.

Two episodes are linked if their racks are the same or adjacent and they occur within 30 minutes of
each other. Pairwise links are never materialized. A ``lane`` is a pair of adjacent racks, and one
time-ordered pass over it merges linked episodes into chains. Each rack belongs to two lanes, so its
episodes form edges between their chains. Incidents are the connected components of that graph.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import MINUTE_MS, floor_div
from racklake.functions.text import parse_rack_address
from racklake.operators.components import connected_components
from racklake.operators.joins import join_lookup
from racklake.plans.series.episodes import find_episodes
from racklake.sources.tables import read_history
from racklake.sources.workspace import materialize

SPREAD_MS = 30 * MINUTE_MS

# A rack's episodes that start in the same half hour are all linked, so they merge into one cell.
_CELL_KEY = ["site", "rack", "half_hour"]


def _label_cell_chains(episodes: DataFrame) -> DataFrame:
    """Return each cell's chain IDs in its rack's two lanes, as ``left`` and ``right``."""
    lane_window = Window.partitionBy("site", "lane").orderBy("start_ms", "rack")
    cutoff_ms = (
        F.max("end_ms").over(lane_window.rowsBetween(Window.unboundedPreceding, -1))
        + SPREAD_MS
    )
    starts_chain = F.coalesce(F.col("start_ms") > cutoff_ms, F.lit(True))
    return (
        episodes.groupBy(*_CELL_KEY)
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
        .withColumn("lane", F.explode(F.array(F.col("rack") - 1, "rack")))
        .withColumn("chain_start", F.when(starts_chain, F.col("start_ms")))
        .withColumn(
            "chain",
            F.concat_ws("@", "site", "lane", F.max("chain_start").over(lane_window)),
        )
        .groupBy(*_CELL_KEY)
        .agg(F.min("chain").alias("left"), F.max("chain").alias("right"))
    )


def cluster_incidents(episodes: DataFrame) -> DataFrame:
    """Return each episode with its incident's origin and size.

    An episode whose source has no rack number forms its own incident.
    """
    columns = ["sensor_source", "start_ms", "end_ms"]
    site, rack = parse_rack_address("sensor_source")
    episodes = materialize(
        episodes.select(*columns).withColumns(
            {
                "site": site,
                "rack": rack,
                "half_hour": floor_div(F.col("start_ms"), SPREAD_MS),
            }
        )
    )
    rack_episodes = episodes.filter(F.col("rack").isNotNull())
    cells = materialize(_label_cell_chains(rack_episodes))
    # Sorting co-locates an incident's edges, so most are merged in the first pass.
    components = connected_components(cells.orderBy("site", "half_hour"))
    cell_incidents = cells.join(components.withColumnRenamed("node", "left"), "left")
    members = join_lookup(
        rack_episodes, cell_incidents.select(*_CELL_KEY, "component"), _CELL_KEY
    )

    incident_key = ["site", "component"]
    stats = members.groupBy(*incident_key).agg(
        F.min_by("sensor_source", F.struct("start_ms", "sensor_source")).alias(
            "origin_source"
        ),
        F.min("start_ms").alias("origin_start_ms"),
        F.count("*").alias("episode_count"),
        F.count_distinct("sensor_source").alias("source_count"),
    )
    clustered = join_lookup(members, stats, incident_key).select(
        *columns, *stats.drop(*incident_key).columns
    )
    singletons = episodes.filter(F.col("rack").isNull())
    return clustered.union(
        singletons.select(*columns, "sensor_source", "start_ms", F.lit(1), F.lit(1))
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's overheating episodes, each with its incident's origin and size."""
    temperatures = read_history(spark, data_dir).filter(
        F.col("sensor_type") == "temperature"
    )
    return cluster_incidents(find_episodes(temperatures))
