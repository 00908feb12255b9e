"""Cluster racks by their daily temperature profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_hour
from racklake.sources.tables import read_history
from racklake.sources.workspace import materialize, new_scratch_path, write_table

NUM_CLUSTERS = 4
HOURS_PER_DAY = 24


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return a mean-centred hourly temperature profile for each source with all 24 UTC hours."""
    hourly_means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        readings.filter(F.col("sensor_type") == "temperature")
        .groupBy("sensor_source", utc_hour("event_time").alias("hour"))
        .agg(F.avg("value").alias("mean"))
        .groupBy("sensor_source")
        .agg(hourly_means.alias("means"), F.avg("mean").alias("level"))
        .filter(F.size("means") == HOURS_PER_DAY)
        .select(
            "sensor_source",
            F.transform("means", lambda mean: mean - F.col("level")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, centroids_dir: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means, save the centroids, and return each profile's cluster and centroid distance."""
    profiles = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        # The default block solver fails if there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=200, seed=1, solver="row"
        )
        assignments = kmeans.fit(profiles).transform(profiles)
    centroid = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centroids = write_table(
        assignments.groupBy("cluster").agg(centroid.alias("centre")), centroids_dir
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "sensor_source", "profile", "cluster", distance.alias("distance")
    )


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the racks in the history into up to four clusters by daily temperature profile."""
    profiles = build_daily_profiles(read_history(spark, data_dir))
    return cluster_profiles(profiles, new_scratch_path(spark, "profile-centres"))
