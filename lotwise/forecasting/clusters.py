"""Cluster carparks into usage types (e.g. residential, office, retail) by daily profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators import series
from lotwise.runtime import checkpoint
from lotwise.warehouse import Warehouse

_HOURS = range(24)


def compute_daily_profiles(availability: DataFrame) -> DataFrame:
    """Compute mean occupancy by hour of day, for carparks with data in all 24 hours."""
    hourly = (
        series.points(availability)
        .groupBy("carpark_id", F.hour("date_time").alias("hour"))
        .agg(F.avg("occupancy").alias("occupancy"))
    )
    sorted_by_hour = F.sort_array(F.collect_list(F.struct("hour", "occupancy")))
    profiles = hourly.groupBy("carpark_id").agg(
        sorted_by_hour["occupancy"].alias("profile")
    )
    return profiles.filter(F.size("profile") == len(_HOURS))


def cluster_by_usage(
    warehouse: Warehouse, availability: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster carparks by k-means on their daily profiles, and store each cluster's centroid.

    Clusters are numbered in order of their smallest carpark id.
    """
    vector = array_to_vector(F.col("profile"))
    profiles = checkpoint(
        compute_daily_profiles(availability).withColumn("features", vector)
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("group", F.lit(0))
    else:
        kmeans = KMeans(predictionCol="group", k=num_clusters, seed=0)
        assignments = kmeans.fit(profiles).transform(profiles)

    clusters = assignments.groupBy("group").agg(
        F.min("carpark_id").alias("first_carpark_id"),
        F.count("*").alias("carparks"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
            "mean_profile"
        ),
    )
    sorted_clusters = F.sort_array(
        F.collect_list(
            F.struct("first_carpark_id", "group", "carparks", "mean_profile")
        )
    )
    numbered_clusters = clusters.agg(sorted_clusters.alias("groups")).select(
        F.posexplode("groups").alias("cluster", "found")
    )
    centroids = warehouse.replace_as(
        "usage_clusters", numbered_clusters.select("cluster", "found.*")
    )

    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    return assignments.join(F.broadcast(centroids), "group").select(
        "carpark_id",
        (_array_sum(F.col("profile")) / len(_HOURS)).alias("mean_occupancy"),
        "cluster",
        F.sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
