"""Spatial analytics relating carparks to each other and to weather stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators import bundles, series, spatial
from lotwise.operators.components import with_component
from lotwise.operators.joins import lookup_join
from lotwise.operators.spatial import POSITION
from lotwise.runtime import checkpoint, scratch_table

_POSITION_TIME_KEY = [*POSITION, "date", "date_time"]


def nearest_stations(register: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest stations to each carpark, using the latest snapshot of each input."""
    carparks = checkpoint(spatial.get_carpark_positions(register))
    nearest = spatial.knn_join(
        carparks, spatial.get_station_positions(stations), "station_id", k
    )
    return nearest.select("carpark_id", "place", "station_id", "distance_m")


def assign_primary_stations(register: DataFrame, stations: DataFrame) -> DataFrame:
    """Map each carpark to its nearest station, which supplies its weather data."""
    return nearest_stations(register, stations, 1).select("carpark_id", "station_id")


def occupancy_heatmap(
    reports: DataFrame, register: DataFrame, cell_size_m: int = 1000
) -> DataFrame:
    """Compute occupancy by grid cell and hour of day, pre-aggregating before the position join."""
    carpark_totals = (
        series.filter_car_reports(reports)
        .groupBy("carpark_id", F.hour("date_time").alias("hour"))
        .agg(F.count("*").alias("reports"), *series.lot_totals())
    )
    cell_keys = [
        F.floor(F.col(axis) / cell_size_m).alias(f"cell_{axis}") for axis in POSITION
    ]
    return (
        carpark_totals.join(spatial.get_carpark_positions(register), "carpark_id")
        .groupBy(*cell_keys, "hour")
        .agg(
            F.count("*").alias("carparks"),
            F.sum("reports").alias("row_count"),
            series.aggregate_occupancy(),
        )
    )


def nearby_alternatives(
    reports: DataFrame, register: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Whenever a carpark is full, count available carparks in ``radius_m`` and find the nearest.

    The spatial join runs per date and grid cell, on positions rather than individual carparks.
    Each position's availability is shuffled as one bundle per day. The first pass keeps only the
    count and minimum distance, so candidate pairs are never materialized or sorted. The second
    pass searches only up to that distance and breaks ties by id.
    """
    carpark_bundles = scratch_table(_join_carpark_positions(reports, register))
    full_carparks = (
        bundles.unpack(carpark_bundles)
        .filter(F.col("free_lots") == 0)
        .select("carpark_id", *_POSITION_TIME_KEY)
    )
    # Bundles are far larger in memory than on disk, so they must not be broadcast.
    candidates = _build_availability_candidates(carpark_bundles).hint("merge")

    def find_available(
        origins: DataFrame, max_distance: Column | None = None
    ) -> DataFrame:
        nearby = spatial.radius_join(
            origins, candidates, radius_m, ["date"], max_distance
        )
        return bundles.extract_measures_at_time(nearby).filter(F.col("free_lots") > 0)

    candidate_stats = (
        find_available(full_carparks.select(*_POSITION_TIME_KEY).distinct())
        .groupBy(*_POSITION_TIME_KEY)
        .agg(F.sum("sites").alias("options"), F.min("distance_m").alias("least_m"))
    )
    nearest = (
        find_available(candidate_stats, max_distance=F.col("least_m"))
        .groupBy(*_POSITION_TIME_KEY, "options", "distance_m")
        .agg(F.min(F.struct("carpark_id", "free_lots")).alias("first"))
    )
    return full_carparks.join(nearest, _POSITION_TIME_KEY, "left").select(
        "carpark_id",
        "date_time",
        F.coalesce("options", F.lit(0)).alias("options"),
        F.col("first.carpark_id").alias("alternative_id"),
        "distance_m",
        "first.free_lots",
    )


def _join_carpark_positions(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Return registered carparks' point bundles with their position and whether it is ``shared``."""
    carparks = checkpoint(spatial.get_carpark_positions(register))
    shared_flags = carparks.groupBy(*POSITION).agg((F.count("*") > 1).alias("shared"))
    points = series.build_point_bundles(reports).drop("capacity")
    return lookup_join(
        points, lookup_join(carparks, shared_flags, POSITION), ["carpark_id"], "inner"
    )


def _build_availability_candidates(carpark_bundles: DataFrame) -> DataFrame:
    """Build bundles of each candidate's ``free_lots`` and the number of ``sites`` it represents.

    Most positions have a single carpark. At a shared position, the available carpark with the
    lowest id represents all those available at that timestamp.
    """
    ones = F.array_repeat(F.lit(1).cast("bigint"), F.size("free_lots"))
    standalone = (
        carpark_bundles.filter("NOT shared").drop("shared").withColumn("sites", ones)
    )
    colocated = (
        bundles.unpack(carpark_bundles.filter("shared"))
        .filter(F.col("free_lots") > 0)
        .groupBy(*_POSITION_TIME_KEY)
        .agg(
            F.count("*").alias("sites"),
            F.min(F.struct("carpark_id", "free_lots")).alias("first"),
        )
        .select(*_POSITION_TIME_KEY, "sites", "first.*")
    )
    return standalone.unionByName(bundles.pack(colocated, [*POSITION, "carpark_id"]))


def cluster_parking_zones(register: DataFrame, radius_m: float = 300) -> DataFrame:
    """Cluster carparks into connected components and count each carpark's neighbours.

    Two carparks are neighbours if they are within ``radius_m`` of each other.
    """
    carparks = checkpoint(spatial.get_carpark_positions(register))
    patches = spatial.Patches(
        carparks.groupBy(*POSITION).agg(F.count("*").alias("weight")), radius_m
    )
    edges = checkpoint(patches.contacts(patches.members))
    neighbours = edges.groupBy(*POSITION, "patch").agg(
        (F.sum("weight") - 1).alias("neighbours")
    )
    components = with_component(
        neighbours, "patch", edges.select("patch", "other_patch")
    )
    clustered_carparks = lookup_join(carparks, components, POSITION)
    zones = clustered_carparks.groupBy("component").agg(
        F.min("carpark_id").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return lookup_join(clustered_carparks, zones, ["component"]).select(
        "carpark_id", "zone_id", "zone_size", "neighbours"
    )
