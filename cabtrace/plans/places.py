"""Spatial analyses of trips: landmarks, taxi stands and pick-up hotspots."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, hour

from cabtrace.functions.geo import CITY_CENTRE, GeoPoint, haversine_m
from cabtrace.functions.times import FIX_INTERVAL_S, utc_time
from cabtrace.operators.circles import circle_join, nearest_join, broadcast_nearest_join
from cabtrace.operators.density import find_dense_clusters
from cabtrace.operators.median import group_medians
from cabtrace.operators.relational import with_run_id
from cabtrace.operators.skew import lookup_join
from cabtrace.operators.tracks import with_endpoints
from cabtrace.plans.extracts import filter_points_in_radius
from cabtrace.sources.scratch import materialize
from cabtrace.store import Store

DEFAULT_GEOFENCE_RADIUS_M = 100.0

# Up to this many landmarks, a brute-force distance scan is cheaper than a grid-based search.
_SMALL_LANDMARK_THRESHOLD = 1_000


def trips_near_landmark(
    store: Store,
    landmark: GeoPoint = CITY_CENTRE,
    radius_m: float = DEFAULT_GEOFENCE_RADIUS_M,
) -> DataFrame:
    """Return the distinct original ids of trips with a recorded fix within `radius_m` of a landmark."""
    nearby_points = filter_points_in_radius(store, landmark, radius_m).select(
        "point_id"
    )
    nearby_trip_ids = store.paths_at(nearby_points).select("trip_id").distinct()
    return (
        store.trips.join(nearby_trip_ids, "trip_id")
        .select("original_trip_id")
        .distinct()
    )


def circular_trips(store: Store, closer_than_m: float = 50) -> DataFrame:
    """Return the original id of each trip that ends near its start, including single-fix trips."""
    round_trips = store.measured_trips().filter(col("distance_m") < closer_than_m)
    return round_trips.select("original_trip_id")


def build_geofences(landmarks: DataFrame) -> DataFrame:
    """Drop landmarks without coordinates and fill null radii with the default."""
    return landmarks.filter("longitude IS NOT NULL AND latitude IS NOT NULL").fillna(
        {"radius_m": DEFAULT_GEOFENCE_RADIUS_M}
    )


def aggregate_landmark_visits(store: Store, landmarks: DataFrame) -> DataFrame:
    """Return fix, visit, trip and taxi counts and the longest visit for each landmark's geofence.

    A visit is a run of consecutive fixes from one trip. Distances are computed once per distinct
    point, regardless of how many fixes share it.
    """
    geofences = build_geofences(landmarks)
    nearby_points = circle_join(store.points, geofences).select(
        "point_id", "landmark_id"
    )
    visit_keys = ["trip_id", "landmark_id"]
    # Partition by trip only, so the window, both aggregations and the trips join share one shuffle.
    nearby_fixes = store.attach_points(store.paths, nearby_points).repartition(
        "trip_id"
    )
    trip_stats = (
        with_run_id(nearby_fixes, visit_keys, along="idx")
        .groupBy(*visit_keys, "run")
        .agg(expr("count(*) AS fixes"))
        .groupBy(visit_keys)
        .agg(
            expr("sum(fixes) AS fixes"),
            expr("count(*) AS visits"),
            expr("max(fixes) AS most"),
        )
    )
    landmark_stats = (
        trip_stats.join(store.trips, "trip_id")
        .groupBy("landmark_id")
        .agg(
            expr("sum(fixes) AS fixes"),
            expr("sum(visits) AS visits"),
            expr("count(*) AS trips"),
            expr("count(DISTINCT taxi_id) AS taxis"),
            expr(f"(max(most) - 1) * {FIX_INTERVAL_S} AS longest_visit_s"),
        )
    )
    report = geofences.select("landmark_id").join(landmark_stats, "landmark_id", "left")
    return report.fillna(0, ["fixes", "visits", "trips", "taxis"])


def find_nearest_landmark(raw: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return each drop-off's nearest landmark and distance, or nulls if no landmark has coordinates."""
    geofences = build_geofences(landmarks)
    landmark_cols = ["landmark_id", "landmark_name"]
    drop_offs = with_endpoints(raw, min_fixes=1).selectExpr(
        "record_no", "end_lon AS longitude", "end_lat AS latitude"
    )
    if geofences.count() <= _SMALL_LANDMARK_THRESHOLD:
        matched = broadcast_nearest_join(drop_offs, geofences, *landmark_cols)
        return matched.select(
            "record_no", *(f"nearest.{name}" for name in (*landmark_cols, "distance_m"))
        )
    drop_offs = materialize(drop_offs, "drop-offs")
    nearest = nearest_join(drop_offs, "record_no", geofences, "landmark_id")
    return (
        drop_offs.join(nearest, "record_no", "left")
        .join(landmarks, "landmark_id", "left")
        .select("record_no", "landmark_id", "landmark_name", "distance_m")
    )


def profile_stands(raw: DataFrame, outlier_distance_m: float = 100) -> DataFrame:
    """Return each stand's usage, median trip start position and count of starts far from it."""
    starts = materialize(
        with_endpoints(raw.filter("origin_stand IS NOT NULL")).select(
            col("origin_stand").alias("stand_id"),
            hour(utc_time("start_epoch")).alias("hour"),
            "record_no",
            "taxi_id",
            "start_lon",
            "start_lat",
        ),
        "stand-starts",
    )
    positions = group_medians(
        starts.filter("start_lon IS NOT NULL"),
        ["stand_id"],
        {"longitude": "start_lon", "latitude": "start_lat"},
    )
    is_outlier = (
        haversine_m("longitude", "latitude", "start_lon", "start_lat")
        > outlier_distance_m
    )
    stand_keys = ["stand_id", "longitude", "latitude"]
    usage = (
        lookup_join(starts, positions, ["stand_id"], ["record_no"], "left")
        .groupBy(*stand_keys, "hour")
        .agg(count("*").alias("starts"), count_if(is_outlier).alias("far_starts"))
        .groupBy(stand_keys)
        .agg(
            expr("sum(starts) AS trips"),
            expr("max_by(hour, (starts, -hour)) AS peak_hour"),
            expr("sum(far_starts) AS far_starts"),
        )
    )
    taxi_counts = starts.groupBy("stand_id").agg(
        count_distinct("taxi_id").alias("taxis")
    )
    return usage.join(taxi_counts, "stand_id").select(
        "stand_id", "trips", "taxis", "peak_hour", "longitude", "latitude", "far_starts"
    )


def extract_pickups(raw: DataFrame) -> DataFrame:
    """Return record_no, taxi_id, and the longitude and latitude of each trip's first fix."""
    return with_endpoints(raw, min_fixes=1).selectExpr(
        "record_no", "taxi_id", "start_lon AS longitude", "start_lat AS latitude"
    )


def find_pickup_hotspots(
    raw: DataFrame,
    radius_m: float = 100,
    min_pickups: int = 5,
    min_share: float = 0.002,
) -> DataFrame:
    """Cluster pick-ups by density into hotspots of any shape, identified by their lowest record_no.

    A pick-up is a core point if at least `min_pickups`, and at least `min_share` of all pick-ups, lie
    within `radius_m`. A hotspot is a connected component of core points linked within `radius_m`.
    """
    pickups = materialize(extract_pickups(raw), "pickups")
    density_threshold = max(
        min_pickups, math.ceil(Fraction(str(min_share)) * pickups.count())
    )
    coord_cols = ["longitude", "latitude"]
    locations = pickups.groupBy(coord_cols).agg(count("*").alias("weight"))
    return (
        lookup_join(
            pickups,
            find_dense_clusters(locations, radius_m, density_threshold),
            coord_cols,
            ["record_no"],
        )
        .groupBy("cluster")
        .agg(
            expr("min(record_no) AS hotspot_id"),
            expr("count(*) AS pickups"),
            expr("count(DISTINCT taxi_id) AS taxis"),
            expr("avg(longitude) AS longitude"),
            expr("avg(latitude) AS latitude"),
        )
        .drop("cluster")
    )
