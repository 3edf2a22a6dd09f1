"""Filtered extracts from the store. Filters are pushed down to the Parquet scan before any join.

An area's points are materialized before they are joined with the paths. This gives Spark accurate
size statistics, so it can broadcast them instead of shuffling the largest table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cabtrace.functions.geo import (
    CENTRE_BBOX,
    CITY_CENTRE,
    BoundingBox,
    GeoPoint,
    bbox_around,
    haversine_m,
)
from cabtrace.functions.times import utc_time
from cabtrace.sources.scratch import materialize
from cabtrace.store import Store


def _fix_time() -> Column:
    return utc_time("fix_epoch").alias("fix_time")


def filter_fixes_in_bbox(store: Store, bbox: BoundingBox = CENTRE_BBOX) -> DataFrame:
    """Return the fixes inside a bounding box, bounds inclusive."""
    fixes = store.fixes_at(
        materialize(store.points.filter(bbox.contains()), "area-points")
    )
    return fixes.select("trip_id", "idx", "taxi_id", "longitude", "latitude")


def filter_points_in_radius(
    store: Store, centre: GeoPoint, radius_m: float
) -> DataFrame:
    """Return the points at most `radius_m` from `centre`, with their distance_m."""
    points = (
        store.points.filter(bbox_around(centre, radius_m).contains())
        .withColumn("distance_m", haversine_m(*centre, "longitude", "latitude"))
        .filter(col("distance_m") <= radius_m)
    )
    return materialize(points, "area-points")


def filter_fixes_in_radius(
    store: Store, centre: GeoPoint = CITY_CENTRE, radius_m: float = 100
) -> DataFrame:
    """Return the fixes at most `radius_m` from `centre`, with their timestamp and distance."""
    fixes = store.fixes_at(filter_points_in_radius(store, centre, radius_m))
    return fixes.select("trip_id", "idx", "taxi_id", _fix_time(), "distance_m")


def filter_trips_in_period(store: Store, start: datetime, end: datetime) -> DataFrame:
    """Return the trips that start in [`start`, `end`). Both bounds are timezone-naive."""
    lower, upper = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    return store.trips.filter(
        (col("start_time") >= lower) & (col("start_time") < upper)
    )


def filter_trips_in_id_range(store: Store, min_id: int, max_id: int) -> DataFrame:
    """Return the trips in an inclusive id range, such as one reported by `get_load_progress`."""
    return Store(store.spark, store.folder, trip_ids=(min_id, max_id)).trips


def _select_track_columns(fixes: DataFrame) -> DataFrame:
    return fixes.select(
        "trip_id", "idx", "taxi_id", _fix_time(), "longitude", "latitude"
    )


def resolve_fixes(store: Store) -> DataFrame:
    """Return all stored tracks, with one timestamped row per fix."""
    return _select_track_columns(store.fixes())


def get_fixes_for_period(store: Store, start: datetime, end: datetime) -> DataFrame:
    """Return the full tracks of trips that start in a period, including fixes after it ends."""
    trips = filter_trips_in_period(store, start, end)
    return _select_track_columns(store.fixes(trips, store.paths_of(trips)))


def get_trip_endpoints(store: Store) -> DataFrame:
    """Return each trip's path row count, minimum and maximum idx, and endpoint coordinates."""
    return (
        store.trips.select("trip_id")
        .join(store.path_ends(), "trip_id", "left")
        .fillna({"n_fixes": 0})
    )
