"""Spatial joins: point-in-circle (radius) joins and nearest-neighbour joins.

Points are indexed in a hierarchical 3D grid. Level 0 cubes are 256 m wide, the width grows by a
factor of four per level, and a single top-level cube contains the whole globe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    collect_list,
    explode,
    expr,
    first,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    xxhash64,
)

from cabtrace.functions.geo import (
    EARTH_RADIUS_M,
    DISTANCE_TOLERANCE_M,
    haversine_m,
    to_ecef,
)
from cabtrace.operators.skew import fits_in_broadcast, lookup_join

_MIN_CUBE_WIDTH_M = 256
_TOP_LEVEL = 9
_NUM_SALTS = 32
_AXES = ("_x", "_y", "_z")
_CUBE_WIDTH_SQL = f"shiftleft({_MIN_CUBE_WIDTH_M}, 2 * _level)"


def _with_cartesian_position(points: DataFrame) -> DataFrame:
    """Add ECEF coordinates, offset to be non-negative so the globe fits in one top-level cube."""
    position = [value + 2 * EARTH_RADIUS_M for value in to_ecef()]
    return points.withColumns(dict(zip(_AXES, position)))


def _explode_levels(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Return one row per point and `_level`, with the `_cell` id of the enclosing cube."""
    levels_array = expr(f"cast(array({', '.join(map(str, levels))}) AS array<int>)")
    cell_id = xxhash64(*[expr(f"floor({axis} / {_CUBE_WIDTH_SQL})") for axis in _AXES])
    exploded = _with_cartesian_position(points).withColumn(
        "_level", explode(levels_array)
    )
    return exploded.withColumn("_cell", cell_id).drop(*_AXES)


def _circle_level() -> Column:
    """Return the lowest level with cubes as wide as the circle, so it intersects at most eight."""
    level = f"ceil(log(4, greatest(2 * radius_m / {_MIN_CUBE_WIDTH_M}, 1)))"
    return expr(f"int(least({level}, {_TOP_LEVEL}))")


def _explode_intersecting_cubes(circles: DataFrame) -> DataFrame:
    """Return one row per circle and intersecting `_cell`, at the circle's own `_level`."""
    radius_sql = f"(least(radius_m, {2 * EARTH_RADIUS_M}D) + {DISTANCE_TOLERANCE_M}D)"
    cubes = _with_cartesian_position(circles).withColumn("_level", _circle_level())
    for axis in _AXES:
        lower, upper = (
            f"floor(({axis} {sign} {radius_sql}) / {_CUBE_WIDTH_SQL})" for sign in "-+"
        )
        cubes = cubes.withColumn(axis, expr(f"explode(sequence({lower}, {upper}))"))
    return cubes.withColumn("_cell", xxhash64(*_AXES)).drop(*_AXES)


def _join_within_radius(
    points: DataFrame, cubes: DataFrame, *extra_join_keys: str
) -> DataFrame:
    distance = haversine_m(
        "spot.longitude", "spot.latitude", "circle.longitude", "circle.latitude"
    )
    return (
        points.alias("spot")
        .join(cubes.alias("circle"), ["_level", "_cell", *extra_join_keys])
        .withColumn("distance_m", distance)
        .filter("distance_m <= circle.radius_m")
    )


def circle_join(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Join each point to every circle that contains it, and add distance_m.

    The two sides are aliased `spot` and `circle`. Both need longitude and latitude, and each circle
    has its own radius_m. Circles are indexed at the grid level that matches their size, so one
    large circle does not coarsen the search for all the others.
    """
    circles = circles.filter("radius_m >= 0")
    levels = [row[0] for row in circles.select(_circle_level()).distinct().collect()]
    indexed_points = _explode_levels(points, levels)
    cubes = _explode_intersecting_cubes(circles)
    if fits_in_broadcast(cubes):
        return _join_within_radius(indexed_points, broadcast(cubes))
    # Salt every key: one cube may hold most points, and a stream cannot be sampled to detect skew.
    salted = indexed_points.withColumn(
        "_salt", pmod(F.hash(*points.columns), lit(_NUM_SALTS))
    )
    replicated = cubes.withColumn(
        "_salt", expr(f"explode(sequence(0, {_NUM_SALTS - 1}))")
    )
    return _join_within_radius(salted, replicated, "_salt")


def broadcast_nearest_join(
    points: DataFrame, targets: DataFrame, *target_cols: str
) -> DataFrame:
    """Add a `nearest` struct with the distance_m and `target_cols` of each point's nearest target.

    `targets` must be small: it is collected into one array that every point scans, which avoids a
    shuffle. Ties are broken by the lowest value of the first of `target_cols`. The struct is null
    if there are no targets.
    """
    target_array = targets.agg(
        collect_list(struct("longitude", "latitude", *target_cols))
    ).scalar()

    def find_nearest(point: Column) -> Column:
        def with_distance(target: Column) -> Column:
            distance = haversine_m(
                point.longitude, point.latitude, target.longitude, target.latitude
            )
            return struct(
                distance.alias("distance_m"), *(target[c].alias(c) for c in target_cols)
            )

        return array_min(transform("_targets", with_distance))

    # Pass the point through a lambda so it is evaluated once rather than once per target.
    nearest = transform(array(struct("longitude", "latitude")), find_nearest)[0]
    return (
        points.withColumn("_targets", target_array)
        .withColumn("nearest", nearest)
        .drop("_targets")
    )


def nearest_join(
    points: DataFrame, point_id: str, targets: DataFrame, target_id: str
) -> DataFrame:
    """Return each `point_id` with its nearest target's `target_id` and distance_m, at any distance.

    Ties are broken by the lowest id, and the result is empty if there are no targets. One
    representative target from each enclosing cube gives an upper bound on the distance, and only
    the targets within that bound are then compared.
    """
    levels = range(_TOP_LEVEL + 1)
    coord_cols = ["longitude", "latitude"]
    targets = targets.groupBy(coord_cols).agg(F.min(target_id).alias(target_id))
    representatives = (
        _explode_levels(targets, levels)
        .groupBy("_level", "_cell")
        .agg(*[min_by(name, target_id).alias(f"_{name}") for name in coord_cols])
    )
    upper_bound = (
        F.min(haversine_m("_longitude", "_latitude", *coord_cols))
        + DISTANCE_TOLERANCE_M
    )
    indexed_points = _explode_levels(points.select(point_id, *coord_cols), levels)
    search_circles = (
        lookup_join(indexed_points, representatives, ["_level", "_cell"], [point_id])
        .groupBy(point_id)
        .agg(
            *[first(name).alias(name) for name in coord_cols],
            upper_bound.alias("radius_m"),
        )
    )
    return (
        _join_within_radius(
            _explode_levels(targets, levels),
            _explode_intersecting_cubes(search_circles),
        )
        .groupBy(point_id)
        .agg(F.min(struct("distance_m", target_id)).alias("nearest"))
        .select(point_id, f"nearest.{target_id}", "nearest.distance_m")
    )
