"""Distances, grid cells and local projections. Coordinates are in degrees, longitude first."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    floor,
    least,
    lit,
    nanvl,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    try_divide,
    when,
)

from cabtrace.functions.columns import Value, column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0

# Added to a search radius so that rounding error never excludes a grid cell just inside it.
DISTANCE_TOLERANCE_M = 0.001

# Seven decimal places give a precision of about one centimetre.
COORDINATE_DECIMALS = 7

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563


class GeoPoint(NamedTuple):
    longitude: float
    latitude: float


class BoundingBox(NamedTuple):
    """Inclusive coordinate bounds. The box crosses the antimeridian if `west` > `east`."""

    west: float
    south: float
    east: float
    north: float

    def contains(
        self, longitude: Value = "longitude", latitude: Value = "latitude"
    ) -> Column:
        """Test if a point is in the box. Plain comparisons allow Parquet predicate pushdown."""
        within_west = column(longitude) >= self.west
        within_east = column(longitude) <= self.east
        in_lon_range = (
            within_west & within_east
            if self.west <= self.east
            else within_west | within_east
        )
        return column(latitude).between(self.south, self.north) & in_lon_range


class LocalProjection(NamedTuple):
    """A city-scale equirectangular projection, in metres east and north of its origin."""

    origin: GeoPoint
    metres_per_longitude: float

    def east(self, longitude: Value) -> Column:
        return (column(longitude) - self.origin.longitude) * self.metres_per_longitude

    def north(self, latitude: Value) -> Column:
        return (column(latitude) - self.origin.latitude) * METRES_PER_DEGREE

    def longitude(self, easting: Value) -> Column:
        return column(easting) / self.metres_per_longitude + self.origin.longitude

    def latitude(self, northing: Value) -> Column:
        return column(northing) / METRES_PER_DEGREE + self.origin.latitude


WORLD_BBOX = BoundingBox(west=-180, south=-90, east=180, north=90)

# The city centre landmark, a bounding box around it, and the projection centred on it.
CITY_CENTRE = GeoPoint(-8.62911, 41.15794)
CENTRE_BBOX = BoundingBox(west=-8.63061, south=41.15694, east=-8.62761, north=41.15894)
CITY_PROJECTION = LocalProjection(CITY_CENTRE, metres_per_longitude=83_719.0)


def bbox_around(centre: GeoPoint, radius_m: float) -> BoundingBox:
    """Return a bounding box for a circle, handling the poles and the antimeridian."""
    if abs(centre.latitude) > 90:
        return BoundingBox(-math.inf, -math.inf, math.inf, math.inf)
    angle = radius_m / EARTH_RADIUS_M * 1.000001 + 1e-12
    south = centre.latitude - math.degrees(angle)
    north = centre.latitude + math.degrees(angle)
    if south <= -90 or north >= 90:
        return BoundingBox(-math.inf, south, math.inf, north)
    delta_lon = math.degrees(
        math.asin(math.sin(angle) / math.cos(math.radians(centre.latitude)))
    )
    west, east = (
        (centre.longitude + sign * delta_lon + 180) % 360 - 180 for sign in (-1, 1)
    )
    return BoundingBox(west, south, east, north)


def enclosing_bbox(boxes: Sequence[BoundingBox]) -> BoundingBox:
    """Return a bounding box that contains all of `boxes`."""
    wests, souths, easts, norths = zip(*boxes)
    if any(box.west > box.east for box in boxes):
        return BoundingBox(-math.inf, min(souths), math.inf, max(norths))
    return BoundingBox(min(wests), min(souths), max(easts), max(norths))


def _central_angle(haversine: Column) -> Column:
    """Invert the haversine. Rounding error can push the input above 1 for antipodal points."""
    return nanvl(asin(sqrt(F.abs(haversine))) * 2, lit(math.pi))


def _sin_squared(angle: Column) -> Column:
    return F.pow(sin(angle), 2)


def haversine_m(lon1: Value, lat1: Value, lon2: Value, lat2: Value) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lon1, lat1, lon2, lat2 = map(column, (lon1, lat1, lon2, lat2))
    hav_dlat, hav_dlon = (
        _sin_squared(d * math.radians(0.5)) for d in (lat2 - lat1, lon2 - lon1)
    )
    haversine = hav_dlat + cos(radians(lat1)) * cos(radians(lat2)) * hav_dlon
    return _central_angle(haversine) * EARTH_RADIUS_M


def haversine_m_numpy(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute `haversine_m` on NumPy arrays, for use inside executor tasks."""
    hav_dlat, hav_dlon = (
        np.sin(d * math.radians(0.5)) ** 2 for d in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        hav_dlat + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * hav_dlon
    )
    return np.arcsin(np.sqrt(np.fmin(np.abs(haversine), 1))) * 2 * EARTH_RADIUS_M


def geodesic_m(lon1: Value, lat1: Value, lon2: Value, lat2: Value) -> Column:
    """Return the WGS-84 geodesic distance in metres, or null for a latitude outside [-90, 90].

    Uses Lambert's closed-form formula, which needs no iteration. It is accurate to 0.001% up to
    15,000 km and to 0.5% for antipodal points.
    """
    lon1, lat1, lon2, lat2 = map(column, (lon1, lat1, lon2, lat2))
    axis_ratio = 1 - FLATTENING
    phi1, phi2 = radians(lat1), radians(lat2)
    sin1 = sin(phi1) * axis_ratio
    cos1 = cos(phi1)
    sin2 = sin(phi2) * axis_ratio
    cos2 = cos(phi2)
    beta1 = atan2(sin1, cos1)
    beta2 = atan2(sin2, cos2)
    # Subtracting the reduced latitudes (beta) directly would lose precision for nearby points.
    delta_beta = atan2(
        sin(radians(lat2 - lat1)) * axis_ratio, cos1 * cos2 + sin1 * sin2
    )

    sin_sq_mean = _sin_squared((beta1 + beta2) * 0.5)
    hav_dbeta = _sin_squared(delta_beta * 0.5)
    hav_dlon = _sin_squared(radians(lon2 - lon1) * 0.5)
    haversine = hav_dbeta + cos(beta1) * cos(beta2) * hav_dlon
    angle = _central_angle(haversine)

    def clamped_ratio(numerator: Column, denominator: Column) -> Column:
        return least(F.abs(try_divide(numerator, denominator)), lit(1.0))

    x_term = (angle - sin(angle)) * clamped_ratio(
        sin_sq_mean * (1 - hav_dbeta), 1 - haversine
    )
    y_term = (angle + sin(angle)) * clamped_ratio(
        (1 - sin_sq_mean) * hav_dbeta, haversine
    )
    distance = (angle - (x_term + y_term) * (FLATTENING / 2)) * EQUATORIAL_RADIUS_M
    return when((F.abs(lat1) <= 90) & (F.abs(lat2) <= 90), distance)


def to_ecef(
    longitude: Value = "longitude", latitude: Value = "latitude"
) -> list[Column]:
    """Convert to Earth-centred, Earth-fixed (ECEF) x, y and z in metres, on a spherical Earth.

    Two points differ on each axis by at most their distance, so a grid over these axes supports
    neighbour search anywhere, with no special case for the poles or the antimeridian.
    """
    lon = radians(column(longitude))
    lat = radians(column(latitude))
    xy_radius = cos(lat) * EARTH_RADIUS_M
    return [xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * EARTH_RADIUS_M]


def chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def as_decimal(degrees: Value, decimals: int) -> Column:
    """Cast a coordinate to decimal, returning null if it has more than three integer digits."""
    return column(degrees).try_cast(f"decimal({decimals + 3},{decimals})")


def cell_index(degrees: Value, cells_per_degree: int) -> Column:
    """Return the grid column index of a longitude, or the grid row index of a latitude."""
    return floor(column(degrees) * cells_per_degree).try_cast("int")


def cell_id(x: Value, y: Value) -> Column:
    """Pack grid indices into one 64-bit cell id; `cell_x` and `cell_y` unpack it."""
    return shiftleft(column(x).cast("bigint"), 32) + (column(y) + 2**31)


def cell_x(packed: Value) -> Column:
    return shiftright(column(packed), 32).cast("int")


def cell_y(packed: Value) -> Column:
    return (column(packed).bitwiseAND(2**32 - 1) - 2**31).cast("int")


def cell_id_at(longitude: Value, latitude: Value, cells_per_degree: int) -> Column:
    """Return the `cell_id` of the grid cell containing a point."""
    return cell_id(
        cell_index(longitude, cells_per_degree), cell_index(latitude, cells_per_degree)
    )
