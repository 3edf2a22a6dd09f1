"""Trip-, fix- and step-level views of raw records. Only `get_latest_trips` shuffles.

Functions take `min_fixes` rather than leaving the filter to the caller: Spark would push such a
filter below the parsing step and parse every polyline twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from cabtrace.functions import polyline
from cabtrace.functions.geo import haversine_m
from cabtrace.operators.relational import first_per_group

# Trips with fewer fixes have too little data to determine a route.
MIN_VALID_FIXES = 3

# Maximum plausible distance between consecutive fixes, equivalent to 180 km/h.
MAX_STEP_M = 750.0


def filter_valid_trips(raw: DataFrame, min_fixes: int = MIN_VALID_FIXES) -> DataFrame:
    """Keep records whose polyline is well formed and has at least `min_fixes` fixes."""
    return raw.filter((polyline.fix_count() >= min_fixes) & polyline.is_well_formed())


def with_fix_count(raw: DataFrame, min_fixes: int = 0) -> DataFrame:
    """Add `n_fixes` and keep records with at least `min_fixes` fixes.

    A null or malformed polyline counts as zero fixes and becomes '[]' if its record is kept.
    """
    if min_fixes > 0:
        well_formed = filter_valid_trips(raw, min_fixes)
    else:
        well_formed = raw.withColumn("polyline", polyline.empty_if_malformed())
    return well_formed.withColumn("n_fixes", polyline.fix_count())


def endpoint_columns() -> dict[str, Column]:
    """Return the polyline's endpoint columns by name. Values are undefined if it is malformed."""
    names = ("start_lon", "start_lat", "end_lon", "end_lat")
    return dict(zip(names, (*polyline.first_fix(), *polyline.last_fix()), strict=True))


def with_endpoints(raw: DataFrame, min_fixes: int = 0) -> DataFrame:
    """Apply `with_fix_count` and add start_lon, start_lat, end_lon, end_lat (null if no fixes)."""
    return with_fix_count(raw, min_fixes).withColumns(endpoint_columns())


def get_latest_trips(raw: DataFrame, min_fixes: int = MIN_VALID_FIXES) -> DataFrame:
    """Return the latest record for each original trip id, if it has at least `min_fixes` fixes.

    The result has the `with_endpoints` columns except the polyline. Only each task's latest record
    per id is shuffled, without its track.
    """
    trips = with_endpoints(raw).drop("polyline")
    latest = first_per_group(trips, ["original_trip_id"], ["-record_no"])
    return latest.filter(col("n_fixes") >= min_fixes)


def with_track(raw: DataFrame, min_fixes: int = 0) -> DataFrame:
    """Apply `with_endpoints` and add the parsed `track`."""
    return with_endpoints(raw, min_fixes).withColumn("track", polyline.parse())


def straight_line_distance_m() -> Column:
    """Return the distance from a trip's first fix to its last. Requires the endpoint columns."""
    return haversine_m("start_lon", "start_lat", "end_lon", "end_lat")


def explode_track_fixes(trips: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode `track` into one row per fix, with `keep_cols`, idx, longitude and latitude."""
    return trips.selectExpr(
        *keep_cols, "posexplode(coalesce(track, array())) AS (idx, fix)"
    ).selectExpr(*keep_cols, "idx", "fix[0] AS longitude", "fix[1] AS latitude")


def explode_record_fixes(raw: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse the well-formed polylines of raw records and apply `explode_track_fixes`."""
    well_formed = raw.filter(polyline.is_well_formed())
    return explode_track_fixes(
        well_formed.withColumn("track", polyline.parse()), keep_cols
    )


def explode_record_steps(raw: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode raw records into one row per pair of consecutive fixes.

    Each row has `keep_cols`, the earlier fix's idx, longitude and latitude, the later fix's
    next_lon and next_lat, and the distance step_m between them.
    """
    steps = arrays_zip(
        expr("slice(track, 1, size(track) - 1)").alias("fix"),
        expr("slice(track, 2, size(track))").alias("next"),
    )
    return (
        filter_valid_trips(raw, min_fixes=2)
        .withColumn("track", polyline.parse())
        .select(*keep_cols, posexplode(steps).alias("idx", "step"))
        .selectExpr(
            *keep_cols,
            "idx",
            "step.fix[0] AS longitude",
            "step.fix[1] AS latitude",
            "step.next[0] AS next_lon",
            "step.next[1] AS next_lat",
        )
        .withColumn(
            "step_m", haversine_m("longitude", "latitude", "next_lon", "next_lat")
        )
    )
