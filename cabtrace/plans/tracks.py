"""Measuring and cleaning the track of each delivered trip.

A track stays on its trip's row and is worked on with array functions, so none of this shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    expr,
    get,
    size,
    transform,
    when,
)

from cabtrace.functions import polyline
from cabtrace.functions.columns import array_sum, equal_value_runs
from cabtrace.functions.geo import COORDINATE_DECIMALS, as_decimal, geodesic_m
from cabtrace.functions.times import FIX_INTERVAL_S, duration_s, fix_epoch, utc_time
from cabtrace.operators.shapes import simplified_track_indices
from cabtrace.operators.tracks import (
    MAX_STEP_M,
    explode_record_fixes,
    explode_record_steps,
    straight_line_distance_m,
    explode_track_fixes,
    filter_valid_trips,
    with_endpoints,
    with_track,
)

# A step longer than the first is a hole in the track; one longer than the second is a faulty fix.
MIN_GAP_M = 500.0
MAX_GAP_M = 20_000.0


def parse_polylines(raw: DataFrame) -> DataFrame:
    """Each record's fix count, ends and coordinate lists. An unreadable polyline has no fixes."""
    return with_track(raw).selectExpr(
        "record_no",
        "n_fixes",
        "start_lon",
        "start_lat",
        "end_lon",
        "end_lat",
        "transform(track, fix -> fix[0]) AS longitudes",
        "transform(track, fix -> fix[1]) AS latitudes",
    )


def explode_fixes(raw: DataFrame) -> DataFrame:
    """One timed row per fix."""
    fixes = explode_record_fixes(raw, ["record_no", "taxi_id", "start_epoch"])
    fix_time = utc_time(fix_epoch()).alias("fix_time")
    return fixes.select(
        "record_no", "idx", "taxi_id", fix_time, "longitude", "latitude"
    )


def quantize_coordinates(
    raw: DataFrame, decimals: int = COORDINATE_DECIMALS
) -> DataFrame:
    """Every fix with its coordinate rounded as a rebuild of the store would round it."""
    rounded = filter_valid_trips(raw, min_fixes=1).withColumn(
        "track", polyline.parse(decimals=decimals)
    )
    exact = {name: as_decimal(name, decimals) for name in ("longitude", "latitude")}
    return explode_track_fixes(rounded, ["record_no"]).withColumns(exact)


def trip_metrics(raw: DataFrame) -> DataFrame:
    """Each trip's duration, end time, straight distance and driven distance; null without fixes."""
    return with_track(raw).select(
        "record_no",
        "n_fixes",
        duration_s().alias("duration_s"),
        utc_time("start_epoch").alias("start_time"),
        utc_time(col("start_epoch") + duration_s()).alias("end_time"),
        straight_line_distance_m().alias("distance_m"),
        when(col("n_fixes") > 0, polyline.route_m()).alias("route_m"),
    )


def endpoint_geodesic(raw: DataFrame) -> DataFrame:
    """Each trip's start-to-end distance on the WGS-84 ellipsoid."""
    distance = geodesic_m("start_lon", "start_lat", "end_lon", "end_lat")
    return with_endpoints(raw).select("record_no", distance.alias("geodesic_m"))


def _with_spikes(raw: DataFrame, spike_m: float) -> DataFrame:
    """The trips with a fix, their `track`, its `steps` in metres, and its spikes' places."""
    track, steps = col("track"), col("steps")

    def spike_after(step: Column, idx: Column) -> Column:
        leaves = (step > spike_m) & (get(steps, idx + 1) > spike_m)
        returns = polyline.fix_distance_m(track[idx], track[idx + 2]) <= spike_m
        return when(leaves, when(returns, idx + 1))

    return (
        with_track(raw, min_fixes=1)
        .withColumn("steps", polyline.step_lengths_m())
        .withColumn("spike_idx", array_compact(transform(steps, spike_after)))
    )


def _remove_spikes(fixes: str = "track") -> Column:
    # Named only inside the lambda, spike_idx would be inlined there and computed for every fix.
    kept = f"filter({fixes}, (fix, idx) -> NOT array_contains(spike_idx, idx))"
    return expr(f"if(size(spike_idx) = 0, {fixes}, {kept})")


def remove_gps_spikes(raw: DataFrame, spike_m: float = MAX_STEP_M) -> DataFrame:
    """Each track without its spikes, and its length before and after.

    A spike is over `spike_m` from both neighbours, which are within `spike_m` of each other. The
    column `fixes` holds the rest, each with its original idx so that it keeps its time.
    """
    numbered = "transform(track, (fix, i) -> (i AS idx, fix[0] AS longitude, fix[1] AS latitude))"
    clean_track = when(size("spike_idx") > 0, _remove_spikes())
    return (
        _with_spikes(raw, spike_m)
        .withColumns({"raw_m": array_sum("steps"), "clean_track": clean_track})
        .select(
            "record_no",
            "n_fixes",
            "spike_idx",
            "raw_m",
            coalesce(polyline.route_m("clean_track"), "raw_m").alias("clean_m"),
            _remove_spikes(numbered).alias("fixes"),
        )
    )


def fill_trajectory_gaps(
    raw: DataFrame,
    min_hole_m: float = MIN_GAP_M,
    max_hole_m: float = MAX_GAP_M,
    spacing_m: float = 250,
) -> DataFrame:
    """Stand-in fixes, at most `spacing_m` apart, across the holes of trips that lost data."""
    step_m = col("step_m")
    return (
        explode_record_steps(raw.filter("missing_data"), ["record_no"])
        .filter((step_m > max(min_hole_m, spacing_m)) & (step_m <= max_hole_m))
        .withColumn("pieces", ceil(step_m / spacing_m).cast("int"))
        .selectExpr("*", "explode(sequence(1, pieces - 1)) AS fill_no")
        .selectExpr(
            "record_no",
            "idx AS after_idx",
            "fill_no",
            "longitude + (next_lon - longitude) * fill_no / pieces AS longitude",
            "latitude + (next_lat - latitude) * fill_no / pieces AS latitude",
        )
    )


def missing_flag_audit(raw: DataFrame) -> DataFrame:
    """Per value of missing_data: how many tracks have holes, to show if the flag can be trusted.

    Spikes are removed first, as each would look like two holes.
    """
    holes = F.filter(
        polyline.step_lengths_m(), lambda step: (step > MIN_GAP_M) & (step <= MAX_GAP_M)
    )
    return (
        _with_spikes(raw, MAX_STEP_M)
        .select("missing_data", _remove_spikes().alias("track"))
        .select("missing_data", holes.alias("holes"))
        .groupBy("missing_data")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(size(holes) > 0) AS trips_with_hole"),
            expr("sum(size(holes)) AS holes"),
            expr("max(array_max(holes)) AS longest_hole_m"),
        )
    )


def trip_stops(raw: DataFrame, slow_m: float = 15, min_steps: int = 4) -> DataFrame:
    """Where and for how long taxis stood: runs of at least `min_steps` steps under `slow_m`."""
    stops = f"""
        transform(
            filter(runs, run -> slow[run.first] AND run.last - run.first + 1 >= {min_steps}),
            run -> (
                run.first AS first_idx,
                run.last + 1 AS last_idx,
                slice(track, run.first + 1, run.last - run.first + 2) AS fixes
            )
        )"""

    def mean(coordinate: int) -> Column:
        return array_sum(transform("fixes", lambda fix: fix[coordinate])) / size(
            "fixes"
        )

    return (
        with_track(raw, min_fixes=min_steps + 1)
        .withColumn(
            "slow", transform(polyline.step_lengths_m(), lambda step: step < slow_m)
        )
        .withColumn("runs", equal_value_runs("slow"))
        .selectExpr("record_no", "start_epoch", f"inline({stops})")
        .select(
            "record_no",
            "first_idx",
            "last_idx",
            utc_time(fix_epoch(idx="first_idx")).alias("stop_start"),
            expr(f"bigint(last_idx - first_idx) * {FIX_INTERVAL_S} AS stop_s"),
            mean(0).alias("longitude"),
            mean(1).alias("latitude"),
        )
    )


def simplify_trajectories(raw: DataFrame, tolerance_m: float = 20) -> DataFrame:
    """The places of the few fixes that keep each track's shape to within `tolerance_m`."""
    return with_track(raw, min_fixes=1).select(
        "record_no",
        "n_fixes",
        simplified_track_indices("track", tolerance_m).alias("kept_idx"),
    )
