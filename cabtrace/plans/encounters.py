"""Detect encounters between taxis using proximity joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    sequence,
)

from cabtrace.functions.geo import haversine_m
from cabtrace.functions.times import (
    DAY_S,
    FIX_INTERVAL_S,
    epoch_seconds,
    fix_epoch,
    time_bucket,
    utc_date,
    utc_time,
)
from cabtrace.operators.components import connected_components
from cabtrace.operators.proximity import (
    Axis,
    grid_join,
    order_pair_sides,
    proximity_join,
)
from cabtrace.operators.relational import with_run_id
from cabtrace.operators.skew import lookup_join
from cabtrace.sources.scratch import materialize
from cabtrace.store import Store

MEETING_RADIUS_M = 5.0
MEETING_WITHIN_S = 5


def _distinct_taxi_pairs(pairs: DataFrame, *extra_cols: Column) -> DataFrame:
    taxi_cols = ("a.taxi_id", "b.taxi_id")
    lower_id = least(*taxi_cols).alias("taxi_a")
    higher_id = greatest(*taxi_cols).alias("taxi_b")
    return pairs.select(*extra_cols, lower_id, higher_id).distinct()


def close_pairs_by_start(
    store: Store, bucket_s: int = 15, radius_deg: float = 5 / 111_000
) -> DataFrame:
    """Return taxi pairs whose trips start in the same time bucket and pass within `radius_deg`.

    This is a fast approximation: it ignores fix timestamps and uses Euclidean distance in degrees.
    Use `taxi_encounters` to find taxis that were in the same place at the same time.
    """
    trips = store.trips.withColumn(
        "bucket", time_bucket(epoch_seconds("start_time"), bucket_s)
    )
    multi_taxi_buckets = (
        trips.groupBy("bucket")
        .agg(expr("min(taxi_id) < max(taxi_id) AS mixed"))
        .filter("mixed")
    )
    # Buckets with only one taxi cannot produce a pair, so drop their trips before joining tracks.
    candidates = lookup_join(
        trips, multi_taxi_buckets, ["bucket"], ["trip_id"], "left_semi"
    )
    fixes = store.fixes(candidates).select("bucket", "taxi_id", "longitude", "latitude")
    fixes = materialize(fixes.distinct(), "bucket-fixes")

    padded_radius = radius_deg * 1.000001 + 1e-12
    axes = [Axis(col(name), padded_radius) for name in ("longitude", "latitude")]
    distance = expr(
        "sqrt(pow(a.longitude - b.longitude, 2) + pow(a.latitude - b.latitude, 2))"
    )
    join_condition = expr("a.bucket = b.bucket AND a.taxi_id < b.taxi_id") & (
        distance <= radius_deg
    )
    return _distinct_taxi_pairs(
        grid_join(fixes, [*axes, Axis(col("bucket"), 0)], join_condition)
    )


def stays(store: Store) -> DataFrame:
    """Collapse each trip's consecutive fixes at the same point into one row for `proximity_join`."""
    run_keys = ["trip_id", "point_id"]
    # Partition by trip only, so the window, aggregation and join with trips share one partitioning.
    runs = (
        with_run_id(store.paths_by_trip(), run_keys, along="idx")
        .groupBy(*run_keys, "run")
        .agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"))
    )
    return store.attach_points(runs.join(store.timed_trips(), "trip_id")).select(
        "trip_id",
        "taxi_id",
        "longitude",
        "latitude",
        fix_epoch(idx="first_idx").alias("first_epoch"),
        fix_epoch(idx="last_idx").alias("last_epoch"),
    )


def _find_meetings(store: Store, radius_m: float, within_s: int) -> DataFrame:
    return proximity_join(materialize(stays(store), "stays"), radius_m, within_s)


def aggregate_by_trip_pair(matches: DataFrame) -> DataFrame:
    """Aggregate `proximity_join` output by trip pair, with the lower id as trip_a.

    `meetings` counts the matching pairs of fixes, first_met and last_met are the earliest and latest
    timestamps of those fixes, and closest_m is the minimum distance.
    """
    trip_cols = [col(f"{side}.trip_id").alias(f"trip_{side}") for side in "ab"]
    taxi_cols = [col(f"{side}.taxi_id").alias(f"taxi_{side}") for side in "ab"]
    return (
        order_pair_sides(matches, "trip_id")
        .groupBy(*trip_cols, *taxi_cols)
        .agg(
            F.sum("meetings").alias("meetings"),
            utc_time(F.min(least("a.first_epoch", "b.first_epoch"))).alias("first_met"),
            utc_time(F.max(greatest("a.last_epoch", "b.last_epoch"))).alias("last_met"),
            F.min("distance_m").alias("closest_m"),
        )
    )


def trip_encounters(
    store: Store, radius_m: float = MEETING_RADIUS_M, within_s: int = MEETING_WITHIN_S
) -> DataFrame:
    """Return the trip-level detail for `taxi_encounters`; see `aggregate_by_trip_pair`."""
    return aggregate_by_trip_pair(_find_meetings(store, radius_m, within_s))


def taxi_encounters(
    store: Store, radius_m: float = MEETING_RADIUS_M, within_s: int = MEETING_WITHIN_S
) -> DataFrame:
    """Return taxi pairs that have fixes at most `radius_m` and `within_s` seconds apart."""
    return _distinct_taxi_pairs(_find_meetings(store, radius_m, within_s))


def encounter_groups(
    store: Store, radius_m: float = MEETING_RADIUS_M, within_s: int = MEETING_WITHIN_S
) -> DataFrame:
    """Return the partner count and connected component of each taxi in a day's encounter graph."""
    epoch_bounds = [
        least(f"a.{bound}_epoch", f"b.{bound}_epoch") for bound in ("first", "last")
    ]
    day = explode(sequence(*(time_bucket(bound, DAY_S) for bound in epoch_bounds)))
    edges = _distinct_taxi_pairs(_find_meetings(store, radius_m, within_s), day).toDF(
        "day", "a", "b"
    )
    edges = materialize(edges, "daily-meetings")
    partner_counts = (
        edges.selectExpr("day", "explode(array(a, b)) AS node")
        .groupBy("day", "node")
        .agg(count("*").alias("partners"))
    )
    components = connected_components(edges, within=["day"])
    group_keys = ["day", "component"]
    groups = components.groupBy(group_keys).agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return (
        lookup_join(components, groups, group_keys, ["node"])
        .join(partner_counts, ["day", "node"])
        .select(
            utc_date(col("day") * DAY_S).alias("meet_date"),
            col("node").alias("taxi_id"),
            "group_id",
            "group_size",
            "partners",
        )
    )


def convoy_trips(
    store: Store,
    radius_m: float = 30,
    within_s: int = 15,
    min_fixes: int = 8,
    min_distance_m: float = 500,
) -> DataFrame:
    """Find segments where two taxis drove together, as idx bounds in the trip with the lower id.

    Every fix in a segment has a fix of the other trip within `radius_m` and `within_s`. The segment's
    endpoints must be at least `min_distance_m` apart. That threshold must be positive, and excludes
    taxis that only queue together.
    """
    matches = order_pair_sides(
        _find_meetings(store, radius_m, within_s), "trip_id"
    ).selectExpr("a.*", "b.trip_id AS trip_b", "b.taxi_id AS taxi_b")
    pair_window = Window.partitionBy("trip_id", "trip_b").orderBy("first_epoch")
    previous_max_epoch = F.max("last_epoch").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = (min_by(axis, "first_epoch") for axis in ("longitude", "latitude"))
    end = (max_by(axis, "last_epoch") for axis in ("longitude", "latitude"))
    segments = (
        matches.withColumn(
            "after_break", col("first_epoch") > previous_max_epoch + FIX_INTERVAL_S
        )
        .withColumn("stretch", count_if("after_break").over(pair_window))
        .groupBy("trip_id", "trip_b", "taxi_b", "stretch")
        .agg(
            F.min("first_epoch").alias("first"),
            F.max("last_epoch").alias("last"),
            haversine_m(*start, *end).alias("distance_m"),
        )
        .filter(expr("last - first") >= (min_fixes - 1) * FIX_INTERVAL_S)
        .filter(col("distance_m") >= min_distance_m)
    )
    return segments.join(store.timed_trips(), "trip_id").selectExpr(
        "trip_id AS trip_a",
        "trip_b",
        f"int((first - start_epoch) DIV {FIX_INTERVAL_S}) AS first_idx",
        f"int((last - start_epoch) DIV {FIX_INTERVAL_S}) AS last_idx",
        "taxi_id AS taxi_a",
        "taxi_b",
    )
