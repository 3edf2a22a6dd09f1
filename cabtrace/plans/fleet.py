"""Fleet size and taxi usage metrics computed from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, zeroifnull

from cabtrace.functions.columns import rounded_ratio
from cabtrace.functions.fields import CALL_TYPE_NAMES, call_type
from cabtrace.functions.times import (
    HOUR_S,
    band_counts,
    band_percentages,
    crosses_midnight,
    duration_s,
    utc_to_local_time,
)
from cabtrace.operators.relational import top_k, first_per_group
from cabtrace.operators.tracks import MIN_VALID_FIXES, straight_line_distance_m
from cabtrace.store import Store

ORDER_BY_TRIPS_DESC = ("-trips", "taxi_id")


def dataset_counts(store: Store) -> DataFrame:
    """Count trips, taxis and points. Points are distinct coordinates, not fixes."""
    counts = store.trips.selectExpr(
        "count(*) AS trips", "count(DISTINCT taxi_id) AS taxis"
    )
    return counts.withColumn("points", store.points.selectExpr("count(*)").scalar())


def avg_trips_per_taxi(store: Store) -> DataFrame:
    """Return the mean trip count per taxi, rounded to 2 decimals, or null if there are no trips."""
    mean = rounded_ratio(F.count("*"), count_distinct("taxi_id"))
    return store.trips.agg(mean.alias("avg_trips"))


def busiest_taxis(trips: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` taxis by row count in stored or raw `trips`, breaking ties by lowest id."""
    return top_k(
        trips.groupBy("taxi_id").agg(F.count("*").alias("trips")),
        ORDER_BY_TRIPS_DESC,
        k,
    )


def top_taxis(store: Store, k: int = 20) -> DataFrame:
    """Return the `k` taxis with the most stored trips."""
    return busiest_taxis(store.trips, k)


def top_call_type(store: Store) -> DataFrame:
    """Return each taxi's most frequent call type and its trip count, breaking ties alphabetically."""
    counts = (
        store.attach_origins(store.trips)
        .groupBy("taxi_id", call_type("caller_id", "stand_id").alias("call_type"))
        .agg(F.count("*").alias("call_count"))
    )
    return first_per_group(counts, ["taxi_id"], ["-call_count", "call_type"])


def call_type_profile(store: Store, zone: str = "UTC") -> DataFrame:
    """Return each call type's mean minutes, mean straight-line km and percent of starts per band."""
    return (
        store.attach_origins(store.measured_trips())
        .groupBy(call_type("caller_id", "stand_id", CALL_TYPE_NAMES).alias("call_type"))
        .agg(
            rounded_ratio(F.sum("duration_s"), F.count("*") * 60).alias("avg_minutes"),
            expr("round(avg(distance_m) / 1000, 2) AS avg_km"),
            *band_percentages(utc_to_local_time("start_time", zone)),
        )
    )


def taxi_totals(store: Store) -> DataFrame:
    """Return each taxi's total hours and kilometres, rounded to 2 decimals.

    Distance is the straight line between a trip's endpoints, so a round trip adds almost nothing.
    See `plans.tracks.trip_metrics` for the driven distance.
    """
    return (
        store.measured_trips()
        .groupBy("taxi_id")
        .agg(
            rounded_ratio(F.sum("duration_s"), HOUR_S).alias("total_hours"),
            expr("round(sum(distance_m) / 1000, 2) AS total_km"),
        )
    )


def count_points_per_trip(store: Store) -> DataFrame:
    """Count the path rows of each trip, returning 0 for trips with none."""
    return store.trips.join(store.path_bounds(), "trip_id", "left").selectExpr(
        "trip_id", "coalesce(n_fixes, 0) AS n_fixes"
    )


def invalid_trip_count(store: Store, min_fixes: int = MIN_VALID_FIXES) -> DataFrame:
    """Count trips with fewer than `min_fixes` path rows, including empty trips."""
    is_too_short = col("n_fixes") < min_fixes
    return count_points_per_trip(store).agg(
        count_if(is_too_short).alias("invalid_trips")
    )


def compute_time_band_shares(
    store: Store, group_col: str = "taxi_id", zone: str = "UTC"
) -> DataFrame:
    """Return the distribution of trips over the day's six-hour bands, grouped by `group_col`."""
    shares = band_percentages(utc_to_local_time("start_time", zone))
    return store.trips.groupBy(group_col).agg(F.count("*").alias("trips"), *shares)


def daily_fleet_report(store: Store, zone: str = "UTC") -> DataFrame:
    """Aggregate trips, taxis, starts per band, duration and distance by start date and call type.

    Dates are local to `zone`, and all trips are included. A trip without path rows has zero
    duration, and one with an unknown endpoint adds no distance.
    """
    trips = store.attach_origins(store.trips).join(store.path_ends(), "trip_id", "left")
    local_start = utc_to_local_time("start_time", zone)
    trip_s = zeroifnull(duration_s())
    return trips.groupBy(
        local_start.cast("date").alias("local_date"),
        call_type("caller_id", "stand_id", CALL_TYPE_NAMES).alias("call_type"),
    ).agg(
        F.count("*").alias("trips"),
        count_distinct("taxi_id").alias("taxis"),
        *(
            count.alias(f"starts_{band}")
            for band, count in band_counts(local_start).items()
        ),
        F.sum(trip_s).alias("trip_s"),
        count_if(crosses_midnight("start_time", trip_s, zone)).alias(
            "midnight_crossers"
        ),
        (zeroifnull(F.sum(straight_line_distance_m())) / 1000).alias("total_km"),
    )
