"""Taxi utilisation, shift and idle time analyses.

Trips can be heavily skewed by taxi ID, so this module avoids windows over all of a taxi's trips.
Trips are either linked in blocks (`with_next_row`) or pre-aggregated into time buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    struct,
    when,
)

from cabtrace.functions.columns import rounded_ratio
from cabtrace.functions.geo import haversine_m
from cabtrace.functions.times import (
    DAY_S,
    FIX_INTERVAL_S,
    HOUR_S,
    crosses_midnight,
    duration_s,
    time_bucket,
    utc_date,
    utc_time,
)
from cabtrace.operators.ordered import with_next_row
from cabtrace.operators.relational import top_k
from cabtrace.operators.tracks import (
    MAX_STEP_M,
    straight_line_distance_m,
    with_endpoints,
)
from cabtrace.sources.scratch import materialize
from cabtrace.store import Store

ORDER_BY_IDLE_DESC = ("-avg_idle_minutes", "taxi_id")


def midnight_crossers(store: Store, zone: str = "UTC") -> DataFrame:
    """Return original IDs of trips crossing midnight in `zone`, assuming path rows 15 s apart."""
    return (
        store.trips.join(store.path_bounds(), "trip_id")
        .filter(crosses_midnight("start_time", duration_s(), zone))
        .select("original_trip_id")
    )


def compute_idle_gaps(store: Store) -> DataFrame:
    """Compute the gap in seconds between each trip's end and the same taxi's next trip.

    The gap is negative when trips overlap, and null after a trip with no path rows.
    """
    trips_with_next = with_next_row(
        store.trip_spans(),
        by=["taxi_id"],
        order=["start_epoch", "trip_id"],
        values=["trip_id", "start_epoch"],
        cut_from=store.timed_trips(),
    )
    return trips_with_next.filter("next IS NOT NULL").select(
        "trip_id",
        "taxi_id",
        col("next.trip_id").alias("next_trip_id"),
        utc_time("end_epoch").alias("end_time"),
        utc_time("next.start_epoch").alias("next_start"),
        expr("next.start_epoch - end_epoch AS gap_s"),
    )


def top_idle_taxis(store: Store, k: int = 20) -> DataFrame:
    """Return the top `k` taxis by mean non-null idle gap. `idle_periods` includes null gaps."""
    mean_minutes = rounded_ratio(F.sum("gap_s"), count("gap_s") * 60)
    idle_stats = (
        compute_idle_gaps(store)
        .groupBy("taxi_id")
        .agg(mean_minutes.alias("avg_idle_minutes"), count("*").alias("idle_periods"))
    )
    return top_k(idle_stats, ORDER_BY_IDLE_DESC, k)


def _split_trips_by_period(store: Store, period_s: int) -> DataFrame:
    """Split trips at period boundaries into rows of taxi_id, period (start), from_s and until_s."""
    periods = sequence(
        time_bucket("start_epoch", period_s),
        time_bucket(col("end_epoch") - 1, period_s),
    )
    return (
        store.trip_spans()
        .filter("end_epoch > start_epoch")
        .withColumn("period_no", explode(periods))
        .selectExpr(
            "taxi_id",
            f"period_no * {period_s} AS period",
            f"greatest(start_epoch, period_no * {period_s}) AS from_s",
            f"least(end_epoch, (period_no + 1) * {period_s}) AS until_s",
        )
    )


def compute_daily_utilisation(store: Store) -> DataFrame:
    """Compute daily and rolling seven-day occupied seconds per taxi, counting overlaps once."""
    # Pre-aggregate by start second to cap each taxi-day window partition at 86,400 rows.
    intervals = (
        _split_trips_by_period(store, DAY_S)
        .groupBy("taxi_id", "period", "from_s")
        .agg(expr("max(until_s) AS until_s"), expr("count(*) AS trips"))
    )
    preceding_window = (
        Window.partitionBy("taxi_id", "period")
        .orderBy("from_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = (
        intervals.withColumn("covered_s", F.max("until_s").over(preceding_window))
        .groupBy("taxi_id", "period")
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(greatest(until_s - greatest(from_s, covered_s), 0)) AS busy_s"),
        )
    )
    window_7d = (
        Window.partitionBy("taxi_id").orderBy("period").rangeBetween(-6 * DAY_S, 0)
    )
    return daily_totals.select(
        "taxi_id",
        utc_date("period").alias("work_date"),
        "trips",
        "busy_s",
        F.sum("busy_s").over(window_7d).alias("busy_7d_s"),
    )


def sessionize_taxi_shifts(store: Store, max_gap_s: int = 4 * HOUR_S) -> DataFrame:
    """Group each taxi's trips into shifts separated by over `max_gap_s` with no active trip."""
    # Trips that start in the same `max_gap_s` time bucket always belong to the same shift.
    buckets = (
        store.trip_spans()
        .withColumn("end_epoch", coalesce("end_epoch", "start_epoch"))
        .groupBy("taxi_id", time_bucket("start_epoch", max(max_gap_s, 1)).alias("slot"))
        .agg(
            expr("min(start_epoch) AS first_start"),
            expr("max(end_epoch) AS last_end"),
            expr("count(*) AS trips"),
            expr("sum(end_epoch - start_epoch) AS trip_s"),
        )
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("slot")
    prev_max_end = F.max("last_end").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("after_break", col("first_start") - prev_max_end > max_gap_s)
        .withColumn("shift_no", count_if("after_break").over(taxi_window) + 1)
        .groupBy("taxi_id", "shift_no")
        .agg(
            utc_time(F.min("first_start")).alias("shift_start"),
            utc_time(F.max("last_end")).alias("shift_end"),
            expr("sum(trips) AS trips"),
            expr("sum(trip_s) AS trip_s"),
        )
    )


def compute_fleet_concurrency(store: Store) -> DataFrame:
    """Compute each clock hour's active trip count, peak concurrency and earliest peak time."""
    # Pre-aggregate start and end events by second to cap each window partition at 3,600 rows.
    deltas = (
        _split_trips_by_period(store, HOUR_S)
        .selectExpr("period", "stack(2, from_s, 1, until_s, -1) AS (moment, change)")
        .filter(f"moment < period + {HOUR_S}")
        .groupBy("period", "moment")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS begun"))
    )
    concurrency = F.sum("change").over(Window.partitionBy("period").orderBy("moment"))
    return (
        deltas.withColumn("under_way", concurrency)
        .groupBy("period")
        .agg(
            expr("sum(begun) AS trips"),
            expr("max(under_way) AS peak_trips"),
            utc_time(expr("max_by(moment, (under_way, -moment))")).alias("peak_at"),
        )
        .select(
            utc_time("period").alias("hour_start"), "trips", "peak_trips", "peak_at"
        )
    )


def build_fleet_snapshots(store: Store, max_age_hours: int = 2) -> DataFrame:
    """Build hourly snapshots of each taxi's latest GPS fix, if less than `max_age_hours` old."""
    # Fix timestamps are unique within a trip, so max_by finds the latest per hour without a sort.
    latest_per_hour = (
        store.fixes()
        .groupBy("taxi_id", "trip_id", expr(f"ceil(fix_epoch / {HOUR_S}) AS next_hour"))
        .agg(
            expr("max(fix_epoch) AS fix_epoch"),
            expr("max_by(longitude, fix_epoch) AS longitude"),
            expr("max_by(latitude, fix_epoch) AS latitude"),
        )
        .withColumn("fix", struct("fix_epoch", "trip_id", "longitude", "latitude"))
    )
    snapshot_hour_expr = (
        f"explode(sequence(next_hour, next_hour + {max_age_hours - 1})) AS hour_no"
    )
    return (
        latest_per_hour.selectExpr("taxi_id", "fix", snapshot_hour_expr)
        .groupBy("taxi_id", expr(f"hour_no * {HOUR_S} AS snapshot"))
        .agg(expr("max(fix) AS fix"))
        .select(
            "taxi_id",
            utc_time("snapshot").alias("snapshot_time"),
            "fix.trip_id",
            "fix.longitude",
            "fix.latitude",
            expr("snapshot - fix.fix_epoch AS age_s"),
        )
    )


def _compute_transfers(raw: DataFrame) -> DataFrame:
    """Return non-empty trips with wait_s and transfer_m from drop-off to the taxi's next pickup."""
    sort_cols = ["start_epoch", "record_no"]
    trips = with_endpoints(raw, min_fixes=1).select(
        "taxi_id", *sort_cols, "n_fixes", "start_lon", "start_lat", "end_lon", "end_lat"
    )
    lead_cols = ["start_epoch", "start_lon", "start_lat"]
    return with_next_row(
        materialize(trips, "trip-ends"), ["taxi_id"], sort_cols, lead_cols
    ).withColumns(
        {
            "wait_s": expr("next.start_epoch - start_epoch") - duration_s(),
            "transfer_m": haversine_m(
                "end_lon", "end_lat", "next.start_lon", "next.start_lat"
            ),
        }
    )


def compute_empty_running(raw: DataFrame, max_wait_s: int = HOUR_S) -> DataFrame:
    """Sum each taxi's hired km and empty km (drop-off to next pickup within `max_wait_s`)."""
    empty_m = when(col("wait_s").between(0, max_wait_s), col("transfer_m"))
    return (
        _compute_transfers(raw)
        .withColumn("empty_m", empty_m)
        .groupBy("taxi_id")
        .agg(
            expr("count(empty_m) AS transfers"),
            expr("coalesce(sum(empty_m), 0) / 1000 AS empty_km"),
            (F.sum(straight_line_distance_m()) / 1000).alias("hired_km"),
        )
    )


def detect_shared_taxi_ids(raw: DataFrame) -> DataFrame:
    """Check each taxi ID for signs of use by multiple vehicles, which would distort idle times.

    An overlap is a trip that starts before the previous one ends; duplicate records also cause this.
    A conflict is a pickup too far from the previous pickup for one vehicle to reach in time.
    """
    distance_m = haversine_m(
        "start_lon", "start_lat", "next.start_lon", "next.start_lat"
    )
    fix_intervals = expr(f"(next.start_epoch - start_epoch) / {FIX_INTERVAL_S} + 1")
    return (
        _compute_transfers(raw)
        .withColumn("conflict", distance_m > fix_intervals * MAX_STEP_M)
        .groupBy("taxi_id")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(wait_s < 0) AS overlapping"),
            expr("count_if(conflict) AS conflicts"),
            expr("count_if(conflict) / count(*) AS conflict_share"),
        )
    )
