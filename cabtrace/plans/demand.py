"""Trip demand by calendar period, and caller retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cabtrace.functions.fields import call_type
from cabtrace.functions.times import (
    FIX_INTERVAL_S,
    LOCAL_TIMEZONE,
    is_holiday,
    month_label,
    seconds_between,
    time_band,
    time_bucket,
    utc_time,
    epoch_to_local_time,
)
from cabtrace.store import Store


def local_calendar(raw: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Derive calendar attributes from each trip's start time in `timezone`.

    The UTC offset disambiguates the repeated hour when daylight saving time ends.
    """
    return raw.withColumn(
        "local_start", epoch_to_local_time("start_epoch", timezone)
    ).select(
        "record_no",
        "local_start",
        col("local_start").cast("date").alias("local_date"),
        time_band("local_start").alias("time_band"),
        is_holiday("local_start").alias("is_holiday"),
        seconds_between(utc_time("start_epoch"), "local_start")
        .cast("int")
        .alias("utc_offset_s"),
        time_bucket("start_epoch", FIX_INTERVAL_S).alias("start_bucket"),
    )


def demand_cube(store: Store) -> DataFrame:
    """Count trips and active taxis by month, weekday (1 is Monday) and call type.

    Totals are labelled 'all'.
    """
    dimensions = {
        "start_month": month_label("start_time"),
        "start_weekday": expr("string(weekday(start_time) + 1)"),
        "call_type": call_type("caller_id", "stand_id"),
    }
    # Pre-aggregate per taxi, so that the cube expands these rows eightfold instead of every trip.
    per_taxi = (
        store.attach_origins(store.trips)
        .withColumns(dimensions)
        .groupBy(*dimensions, "taxi_id")
        .agg(expr("count(*) AS trips"), expr("count_if(missing_data) AS flagged"))
    )
    return (
        per_taxi.cube(*dimensions)
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(flagged) AS flagged_trips"),
            expr("count(DISTINCT taxi_id) AS taxis"),
        )
        .fillna("all", list(dimensions))
    )


def caller_retention(store: Store, raw: DataFrame) -> DataFrame:
    """Compute monthly cohort retention for callers across stored trips and new raw records."""
    stored_calls = store.trips.join(store.table("origin_calls"), "trip_id")
    new_calls = raw.filter("origin_call IS NOT NULL").select(
        col("origin_call").alias("caller_id"),
        utc_time("start_epoch").alias("start_time"),
    )
    # Aggregate per caller and month, so that heavy callers like switchboards don't skew the window.
    monthly_calls = (
        stored_calls.select(new_calls.columns)
        .unionByName(new_calls)
        .groupBy("caller_id", expr("trunc(date(start_time), 'month') AS month"))
        .agg(count("*").alias("calls"))
    )
    months_later = "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    cohorts = (
        monthly_calls.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("caller_id"))
        )
        .withColumns(
            {"cohort_month": month_label("cohort"), "months_later": expr(months_later)}
        )
        .groupBy("cohort_month", "months_later")
        .agg(expr("sum(calls) AS calls"), expr("count(*) AS active_callers"))
    )
    # Every caller is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_callers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_callers / cohort_size AS retention"
    )
