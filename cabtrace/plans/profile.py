"""Data profiling and quality checks for a raw trip file before it is loaded."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cabtrace.functions import polyline
from cabtrace.functions.columns import digest
from cabtrace.functions.times import (
    DAY_S,
    HOUR_S,
    fix_epoch,
    is_holiday,
    utc_date,
    utc_time,
)
from cabtrace.operators.gauss import Grid, gauss_transform
from cabtrace.operators.ordered import running_max
from cabtrace.operators.relational import top_k
from cabtrace.operators.tracks import MIN_VALID_FIXES, explode_record_fixes
from cabtrace.schemas import RECORD_FIELDS


def headline_figures(raw: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the raw data."""
    return raw.withColumn("n_fixes", polyline.try_fix_count()).agg(
        expr("count(*) AS records"),
        expr("count(DISTINCT original_trip_id) AS distinct_trip_ids"),
        expr("count(DISTINCT taxi_id) AS taxis"),
        expr("try_divide(count(*), count(DISTINCT taxi_id)) AS avg_trips_per_taxi"),
        expr("count_if(missing_data) AS flagged_trips"),
        count_if(is_holiday(utc_date("start_epoch"))).alias("holiday_trips"),
        find_frequent_callers(raw)
        .selectExpr("count(*)")
        .scalar()
        .alias("frequent_callers"),
        expr("count_if(n_fixes IS NULL) AS unreadable_polylines"),
        expr(f"count_if(n_fixes < {MIN_VALID_FIXES}) AS short_trips"),
        utc_time(F.min("start_epoch")).alias("first_start"),
        utc_time(F.max("start_epoch")).alias("last_start"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts in a single scan."""
    dtypes = dict(raw.dtypes)
    stack_args = ", ".join(
        f"'{name}', {position}, '{dtypes[name]}', {name}"
        for position, name in enumerate(RECORD_FIELDS, start=1)
    )
    output_cols = ["column_name", "column_no", "data_type", "non_null_count"]
    return (
        raw.selectExpr(
            "count(*) AS records", *[f"count({f}) AS {f}" for f in RECORD_FIELDS]
        )
        .selectExpr(
            "records",
            f"stack({len(RECORD_FIELDS)}, {stack_args}) AS ({', '.join(output_cols)})",
        )
        .selectExpr(*output_cols, "records - non_null_count AS null_count")
    )


def call_type_counts(raw: DataFrame) -> DataFrame:
    """Count trips per call type as reported, broken down by which origin fields are populated."""
    return raw.groupBy("call_type").agg(
        expr("count(*) AS trips"),
        expr("count(origin_call) AS with_caller"),
        expr(
            "count_if(origin_call IS NULL AND origin_stand IS NOT NULL) AS with_stand_only"
        ),
        expr("count_if(origin_call IS NULL AND origin_stand IS NULL) AS with_neither"),
    )


def day_type_counts(raw: DataFrame) -> DataFrame:
    """Count trips per day type as reported."""
    return raw.groupBy("day_type").agg(count("*").alias("trips"))


def holiday_counts(raw: DataFrame) -> DataFrame:
    """Count trips on fixed-date holidays and other days, using the UTC date rather than day type."""
    holiday_flag = is_holiday(utc_date("start_epoch"))
    return raw.groupBy(holiday_flag.alias("is_holiday")).agg(count("*").alias("trips"))


def find_frequent_callers(raw: DataFrame, trip_threshold: int = 50) -> DataFrame:
    """Return the callers who ordered more than `trip_threshold` trips."""
    return (
        raw.filter("origin_call IS NOT NULL")
        .groupBy(col("origin_call").alias("caller_id"))
        .agg(count("*").alias("trips"))
        .filter(col("trips") > trip_threshold)
    )


def check_trip_id_uniqueness(raw: DataFrame) -> DataFrame:
    """Return the record count and the number of distinct original trip ids."""
    return raw.selectExpr(
        "count(*) AS records", "count(DISTINCT original_trip_id) AS distinct_trip_ids"
    )


def find_duplicate_trip_ids(raw: DataFrame) -> DataFrame:
    """Return duplicated trip ids. If `versions` is 1, the records are exact duplicates."""
    versions = raw.groupBy("original_trip_id", digest(RECORD_FIELDS)).agg(
        expr("count(*) AS copies"),
        expr("min(record_no) AS first_no"),
        expr("max(record_no) AS last_no"),
    )
    return (
        versions.groupBy("original_trip_id")
        .agg(
            expr("sum(copies) AS records"),
            expr("count(*) AS versions"),
            expr("min(first_no) AS first_record_no"),
            expr("max(last_no) AS last_record_no"),
        )
        .filter("records > 1")
    )


def missing_data_trips(raw: DataFrame) -> DataFrame:
    """Return the records whose terminal reported missing fixes."""
    return raw.filter("missing_data").drop("missing_data")


def first_missing_trajectory(raw: DataFrame) -> DataFrame:
    """Return the track of the first missing_data record for plotting; empty if there is no track."""
    return explode_record_fixes(
        first_records(missing_data_trips(raw), 1), ["record_no"]
    )


def first_records(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` raw records in source order."""
    return top_k(raw, ["record_no"], n)


def preview_trips(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` records with start and end times.

    Unlike in the analyses, the end time includes a 15 s interval for the last fix.
    """
    n_fixes = polyline.try_fix_count()
    return first_records(raw, n).select(
        "record_no",
        "original_trip_id",
        "call_type",
        "taxi_id",
        utc_time("start_epoch").alias("start_time"),
        utc_time(fix_epoch(idx=n_fixes)).alias("end_time"),
        n_fixes.alias("n_fixes"),
    )


def start_time_density(raw: DataFrame, grid_size: int = 200) -> DataFrame:
    """Compute the exact Gaussian kernel density of start times, per day, with Scott's bandwidth.

    Uses a few moments of each short time bucket to avoid joining individual records with the grid.
    """
    n, stddev, min_epoch, max_epoch = raw.selectExpr(
        "count(*)", "stddev_samp(start_epoch)", "min(start_epoch)", "max(start_epoch)"
    ).first()
    if min_epoch == max_epoch:
        return raw.limit(0).selectExpr(
            "0 AS grid_no", "0D AS at_epoch", "0D AS density_per_day"
        )
    bandwidth = stddev * n**-0.2
    grid_start = min_epoch - 3 * bandwidth
    grid_end = max_epoch + 3 * bandwidth
    grid = Grid(grid_start, (grid_end - grid_start) / (grid_size - 1), grid_size)
    scale_factor = DAY_S / (n * bandwidth * math.sqrt(2 * math.pi))
    return gauss_transform(raw, "start_epoch", bandwidth, grid).select(
        "grid_no",
        grid.at().alias("at_epoch"),
        (col("total") * scale_factor).alias("density_per_day"),
    )


def audit_late_records(raw: DataFrame) -> DataFrame:
    """Summarize late-arriving records per start date, relative to the latest start seen so far."""
    arrivals = raw.select("record_no", "start_epoch")
    return (
        running_max(arrivals, ["record_no"], "start_epoch", "newest")
        .withColumn("late_s", expr("newest - start_epoch"))
        .groupBy(utc_date("start_epoch").alias("start_date"))
        .agg(
            expr("count(*) AS records"),
            expr(f"count_if(late_s > {HOUR_S}) AS late_over_hour"),
            expr(f"count_if(late_s > {DAY_S}) AS late_over_day"),
            expr("max(late_s) AS max_late_s"),
        )
    )
