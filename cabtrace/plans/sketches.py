"""Approximate aggregations using sketches whose size is independent of the trip count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, hll_sketch_agg, lit, percentile_approx

from cabtrace.functions import polyline
from cabtrace.functions.fields import call_type
from cabtrace.functions.geo import cell_index
from cabtrace.functions.times import duration_s, month_label, utc_date
from cabtrace.operators.tracks import explode_record_fixes, with_track
from cabtrace.sources.scratch import materialize

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14

# The relative rank error of approximate percentiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def monthly_summaries(raw: DataFrame) -> DataFrame:
    """Compute exact trip and fix counts and mergeable point and taxi sketches per start month."""
    return (
        with_track(raw)
        .withColumn("start_month", month_label(utc_date("start_epoch")))
        .selectExpr("start_month", "taxi_id", "posexplode_outer(track) AS (idx, fix)")
        .selectExpr(
            "start_month",
            "if(coalesce(idx, 0) = 0, taxi_id, NULL) AS trip_taxi",
            "if(idx IS NULL, NULL, xxhash64(fix[0], fix[1])) AS point",
        )
        .groupBy("start_month")
        .agg(
            count("trip_taxi").alias("trips"),
            count("point").alias("fixes"),
            hll_sketch_agg("point", _LOG_REGISTERS).alias("points_sketch"),
            hll_sketch_agg("trip_taxi", _LOG_REGISTERS).alias("taxis_sketch"),
        )
    )


def estimate_counts_for_months(
    summaries: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Merge the summaries for the given 'yyyy-MM' months (default: all) into one row of counts."""
    filtered = (
        summaries
        if months is None
        else summaries.filter(col("start_month").isin(*months))
    )
    return filtered.selectExpr(
        "coalesce(sum(trips), 0) AS trips",
        "coalesce(sum(fixes), 0) AS fixes",
        "hll_sketch_estimate(hll_union_agg(points_sketch)) AS approx_points",
        "hll_sketch_estimate(hll_union_agg(taxis_sketch)) AS approx_taxis",
    )


def approx_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Return per-month counts from `monthly_summaries`, plus a grand total row labelled 'all'."""
    monthly = summaries.selectExpr(
        "start_month",
        "trips",
        "fixes",
        "hll_sketch_estimate(points_sketch) AS approx_points",
        "hll_sketch_estimate(taxis_sketch) AS approx_taxis",
    )
    return monthly.unionByName(
        estimate_counts_for_months(summaries).withColumn("start_month", lit("all"))
    )


def approx_trip_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration and route distance percentiles per call type, without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        with_track(raw, min_fixes=1)
        .select(
            call_type("origin_call", "origin_stand").alias("call_type"),
            duration_s().alias("duration_s"),
            polyline.route_m().alias("route_m"),
        )
        .groupBy("call_type")
        .agg(
            count("*").alias("trips"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("duration_s", quantiles, _QUANTILE_ACCURACY).alias(
                "duration_s"
            ),
            percentile_approx("route_m", quantiles, _QUANTILE_ACCURACY).alias(
                "route_m"
            ),
        )
        .selectExpr(
            "call_type", "trips", "inline(arrays_zip(pct, duration_s, route_m))"
        )
        .select("call_type", "pct", "trips", "duration_s", "route_m")
    )


def approx_busy_cells(
    raw: DataFrame, cells_per_degree: int = 1024, threshold_divisor: int = 1000
) -> DataFrame:
    """Find the heavy-hitter cells that contain at least `1 / threshold_divisor` of all GPS fixes.

    The geographic extent bounds the number of distinct cells per task, so plain counters are as
    compact as a sketch and the counts are exact.
    """
    counts = materialize(
        explode_record_fixes(raw, [])
        .groupBy(
            cell_index("longitude", cells_per_degree).alias("cell_x"),
            cell_index("latitude", cells_per_degree).alias("cell_y"),
        )
        .agg(count("*").alias("approx_fixes")),
        "cell-counts",
    )
    total = counts.selectExpr("sum(approx_fixes)").scalar()
    return counts.withColumn("total_fixes", total).filter(
        f"approx_fixes * {threshold_divisor} >= total_fixes"
    )
