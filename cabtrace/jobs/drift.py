"""Detect distribution drift between a delivery and the stored history before loading it.

A terminal with a wrong clock, a new sampling rate or swapped axes produces records that pass
row-level validation. The fault only shows in their distribution, which is compared with the
history using an exact two-sample Kolmogorov-Smirnov (KS) statistic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    floor,
    lit,
    pmod,
    size,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cabtrace.functions import polyline
from cabtrace.functions.fields import call_type
from cabtrace.functions.times import DAY_S
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize, scratch_scope
from cabtrace.store import Store

# KS critical value coefficient for a 1% significance level (false positive rate).
CRITICAL_AT_1_PERCENT = 1.63

_SIDES = ("stored", "delivered")
_VALUES_PER_BLOCK = 4096


@scratch_scope()
def check_delivery_drift(
    raw: DataFrame, store: Store, out_dir: str, critical: float = CRITICAL_AT_1_PERCENT
) -> DataFrame:
    """Run a KS test on each metric, per call type and overall, and save `<out_dir>/delivery_drift`.

    The metrics are start_second (of the UTC day), n_fixes and, for trips with fixes, distance_m and
    route_m in whole metres. Metrics missing from either side are omitted. The store is not modified.
    """
    track = F.expr(
        "sort_array(collect_list((idx, array(longitude, latitude) AS at))).at AS track"
    )
    tracks = store.attach_points(store.paths).groupBy("trip_id").agg(track)
    stored = store.attach_origins(store.timed_trips()).join(tracks, "trip_id", "left")
    delivered = raw.withColumn("track", polyline.parse(polyline.empty_if_malformed()))
    metrics = _compute_trip_metrics(
        stored, call_type("caller_id", "stand_id"), "stored"
    ).union(
        _compute_trip_metrics(
            delivered, call_type("origin_call", "origin_stand"), "delivered"
        )
    )
    counts = [count_if(col("side") == side).alias(side) for side in _SIDES]
    counts_by_type = metrics.groupBy("call_type", "measure", "value").agg(*counts)
    rollup_key = F.expr("explode(array(call_type, 'all'))")
    histograms = (
        materialize(counts_by_type, "histograms")
        .dropna()
        .withColumn("call_type", rollup_key)
    )
    threshold = critical * F.expr("sqrt(1 / stored_trips + 1 / delivered_trips)")
    report = compare_histograms(histograms, ["call_type", "measure"])
    return save_result(
        report.withColumn("drifted", col("ks") > threshold), out_dir, "delivery_drift"
    )


def compare_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the KS statistic `ks` and each side's trip count and mean for every group.

    `histograms` holds both sides' counts at each integer `value`. Cumulative counts are computed
    within blocks of values, so the window over a whole group only processes block totals.
    """
    with_block = histograms.withColumn("block", floor(col("value") / _VALUES_PER_BLOCK))
    group_window = Window.partitionBy(*keys)
    block_window = Window.partitionBy(*keys, "block").orderBy("value")
    block_totals = with_block.groupBy(*keys, "block").agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    running_totals = {
        side: F.sum(side).over(group_window.orderBy("block")) for side in _SIDES
    }
    offsets = block_totals.select(
        *keys,
        "block",
        *(
            (running_totals[side] - col(side)).alias(f"{side}_before")
            for side in _SIDES
        ),
        *(F.sum(side).over(group_window).alias(f"{side}_trips") for side in _SIDES),
    )
    stored_cdf, delivered_cdf = (
        try_divide(
            col(f"{side}_before") + F.sum(side).over(block_window), f"{side}_trips"
        )
        for side in _SIDES
    )
    return (
        with_block.join(
            offsets.filter("stored_trips > 0 AND delivered_trips > 0"), [*keys, "block"]
        )
        .withColumn("gap", F.abs(stored_cdf - delivered_cdf))
        .groupBy(*keys, "stored_trips", "delivered_trips")
        .agg(
            *(
                F.expr(f"sum(double(value) * {s}) / {s}_trips AS {s}_mean")
                for s in _SIDES
            ),
            F.max("gap").alias("ks"),
        )
    )


def _compute_trip_metrics(trips: DataFrame, kind: Column, side: str) -> DataFrame:
    """Return one row per trip and metric, with a null value where the metric is undefined.

    `trips` must have `start_epoch` and `track` columns.
    """
    first_fix, last_fix = (try_element_at("track", lit(index)) for index in (1, -1))
    metrics = {
        "start_second": pmod("start_epoch", lit(DAY_S)),
        "n_fixes": zeroifnull(array_size("track")),
        "distance_m": F.round(polyline.fix_distance_m(first_fix, last_fix)),
        "route_m": when(size("track") > 0, F.round(polyline.route_m())),
    }
    metric_cols = [expr.cast("bigint").alias(name) for name, expr in metrics.items()]
    trip_metrics = trips.select(
        lit(side).alias("side"), kind.alias("call_type"), *metric_cols
    )
    return trip_metrics.unpivot(
        ["side", "call_type"], list(metrics), "measure", "value"
    )
