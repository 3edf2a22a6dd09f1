"""Route anomaly detection: score trips by deviation from typical routes to flag them for review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_distinct,
    explode_outer,
    expr,
    first,
    greatest,
    lit,
    percentile_approx,
    shiftright,
    xxhash64,
)

from cabtrace.functions import polyline
from cabtrace.functions.columns import array_sum
from cabtrace.functions.times import duration_s
from cabtrace.operators.ordered import number_rows
from cabtrace.operators.skew import find_hot_keys, lookup_join
from cabtrace.operators.tracks import (
    MIN_VALID_FIXES,
    straight_line_distance_m,
    with_track,
)
from cabtrace.sources.scratch import materialize

# Each feature is on a log scale, where the distribution of typical trips is unimodal. The smoothing
# constants keep very short trips from looking like outliers.
ANOMALY_FEATURES = {
    "rare_route": "surprise",
    "detour": "ln((route_m + 200) / (straight_m + 200))",
    "standstill": "ln((duration_s + 60) / (route_m + 200))",
    "gps_jump": "ln(longest_step_m + 100)",
}

_IQR_PER_SIGMA = 1.349
_MIN_SPREAD = 0.05


def extract_route_features(raw_df: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Extract the distances, duration and cell transitions (`moves`) of each valid trip.

    Each transition is packed into one bigint: the source cell's hash, then the target cell's hash.
    """
    transition_sql = "if(cells[i] = cell, NULL, shiftleft(bigint(hash(cells[i])), 32) + (hash(cell) >>> 1))"
    transitions_sql = f"array_compact(transform(slice(cells, 2, size(cells)), (cell, i) -> {transition_sql}))"
    return (
        with_track(raw_df, MIN_VALID_FIXES)
        .withColumns(
            {
                "steps": polyline.step_lengths_m(),
                "cells": polyline.track_cells(cells_per_degree),
            }
        )
        .select(
            "record_no",
            "taxi_id",
            xxhash64("taxi_id", "start_epoch").alias("departure"),
            duration_s().alias("duration_s"),
            straight_line_distance_m().alias("straight_m"),
            array_sum("steps").alias("route_m"),
            array_max("steps").alias("longest_step_m"),
            expr(f"array_distinct({transitions_sql}) AS moves"),
        )
    )


def _explode_moves(routes_df: DataFrame) -> DataFrame:
    """Explode to one row per `move` with its `source` cell hash, keeping trips with no transitions."""
    transitions_df = routes_df.withColumn("move", explode_outer("moves")).drop("moves")
    return transitions_df.withColumn("source", shiftright("move", 32))


@dataclass(frozen=True)
class RouteModel:
    """A Markov chain over grid cells, with counts per transition (`made`) and source cell (`left`)."""

    moves: DataFrame
    cells: DataFrame

    @classmethod
    def fit(cls, routes_df: DataFrame) -> "RouteModel":
        """Count transitions from `extract_route_features`, deduplicating by taxi and start time."""
        trip_count = count_distinct("departure").alias("made")
        counts_df = _explode_moves(routes_df).groupBy("move", "source").agg(trip_count)
        transitions_df = materialize(counts_df, "route-moves")
        return cls(
            transitions_df.drop("source"),
            transitions_df.groupBy("source").agg(F.sum("made").alias("left")),
        )

    def with_surprise(
        self, routes_df: DataFrame, learnt_from: bool = False
    ) -> DataFrame:
        """Replace `moves` with `surprise`, their mean negative log probability (0 if there are none).

        Set `learnt_from` when scoring the training data. Each trip's own transitions are then
        excluded from the counts (leave-one-out), so they do not lower its score.
        """
        self_count = int(learnt_from)
        probability_sql = f"(coalesce(made - {self_count}, 0) + 0.05) / (coalesce(left - {self_count}, 0) + 1)"
        passthrough_cols = [
            name for name in routes_df.columns if name not in ("record_no", "moves")
        ]
        transitions_df = lookup_join(
            _explode_moves(routes_df), self.moves, ["move"], ["record_no"], "left"
        )
        hot_cells = find_hot_keys(_explode_moves(routes_df), ["source"])
        return (
            lookup_join(
                transitions_df, self.cells, ["source"], ["record_no"], "left", hot_cells
            )
            .groupBy("record_no")
            .agg(
                *[first(name).alias(name) for name in passthrough_cols],
                expr(f"avg(if(source IS NULL, 0, -ln({probability_sql}))) AS surprise"),
            )
        )


def score_unusual_routes(raw_df: DataFrame, z_threshold: float = 4) -> DataFrame:
    """Return each valid trip's anomaly `score`, 1-based `unusual_rank` and main `reason`.

    Each of `ANOMALY_FEATURES` becomes a robust z-score, floored at 0. Using the median and IQR
    keeps outliers from shifting the baseline. The score is the L2 norm of the z-scores. The reason
    is the feature with the highest z-score if that exceeds `z_threshold`, and "usual" otherwise.
    """
    routes_df = materialize(extract_route_features(raw_df), "route-shapes")
    trips_df = RouteModel.fit(routes_df).with_surprise(routes_df, learnt_from=True)
    features_df = materialize(
        trips_df.withColumns({n: expr(sql) for n, sql in ANOMALY_FEATURES.items()}),
        "signs",
    )
    quartiles = features_df.select(
        [percentile_approx(n, [0.25, 0.5, 0.75]) for n in ANOMALY_FEATURES]
    ).first()

    z_scores = {}
    for name, (q1, median, q3) in zip(
        ANOMALY_FEATURES, (values or (0, 0, 0) for values in quartiles)
    ):
        robust_std = max((q3 - q1) / _IQR_PER_SIGMA, _MIN_SPREAD)
        z_scores[name] = greatest((col(name) - median) / robust_std, lit(0.0))
    score_structs_sql = ", ".join(
        f"({name} AS excess, '{name}' AS sign)" for name in ANOMALY_FEATURES
    )
    scored_df = features_df.withColumns(z_scores).selectExpr(
        "*",
        f"-sqrt({' + '.join(f'{name} * {name}' for name in ANOMALY_FEATURES)}) AS negated_score",
        f"greatest(({z_threshold}D AS excess, 'usual' AS sign), {score_structs_sql}).sign AS reason",
    )
    return number_rows(
        scored_df, ["negated_score", "record_no"], "unusual_rank"
    ).selectExpr(
        "record_no",
        "taxi_id",
        "unusual_rank",
        "abs(negated_score) AS score",
        "reason",
        *[f"{name} AS {name}_score" for name in ANOMALY_FEATURES],
    )
