"""Linear regression models for trip destination and duration, using engineered features.

Models are fitted with weighted normal equations, which take one scan per fit regardless of the
number of trips. A fitted model is a small set of coefficients, applied as a column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    hypot,
    least,
    lit,
    log,
    struct,
    transform,
    weekday,
)

from cabtrace.functions import polyline
from cabtrace.functions.geo import CITY_PROJECTION, LocalProjection
from cabtrace.functions.times import DAY_S, FIX_INTERVAL_S, duration_s, utc_time
from cabtrace.operators.tracks import MIN_VALID_FIXES, with_endpoints
from cabtrace.sources.scratch import materialize

_AXES = ("east", "north")

# Coordinates beyond this distance are treated as GPS errors.
_MAX_COORDINATE_M = 1_000_000


def _fit_coefficients(training_df: DataFrame) -> tuple[float, ...]:
    """Fit regression coefficients on rows with a `features` array, a `label` and a `weight`."""
    # A small ridge penalty keeps the equations solvable when features are constant or collinear.
    regression = LinearRegression(
        weightCol="weight",
        solver="normal",
        fitIntercept=False,
        regParam=1e-6,
        standardization=False,
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return tuple(model.coefficients.toArray().tolist())


def _clamp_to_map(coordinate_m: Column) -> Column:
    return greatest(
        least(coordinate_m, lit(_MAX_COORDINATE_M)), lit(-_MAX_COORDINATE_M)
    )


def _weighted_sum(coefficients: Sequence[float], features: Sequence[str]) -> Column:
    return expr(
        " + ".join(["0D", *(f"{c!r}D * ({f})" for c, f in zip(coefficients, features))])
    )


@dataclass(frozen=True)
class DestinationModel:
    """Predicts a trip's destination from position and movement in its first `SEEN_FIXES` fixes."""

    coefficients: tuple[float, ...] = ()
    plane: LocalProjection = CITY_PROJECTION

    SEEN_FIXES = 12
    MIN_FIXES = 16

    # Displacement vectors to the last observed fix, as (start fix index, max length in metres).
    # None is the map origin. Clipping limits GPS outliers; a short limit keeps only the direction.
    _VECTORS = ((None, 15_000), (0, 2_000), (5, 1_200), (8, 600), (0, 100), (9, 50))
    _REFITS = 3

    @classmethod
    def fit(
        cls, raw_df: DataFrame, projection: LocalProjection = CITY_PROJECTION
    ) -> "DestinationModel":
        """Fit on trips with at least `MIN_FIXES` fixes. With none, predict the last observed fix.

        Uses iteratively reweighted least squares: weighting each trip by the inverse of its previous
        error minimises absolute error rather than squared error, which outliers would dominate.
        """
        model = cls(plane=projection)
        trips_df = model._with_features(with_endpoints(raw_df, cls.MIN_FIXES)).select(
            "east_features",
            "north_features",
            (projection.east("end_lon") - col("east")).alias("east_to_go"),
            (projection.north("end_lat") - col("north")).alias("north_to_go"),
        )
        is_in_bounds = f"hypot(east_to_go, north_to_go) < {_MAX_COORDINATE_M}"
        trips_df = materialize(trips_df, "destination-examples").filter(is_in_bounds)
        if trips_df.isEmpty():
            return model
        stacked_axes = expr(
            "stack(2, east_features, east_to_go, north_features, north_to_go)"
        )
        for _ in range(cls._REFITS):
            error = hypot(
                *[model._to_go(axis) - col(f"{axis}_to_go") for axis in _AXES]
            )
            weight = 1_000 / (error + 100)
            training_df = trips_df.select(
                stacked_axes.alias("features", "label"), weight.alias("weight")
            )
            model = cls(_fit_coefficients(training_df), projection)
        return model

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add pred_lon and pred_lat. Requires a parseable polyline of at least `SEEN_FIXES` fixes."""
        return self._with_features(trips_df).select(
            *trips_df.columns,
            self.plane.longitude(col("east") + self._to_go("east")).alias("pred_lon"),
            self.plane.latitude(col("north") + self._to_go("north")).alias("pred_lat"),
        )

    def _to_go(self, axis: str) -> Column:
        features = [f"{axis}_features[{n}]" for n in range(len(self.coefficients))]
        return _weighted_sum(self.coefficients, features)

    def _with_features(self, trips_df: DataFrame) -> DataFrame:
        """Add the last observed position and a feature array per axis. The axes share coefficients."""
        observed_fixes = transform(
            polyline.parse(polyline.take_fixes(self.SEEN_FIXES)),
            lambda fix: struct(
                _clamp_to_map(self.plane.east(fix[0])).alias("east"),
                _clamp_to_map(self.plane.north(fix[1])).alias("north"),
            ),
        )

        def build_component_sql(
            axis: str, fix_index: int | None, max_length_m: int
        ) -> str:
            displacement = {
                a: a if fix_index is None else f"({a} - seen[{fix_index}].{a})"
                for a in _AXES
            }
            length = f"hypot({displacement['east']}, {displacement['north']})"
            return f"{displacement[axis]} / greatest({length}, {max_length_m})"

        def build_features_sql(axis: str) -> str:
            position, *displacements = (
                build_component_sql(axis, *vector) for vector in self._VECTORS
            )
            # City extent differs by axis, so each has its own intercept and position coefficient.
            axis_terms = ["1D", position]
            padding = ["0D", "0D"]
            axis_features = (
                axis_terms + padding if axis == "east" else padding + axis_terms
            )
            return (
                f"array({', '.join(axis_features + displacements)}) AS {axis}_features"
            )

        last_fix = f"seen[{self.SEEN_FIXES - 1}]"
        return (
            trips_df.withColumn("seen", observed_fixes)
            .selectExpr("*", f"{last_fix}.east AS east", f"{last_fix}.north AS north")
            .selectExpr("*", build_features_sql("east"), build_features_sql("north"))
        )


@dataclass(frozen=True)
class DurationModel:
    """Predicts a trip's duration from its endpoints, start hour and day of week."""

    coefficients: tuple[float, ...] = ()
    plane: LocalProjection = CITY_PROJECTION

    _TYPICAL_S = 400
    _FEATURES = (
        "1D",
        "blocks",
        "blocks * blocks",
        "straight",
        "double(circular)",
        "double(weekend)",
        *(f"double(hour = {hour})" for hour in range(1, 24)),
    )

    @classmethod
    def fit(
        cls, raw_df: DataFrame, projection: LocalProjection = CITY_PROJECTION
    ) -> "DurationModel":
        """Fit on valid trips, using log duration so taximeters left running do not dominate the fit."""
        model = cls(plane=projection)
        training_df = model._with_features(
            with_endpoints(raw_df, MIN_VALID_FIXES)
        ).select(
            expr(f"array({', '.join(cls._FEATURES)}) AS features"),
            log(duration_s() / cls._TYPICAL_S).alias("label"),
            lit(1.0).alias("weight"),
        )
        training_df = materialize(training_df, "duration-examples")
        return (
            model
            if training_df.isEmpty()
            else cls(_fit_coefficients(training_df), projection)
        )

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add predicted_s, clamped between one fix interval and one day. Requires both endpoints."""
        predicted_s = (
            exp(_weighted_sum(self.coefficients, self._FEATURES)) * self._TYPICAL_S
        )
        clamped_s = least(greatest(predicted_s, lit(FIX_INTERVAL_S)), lit(DAY_S))
        return self._with_features(trips_df).select(
            *trips_df.columns, clamped_s.alias("predicted_s")
        )

    def _with_features(self, trips_df: DataFrame) -> DataFrame:
        delta_east = self.plane.east("end_lon") - self.plane.east("start_lon")
        delta_north = self.plane.north("end_lat") - self.plane.north("start_lat")
        start_time = utc_time("start_epoch")

        def log_km(distance_m: Column) -> Column:
            return log(least(distance_m, lit(50_000.0)) / 1_000 + 0.1)

        return trips_df.withColumns(
            {
                "blocks": log_km(F.abs(delta_east) + F.abs(delta_north)),
                "straight": log_km(hypot(delta_east, delta_north)),
                "circular": hypot(delta_east, delta_north) < 100,
                "hour": F.hour(start_time),
                "weekend": weekday(start_time) >= 5,
            }
        )
