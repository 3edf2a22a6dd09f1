"""K-means clustering of pickup locations into dispatch zones."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, hypot

from cabtrace.functions.geo import CITY_PROJECTION, LocalProjection
from cabtrace.operators.relational import top_k
from cabtrace.sources.tables import side_by_side

# Width of the grid cells used to pre-aggregate pickups for clustering; much smaller than any zone.
_CELL_M = 50

# Fixed because MLlib's centroid initialisation depends on the partitioning.
_TRAINING_PARTITIONS = 8

# A single run can converge to a poor local optimum.
_K_MEANS_RUNS = 3


@dataclass(frozen=True)
class ZoneModel:
    """Zone centres in metres east and north on `plane`. A zone's number is its index in `centres`."""

    centres: tuple[tuple[float, float], ...]
    plane: LocalProjection = CITY_PROJECTION

    @classmethod
    def fit(
        cls,
        pickups_df: DataFrame,
        n_zones: int = 16,
        projection: LocalProjection = CITY_PROJECTION,
    ) -> "ZoneModel":
        """Fit `n_zones` centres, or fewer if there are not enough distinct pickup locations.

        K-means runs on weighted cells, so its input is bounded by map area rather than trip count.
        Cells are summed exactly and sorted, making the result independent of input partitioning.
        """
        mean_position = array_to_vector(
            array(_exact_mean("east"), _exact_mean("north"))
        )
        cells_df = (
            _project_to_plane(pickups_df, projection)
            .selectExpr(
                "*", f"floor(east / {_CELL_M}) AS x", f"floor(north / {_CELL_M}) AS y"
            )
            .groupBy("x", "y")
            .agg(count("*").alias("weight"), mean_position.alias("features"))
            .repartition(_TRAINING_PARTITIONS, "x", "y")
            .sortWithinPartitions("x", "y")
            .persist()
        )
        try:
            if n_zones > 1 and cells_df.count() > n_zones:
                centres = _fit_k_means_centres(cells_df, n_zones)
            else:
                top_cells_df = top_k(cells_df, ["-weight", "x", "y"], n_zones)
                centres = [row.features for row in top_cells_df.collect()]
        finally:
            cells_df.unpersist()
        model = cls(
            tuple(sorted((float(east), float(north)) for east, north in centres)),
            projection,
        )
        return model._topped_up(pickups_df, n_zones)

    def _topped_up(self, pickups_df: DataFrame, n_zones: int) -> "ZoneModel":
        """Fill in missing centres by repeatedly adding the pickup farthest from its nearest centre."""
        if not 0 < len(self.centres) < n_zones:
            return self
        locations_df = (
            _project_to_plane(pickups_df, self.plane).select("east", "north").distinct()
        )
        model = self
        for _ in range(min(n_zones, locations_df.count()) - len(self.centres)):
            distances_df = locations_df.withColumn("apart", model._nearest()["squared"])
            east, north, _ = top_k(distances_df, ["-apart", "east", "north"], 1).first()
            model = ZoneModel((*model.centres, (east, north)), self.plane)
        return model

    def assign(self, pickups_df: DataFrame) -> DataFrame:
        """Add the zone_no, centre_lon and centre_lat of each pickup's nearest centre."""
        return (
            _project_to_plane(pickups_df, self.plane)
            .withColumn("zone", self._nearest())
            .select(
                *pickups_df.columns,
                "zone.zone_no",
                self.plane.longitude("zone.east").alias("centre_lon"),
                self.plane.latitude("zone.north").alias("centre_lat"),
            )
        )

    def _nearest(self) -> Column:
        candidates_sql = ", ".join(
            f"(pow(east - {east!r}D, 2) + pow(north - {north!r}D, 2) AS squared, "
            f"{zone_no} AS zone_no, {east!r}D AS east, {north!r}D AS north)"
            for zone_no, (east, north) in enumerate(self.centres or [(0.0, 0.0)])
        )
        return expr(f"array_min(array({candidates_sql}))")


def filter_to_service_area(
    pickups_df: DataFrame,
    radius_m: float,
    projection: LocalProjection = CITY_PROJECTION,
) -> DataFrame:
    """Keep pickups within `radius_m` of the map origin; the rest are treated as GPS errors."""
    return pickups_df.filter(
        hypot(projection.east("longitude"), projection.north("latitude")) <= radius_m
    )


def _fit_k_means_centres(cells_df: DataFrame, n_zones: int) -> np.ndarray:
    """Return the lowest-cost run's centres, rounded to 1 cm to remove summation-order differences."""
    fit_tasks = [
        partial(
            KMeans(k=n_zones, weightCol="weight", seed=seed, tol=_CELL_M).fit, cells_df
        )
        for seed in range(_K_MEANS_RUNS)
    ]
    best_model = min(
        side_by_side(cells_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return np.round(best_model.clusterCenters(), 2)


def _project_to_plane(pickups_df: DataFrame, projection: LocalProjection) -> DataFrame:
    return pickups_df.withColumns(
        {"east": projection.east("longitude"), "north": projection.north("latitude")}
    )


def _exact_mean(col_name: str) -> Column:
    return expr(f"double(sum(cast({col_name} AS decimal(20,9)))) / count(*)")
