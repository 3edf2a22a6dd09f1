"""The trip store: five normalised tables in one directory, and the views that join them.

Foreign keys are not enforced in the files. A GPS *fix* is therefore defined as a `trip_paths` row
whose trip and point both exist.

A store may use any Parquet file layout. Stores loaded or clustered by this library are optimised
for its queries: tables keyed by trip are co-bucketed, paths are partitioned by month, points are
ordered along a Hilbert curve, and the most used points are tracked in a heavy-hitter summary.
"""

from collections.abc import Callable
from threading import RLock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from cabtrace.functions.times import FIX_INTERVAL_S, epoch_seconds, fix_epoch
from cabtrace.operators.skew import (
    fits_in_broadcast,
    find_hot_keys,
    get_hot_key_threshold,
    collect_key_hashes,
    lookup_join,
)
from cabtrace.operators.tracks import straight_line_distance_m
from cabtrace.schemas import SCHEMAS, STORE_KEYS
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.buckets import MONTH_COLUMN, start_month
from cabtrace.sources.files import glob_paths
from cabtrace.sources.point_uses import read_point_usage
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import (
    get_table_bucket_count,
    read_with_layout,
    create_small_df,
    table_path,
)

Kept = TypeVar("Kept")


class Store:
    """A snapshot of the store in `folder`. Each table's files are listed on first access.

    Set `share_views` when running several analyses, so the per-trip aggregates of the two large
    tables are materialized once in the checkpoint directory. `trip_ids` restricts the snapshot to
    an inclusive range of trips; points are not filtered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share_views: bool = False,
        trip_ids: tuple[int, int] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.trip_ids = trip_ids
        self._share_views = share_views
        self._kept: dict[str, object] = {}
        self._locks: dict[str, RLock] = {}

    def _once(self, name: str, build: Callable[[], Kept]) -> Kept:
        with self._locks.setdefault(name, RLock()):
            if name not in self._kept:
                self._kept[name] = build()
            return self._kept[name]

    def _view(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self._share_views:
            return self._once(name, lambda: materialize(build(), name))
        return build()

    def table(self, name: str) -> DataFrame:
        return self.as_stored(name).drop(MONTH_COLUMN)

    def as_stored(self, name: str) -> DataFrame:
        """Return a table, including its `start_month` partition column if it has one."""
        df = self._once(name, lambda: read_with_layout(self.spark, self.folder, name))
        if self.trip_ids and "trip_id" in df.columns:
            return df.filter(col("trip_id").between(*self.trip_ids))
        return df

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STORE_KEYS}

    def load_log(self) -> DataFrame:
        """Return the load log, which is empty if the loader has never written to this store."""
        if glob_paths(self.spark, table_path(self.folder, "load_log")):
            return self.table("load_log")
        return create_small_df(self.spark, [], SCHEMAS["load_log"])

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def points(self) -> DataFrame:
        return self.table("gps_points")

    @property
    def paths(self) -> DataFrame:
        return self.table("trip_paths")

    def attach_origins(self, trips_df: DataFrame) -> DataFrame:
        """Add `caller_id` and `stand_id` by joining on `trip_id`; each is null if unmatched."""
        with_callers_df = trips_df.join(self.table("origin_calls"), "trip_id", "left")
        return with_callers_df.join(self.table("origin_stands"), "trip_id", "left")

    def hot_points(self) -> list[int]:
        """Return hashes of the paths' hot point IDs, where taxis queue. See `find_hot_keys`."""
        return self._once("hot-points", self._hot_points)

    def _hot_points(self) -> list[int]:
        if usage := read_point_usage(self.spark, self.folder):
            threshold = get_hot_key_threshold(self.spark, usage.total)
            if threshold is None:
                return []
            if (point_ids := usage.above(threshold)) is not None:
                hot_points_df = create_small_df(
                    self.spark, list(zip(point_ids)), "point_id bigint"
                )
                return collect_key_hashes(hot_points_df, ["point_id"])
        return find_hot_keys(self.paths, ["point_id"])

    def attach_points(
        self,
        paths_df: DataFrame,
        points_df: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join path rows to `points_df` (all points by default) on `point_id`.

        A busy taxi stand's point accounts for a large share of all fixes, so hot keys are salted.
        """
        points_df = self.points if points_df is None else points_df
        return lookup_join(
            paths_df, points_df, ["point_id"], ["trip_id"], how, self.hot_points()
        )

    def paths_at(self, points_df: DataFrame) -> DataFrame:
        """Join paths to the given points, broadcasting small point sets to avoid a shuffle."""
        if fits_in_broadcast(points_df):
            return self.paths.join(broadcast(points_df), "point_id")
        return self.attach_points(self.paths, points_df)

    def path_bounds(self) -> DataFrame:
        """Return n_fixes, first_idx, last_idx, first_point and last_point per trip with a path."""
        return self._view("path-bounds", self._path_bounds)

    def _path_bounds(self) -> DataFrame:
        return self.paths.groupBy("trip_id").agg(
            expr("count(*) AS n_fixes"),
            expr("min(idx) AS first_idx"),
            expr("max(idx) AS last_idx"),
            expr("min_by(point_id, idx) AS first_point"),
            expr("max_by(point_id, idx) AS last_point"),
        )

    def path_ends(self) -> DataFrame:
        """Return `path_bounds` with start_lon, start_lat, end_lon and end_lat.

        Missing points give nulls. Only two rows per trip are joined to points, in a single join.
        """
        return self._view("path-ends", self._path_ends)

    def _path_ends(self) -> DataFrame:
        bounds_cols = ["trip_id", "n_fixes", "first_idx", "last_idx"]
        endpoints_df = self.path_bounds().selectExpr(
            *bounds_cols,
            "posexplode(array(first_point, last_point)) AS (side, point_id)",
        )
        return (
            self.attach_points(endpoints_df, how="left")
            .groupBy("trip_id")
            .agg(
                *[expr(f"max({name}) AS {name}") for name in bounds_cols[1:]],
                expr("max(longitude) FILTER (WHERE side = 0) AS start_lon"),
                expr("max(latitude) FILTER (WHERE side = 0) AS start_lat"),
                expr("max(longitude) FILTER (WHERE side = 1) AS end_lon"),
                expr("max(latitude) FILTER (WHERE side = 1) AS end_lat"),
            )
        )

    def measured_trips(self) -> DataFrame:
        """Return trips with both endpoints known, adding duration_s and straight-line distance_m."""
        return self.trips.join(
            self.path_ends().filter("start_lon IS NOT NULL AND end_lon IS NOT NULL"),
            "trip_id",
        ).withColumns(
            {
                "duration_s": expr(
                    f"(bigint(last_idx) - first_idx) * {FIX_INTERVAL_S}"
                ),
                "distance_m": straight_line_distance_m(),
            }
        )

    def timed_trips(self, trips_df: DataFrame | None = None) -> DataFrame:
        """Add `start_epoch` to the given trips (all trips by default)."""
        trips_df = self.trips if trips_df is None else trips_df
        return trips_df.withColumn("start_epoch", epoch_seconds("start_time"))

    def trip_spans(self) -> DataFrame:
        """Return trip_id, taxi_id, start_epoch and end_epoch (time of the highest idx, or null)."""
        return (
            self.timed_trips()
            .join(self.path_bounds(), "trip_id", "left")
            .withColumn("end_epoch", fix_epoch(idx="last_idx"))
            .select("trip_id", "taxi_id", "start_epoch", "end_epoch")
        )

    def paths_around(self, trips_df: DataFrame) -> DataFrame:
        """Return path rows between the minimum and maximum `trip_id` of `trips_df`, inclusive.

        IDs follow load order and path files are sorted by ID, so for trips from a single period or
        load, predicate pushdown skips most of the table.
        """
        min_trip_id, max_trip_id = trips_df.selectExpr(
            "min(trip_id)", "max(trip_id)"
        ).first()
        return self.paths.filter(col("trip_id").between(min_trip_id, max_trip_id))

    def paths_of(self, trips_df: DataFrame) -> DataFrame:
        """Return a superset of the path rows for `trips_df`, reading as few files as possible.

        If paths are partitioned, dynamic partition pruning limits the scan to the trips' start
        months. There are few distinct months, so they are safe to broadcast.
        """
        paths_df = self.as_stored("trip_paths")
        if MONTH_COLUMN not in paths_df.columns:
            return self.paths_around(trips_df)
        months_df = broadcast(trips_df.select(start_month()).distinct())
        return paths_df.join(months_df, MONTH_COLUMN, "left_semi").drop(MONTH_COLUMN)

    def paths_by_trip(self) -> DataFrame:
        """Return paths partitioned by `trip_id`. Bucketed tables need no shuffle."""
        num_buckets = get_table_bucket_count(self.spark, self.folder, "trip_paths")
        return self.paths.repartition(
            num_buckets or get_shuffle_partitions(self.spark), "trip_id"
        )

    def fixes(
        self, trips_df: DataFrame | None = None, paths_df: DataFrame | None = None
    ) -> DataFrame:
        """Return fixes for `trips_df` (all by default) with trip and point columns and fix_epoch."""
        paths_df = self.paths if paths_df is None else paths_df
        trip_paths_df = paths_df.join(self.timed_trips(trips_df), "trip_id")
        return self.attach_points(trip_paths_df.withColumn("fix_epoch", fix_epoch()))

    def fixes_at(self, points_df: DataFrame) -> DataFrame:
        """Return `fixes` at the given points. The point join runs first as it is most selective."""
        matched_paths_df = self.paths_at(points_df)
        return matched_paths_df.join(self.timed_trips(), "trip_id").withColumn(
            "fix_epoch", fix_epoch()
        )
