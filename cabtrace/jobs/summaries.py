"""Incrementally maintain a table of per-trip metrics by recomputing only the affected trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size, transform, try_element_at, when

from cabtrace.functions import polyline
from cabtrace.functions.times import FIX_INTERVAL_S
from cabtrace.operators.relational import find_rows_to_insert, union_all
from cabtrace.operators.skew import size_aware_join
from cabtrace.schemas import COORDINATE_COLUMNS, SCHEMAS, STORE_KEYS
from cabtrace.sources.files import ensure_directory
from cabtrace.sources.scratch import materialize, scratch_scope
from cabtrace.sources.tables import (
    read_table,
    create_small_df,
    table_path,
    write_table,
    write_tables,
)
from cabtrace.store import Store
from cabtrace.streaming.tables import UpsertTable

_FIX_KEYS = STORE_KEYS["trip_paths"]
_LATE_FIXES = "staged_fixes"
_DELETIONS = "delete_requests"
_SUMMARY_SCHEMA = (
    "trip_id bigint, taxi_id bigint, n_fixes bigint, duration_s bigint, distance_m double, "
    "route_m double, changed boolean"
)


class TripSummaries:
    """Per-trip fix count, duration, distance and route length for a store, saved in `out_dir`.

    The store is never modified. Late-arriving fixes and deletions are logged in `<out_dir>/changes`
    so that any trip can be recomputed at any time, and `changed` flags trips whose fixes they
    alter. Every operation is idempotent and safe to retry after an interruption.
    """

    def __init__(self, store: Store, out_dir: str):
        self._store = store
        self._spark = store.spark
        self._changes = f"{out_dir}/changes"
        self._table = UpsertTable(
            store.spark, f"{out_dir}/summaries", _SUMMARY_SCHEMA, ["trip_id"]
        )

    def exist(self) -> bool:
        return self._table.next_batch_id() > 0

    def read(self) -> DataFrame:
        """Return summaries of non-deleted trips. Duration and distances are null without fixes."""
        return self._table.read().filter("taxi_id IS NOT NULL")

    def start_over(self) -> None:
        """Clear the change log and rebuild all summaries from the store."""
        table_names = (_LATE_FIXES, _DELETIONS)
        empty_tables = {
            name: create_small_df(self._spark, [], SCHEMAS[name])
            for name in table_names
        }
        write_tables(empty_tables, self._changes, "overwrite")
        self.recompute()

    @scratch_scope()
    def recompute(self, trip_ids: tuple[int, int] | None = None) -> None:
        """Recompute the summaries for an inclusive range of trip ids, or all trips by default."""
        in_range = col("trip_id").between(*trip_ids) if trip_ids else lit(True)
        all_trip_ids = union_all(
            df.select("trip_id") for df in (self._store.trips, self.read())
        )
        self._save(
            all_trip_ids.filter(in_range).distinct(), self._store.paths.filter(in_range)
        )

    @scratch_scope()
    def add_fixes(self, staged_fixes: DataFrame) -> None:
        """Insert the fixes (trip_id, idx, latitude, longitude) whose (trip_id, idx) key is new."""
        late_fixes = materialize(
            find_rows_to_insert(
                staged_fixes, self._store.paths_around(staged_fixes), _FIX_KEYS
            ),
            "late",
        )
        self._keep(
            _LATE_FIXES,
            late_fixes.join(self._kept(_LATE_FIXES), _FIX_KEYS, "left_anti"),
        )
        self._refresh(late_fixes)

    @scratch_scope()
    def delete(self, requests: DataFrame) -> None:
        """Delete requested trips and all current or future fixes at requested points' coordinates."""
        self._keep(_DELETIONS, requests.subtract(self._kept(_DELETIONS)))
        deleted_coords = self._coordinates(requests)
        point_ids = size_aware_join(
            self._store.points, deleted_coords, COORDINATE_COLUMNS
        ).select("point_id")
        late_fixes = size_aware_join(
            self._kept(_LATE_FIXES),
            deleted_coords,
            COORDINATE_COLUMNS,
            spread_by=_FIX_KEYS,
        )
        self._refresh(
            requests,
            late_fixes,
            self._store.paths_at(materialize(point_ids, "deleted-points")),
        )

    def _kept(self, table_name: str) -> DataFrame:
        ensure_directory(self._spark, table_path(self._changes, table_name))
        return read_table(self._spark, self._changes, table_name)

    def _keep(self, table_name: str, df: DataFrame) -> None:
        write_table(df, self._changes, table_name, "append")

    def _coordinates(self, requests: DataFrame) -> DataFrame:
        requested_points = self._store.points.join(
            requests.select("point_id").distinct(), "point_id"
        )
        return materialize(
            requested_points.select(COORDINATE_COLUMNS).distinct(), "deleted-places"
        )

    def _refresh(self, *affected_dfs: DataFrame) -> None:
        trip_ids = (
            union_all(df.select("trip_id") for df in affected_dfs).dropna().distinct()
        )
        trip_ids = materialize(trip_ids, "affected-trips")
        self._save(
            trip_ids,
            size_aware_join(self._store.paths_around(trip_ids), trip_ids, ["trip_id"]),
        )

    def _save(self, trip_ids: DataFrame, paths: DataFrame) -> None:
        """Upsert summaries computed from the trips' path rows. A null taxi_id marks a tombstone."""
        deletions = self._kept(_DELETIONS)
        stored_fixes = (
            self._store.attach_points(paths)
            .drop("point_id")
            .withColumn("late", lit(False))
        )
        late_fixes = (
            self._kept(_LATE_FIXES)
            .join(trip_ids, "trip_id")
            .withColumn("late", lit(True))
        )
        deleted_coords = self._coordinates(deletions).withColumn("removed", lit(True))
        fixes = size_aware_join(
            stored_fixes.unionByName(late_fixes),
            deleted_coords,
            COORDINATE_COLUMNS,
            "left",
            _FIX_KEYS,
        )

        deleted_trips = deletions.select("trip_id").distinct()
        trips = self._store.trips.join(deleted_trips, "trip_id", "left_anti")
        summaries = (
            trip_ids.join(trips.select("trip_id", "taxi_id"), "trip_id", "left")
            .join(_aggregate_trip_metrics(fixes), "trip_id", "left")
            .fillna({"n_fixes": 0, "changed": False})
        )
        self._table.write(summaries, self._table.next_batch_id())


def _aggregate_trip_metrics(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes into per-trip metrics, excluding those flagged as `removed`."""
    remaining_fixes_expr = (
        "collect_list(if(removed, NULL, (idx, array(longitude, latitude) AS at)))"
    )
    first_fix, last_fix = (
        try_element_at("fixes", lit(position)) for position in (1, -1)
    )
    return (
        fixes.groupBy("trip_id")
        .agg(
            expr(f"sort_array({remaining_fixes_expr}) AS fixes"),
            expr("bool_or(late != (removed IS NOT NULL)) AS changed"),
        )
        .withColumn("track", transform("fixes", lambda fix: fix["at"]))
        .select(
            "trip_id",
            size("fixes").cast("bigint").alias("n_fixes"),
            (
                (last_fix["idx"].cast("bigint") - first_fix["idx"]) * FIX_INTERVAL_S
            ).alias("duration_s"),
            polyline.fix_distance_m(first_fix["at"], last_fix["at"]).alias(
                "distance_m"
            ),
            when(size("track") > 0, polyline.route_m()).alias("route_m"),
            "changed",
        )
    )
