"""Maintenance jobs: copy, cluster, repair and delete from a store; export nested or clean trips."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, substring_index

from cabtrace.functions.fields import call_type
from cabtrace.functions.times import month_label
from cabtrace.operators.curve import along_curve
from cabtrace.operators.heavy_hitters import HeavyHitters
from cabtrace.operators.skew import fits_in_broadcast, is_hot_key, lookup_join
from cabtrace.operators.tracks import MIN_VALID_FIXES, filter_valid_trips
from cabtrace.schemas import SCHEMAS, STORE_KEYS
from cabtrace.session import get_store_buckets, estimate_task_count
from cabtrace.sources.buckets import MONTH_COLUMN, start_month
from cabtrace.sources.copies import copy_files, tasks_can_open
from cabtrace.sources.csv import write_trips_csv
from cabtrace.sources.files import get_qualified_uri
from cabtrace.sources.point_uses import merge_point_usage, read_point_usage
from cabtrace.sources.results import require_not_input_path, save_result
from cabtrace.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize, scratch_scope
from cabtrace.sources.tables import (
    get_table_bucket_count,
    side_by_side,
    create_small_df,
    table_path,
    write_with_layout,
    write_table,
)
from cabtrace.store import Store

log = logging.getLogger(__name__)

DeleteMarker = Callable[[DataFrame], DataFrame]

# File name used in the target folder when the source table is a single file.
_COPIED_PART_FILE = "/part-copied.parquet"


def clear_load_log(spark: SparkSession, folder: str) -> None:
    """Truncate the load log of a store whose tables are about to be overwritten."""
    write_table(
        create_small_df(spark, [], SCHEMAS["load_log"]), folder, "load_log", "overwrite"
    )


@contextmanager
def _replacing_load_log(folder: str, source: Store) -> Iterator[None]:
    """Clear the load log in `folder`, then copy the log of `source` once the tables are written.

    If the job fails at any point, the log never lists a batch that is missing from the tables.
    """
    require_not_input_path(source.trips, table_path(folder, "trips"))
    clear_load_log(source.spark, folder)
    yield
    if (log_entries := source.load_log()).inputFiles():
        write_table(log_entries, folder, "load_log", "overwrite")


def copy_store(store: Store, folder: str, names: Iterable[str] = STORE_KEYS) -> Store:
    """Copy the files of the store's tables, by default all five, to another folder."""
    return _copy_tables(store, folder, names, None)


@scratch_scope()
def delete_cascade(store: Store, requests: DataFrame, folder: str) -> Store:
    """Write the store to another folder without the requested trips and points.

    Every row that references a requested trip_id or point_id is deleted, in all tables. Nothing
    else changes: idx is not renumbered, and unreferenced points and empty trips are retained. The
    load log is copied too, so replaying an old batch does not restore deleted trips.

    A scan of the id columns finds the affected files. Only those are decoded and rewritten.
    """

    def get_requested_ids(key: str) -> tuple[DataFrame, bool]:
        ids = materialize(requests.select(key).dropna().distinct(), "requested")
        return ids.withColumn(f"named_{key}", lit(True)), fits_in_broadcast(ids)

    keys = ("trip_id", "point_id")
    ids_by_key = dict(
        zip(
            keys,
            side_by_side(
                store.spark, [partial(get_requested_ids, key) for key in keys]
            ),
        )
    )

    def mark_deleted(df: DataFrame) -> DataFrame:
        join_keys = [key for key in keys if key in df.columns]
        for key in join_keys:
            ids, can_broadcast = ids_by_key[key]
            if key == "point_id" and "trip_id" in join_keys and not can_broadcast:
                df = store.attach_points(df, ids, "left")
            else:
                df = df.join(broadcast(ids) if can_broadcast else ids, key, "left")
        return df.withColumn(
            "gone", coalesce(*(f"named_{key}" for key in join_keys), lit(False))
        )

    return _copy_tables(store, folder, STORE_KEYS, mark_deleted)


def _copy_tables(
    store: Store, folder: str, names: Iterable[str], mark_deleted: DeleteMarker | None
) -> Store:
    """Copy tables to `folder` in their current layout, dropping rows flagged as `gone`.

    Files with no flagged rows are copied byte for byte. This requires an unfiltered store and file
    systems that tasks can access; otherwise all rows are rewritten.
    """
    spark = store.spark
    is_accessible = partial(tasks_can_open, store.spark)
    can_copy_files = (
        not store.trip_ids and is_accessible(store.folder) and is_accessible(folder)
    )

    def copy_table(name: str) -> None:
        df, unaffected_files = store.as_stored(name), {}
        require_not_input_path(df, table_path(folder, name))
        if can_copy_files:
            df, unaffected_files = _find_affected_files(df, name, mark_deleted)
        remaining = mark_deleted(df).filter("NOT gone") if mark_deleted else df
        write_with_layout(
            remaining,
            folder,
            name,
            "overwrite",
            get_table_bucket_count(spark, store.folder, name),
        )
        target = get_qualified_uri(spark, table_path(folder, name))
        copy_files(
            spark,
            {
                uri: target + (rel_path or _COPIED_PART_FILE)
                for rel_path, uri in unaffected_files.items()
            },
        )

    with _replacing_load_log(folder, store):
        side_by_side(spark, [partial(copy_table, name) for name in names])
        if point_usage := read_point_usage(spark, store.folder):
            merge_point_usage(spark, folder, point_usage, "copy")
    return Store(spark, folder)


def _find_affected_files(
    df: DataFrame, table_name: str, mark_deleted: DeleteMarker | None
) -> tuple[DataFrame, dict[str, str]]:
    """Return all rows of files affected by deletes, and the other files' URIs by relative path."""
    root = table_path("", table_name)
    rel_path_col = substring_index("_metadata.file_path", root, -1)
    affected_files = []
    uris_by_path = {uri.rpartition(root)[2]: uri for uri in df.inputFiles()}
    if mark_deleted:
        # Only file names are collected, and Spark has already listed those on the driver.
        deleted_rows = mark_deleted(df.withColumn("file", rel_path_col)).filter("gone")
        affected_files = [
            row.file for row in deleted_rows.select("file").distinct().collect()
        ]
    log.info(
        "Rewriting %d of the %d files of %s",
        len(affected_files),
        len(uris_by_path),
        table_name,
    )
    for rel_path in affected_files:
        del uris_by_path[rel_path]
    return df.filter(rel_path_col.isin(affected_files)), uris_by_path


def cluster_store(store: Store, folder: str) -> Store:
    """Rewrite a store to another folder with the same rows, in the layout of a fresh load.

    This also compacts the small files left by many loads and applies a new bucket count. The
    partition count scales with the store, so the number of rows per task stays roughly constant.
    """
    tables = {**store.tables(), "gps_points": along_curve(store.points)}
    with _replacing_load_log(folder, store):
        _write_clustered(store, tables, folder)
    return Store(store.spark, folder)


@scratch_scope()
def repair_store(store: Store, folder: str) -> Store:
    """Rewrite a store like `cluster_store`, dropping rows that reference a missing trip or point.

    Points no longer referenced by any path are dropped too. The copy has no foreign key violations.
    """
    known_trips = store.trips.select("trip_id")
    tables = {
        name: store.table(name).join(known_trips, "trip_id", "left_semi")
        for name in ("origin_calls", "origin_stands")
    }
    join_keys = ["point_id"]
    num_partitions = estimate_task_count(
        store.spark, store.paths.count() + store.points.count()
    )
    points = store.points.repartition(num_partitions, *join_keys)
    # Use an inner join on distinct ids, because Spark would push a semi join below the repartition.
    known_points = points.select(join_keys).distinct()
    tables["trip_paths"] = lookup_join(
        store.paths,
        known_points,
        join_keys,
        ["trip_id"],
        hot=store.hot_points(),
        tasks=num_partitions,
    )
    repaired = Store(store.spark, folder)
    with _replacing_load_log(folder, store):
        _write_clustered(store, {"trips": store.trips, **tables}, folder, "inner")
        referenced = points.join(
            _count_point_references(repaired, num_partitions)
            .select(join_keys)
            .repartition(num_partitions, *join_keys),
            join_keys,
        )
        referenced_points = materialize(
            referenced, "used-points", COMPACT_PARQUET_OPTIONS
        )
        write_table(along_curve(referenced_points), folder, "gps_points", "overwrite")
    return repaired


def _write_clustered(
    source: Store, tables: Mapping[str, DataFrame], folder: str, how: str = "left"
) -> None:
    """Overwrite `tables`, which must be no larger than those of `source`, and count point usage.

    `how` is the join type between paths and trips: orphaned paths get a null month or are dropped.
    """
    spark = source.spark
    row_counts = {name: source.table(name).count() for name in tables}
    # Match the writer's partitioning to avoid a second shuffle.
    num_partitions = estimate_task_count(
        spark, row_counts["trip_paths"], multiple_of=get_store_buckets(spark)
    )
    trips, paths = (
        tables[name].repartition(num_partitions, "trip_id")
        for name in ("trips", "trip_paths")
    )
    trip_months = trips.groupBy("trip_id").agg(F.min(start_month()).alias(MONTH_COLUMN))
    output_tables = {**tables, "trip_paths": paths.join(trip_months, "trip_id", how)}

    def overwrite_table(name: str) -> None:
        write_table(output_tables[name], folder, name, "overwrite", row_counts[name])

    side_by_side(spark, [partial(overwrite_table, name) for name in tables])
    target = Store(spark, folder)
    point_usage = HeavyHitters.of(
        _count_point_references(target, num_partitions),
        "point_id",
        target.paths.count(),
    )
    merge_point_usage(spark, folder, point_usage, "clustering")


def _count_point_references(store: Store, num_partitions: int) -> DataFrame:
    """Return the `count` of path rows for each point_id.

    Only hot points are pre-aggregated before the shuffle. Most other points occur once, so partial
    aggregation would hold an entry for nearly every row that a task scans.
    """
    ids = store.paths.select("point_id")
    is_hot = is_hot_key(["point_id"], store.hot_points())
    cold_ids = ids.filter(~is_hot).repartition(num_partitions, "point_id")
    return (
        cold_ids.groupBy("point_id")
        .count()
        .union(ids.filter(is_hot).groupBy("point_id").count())
    )


def nested_trips(store: Store) -> DataFrame:
    """Return one record per trip, with its origins and its track as two arrays ordered by idx."""
    tracks = (
        store.attach_points(store.paths)
        .groupBy("trip_id")
        .agg(expr("sort_array(collect_list((idx, longitude, latitude))) AS fixes"))
    )
    return (
        store.attach_origins(store.trips)
        .join(tracks, "trip_id", "left")
        .select(
            *store.trips.columns,
            month_label("start_time").alias("start_month"),
            "caller_id",
            "stand_id",
            call_type("caller_id", "stand_id").alias("call_type"),
            expr("coalesce(fixes.longitude, array()) AS longitudes"),
            expr("coalesce(fixes.latitude, array()) AS latitudes"),
        )
    )


def export_nested_trips(store: Store, out_dir: str) -> DataFrame:
    """Save `nested_trips` as `<out_dir>/nested_trips`, partitioned by start month."""
    # Unlike a plain repartition, rebalancing splits a month that is too large for one task.
    by_month = nested_trips(store).hint("rebalance", "start_month")
    return save_result(by_month, out_dir, "nested_trips", partition_by=["start_month"])


def write_clean_csv(
    raw: DataFrame, out_dir: str, min_fixes: int = MIN_VALID_FIXES
) -> DataFrame:
    """Save the records with at least `min_fixes` fixes as CSV files in `<out_dir>/clean_trips`."""
    return write_trips_csv(filter_valid_trips(raw, min_fixes), out_dir, "clean_trips")


def quarantine_corrupt_records(
    records: DataFrame, out_dir: str
) -> tuple[DataFrame, int]:
    """Save the records with an `unreadable_line` as `<out_dir>/quarantine`.

    Returns the remaining records and the quarantined count. Records from non-CSV sources are all
    treated as readable.
    """
    if "unreadable_line" not in records.columns:
        return records, 0
    corrupt_records = records.select("record_no", "unreadable_line").dropna()
    if count := save_result(corrupt_records, out_dir, "quarantine").count():
        log.warning("%d records are unreadable; see %s/quarantine", count, out_dir)
    return records.filter("unreadable_line IS NULL").drop("unreadable_line"), count
