"""Query entry points that run each batch job against a directory of tables.

None of them modifies `data_dir`. Each writes to `out_dir`, by default a new directory under the
cluster's checkpoint directory, and returns the result read back from there.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabtrace.functions.times import LOCAL_TIMEZONE
from cabtrace.jobs import (
    csv_exports,
    drift,
    load,
    maintain,
    normalize,
    release,
    reports,
)
from cabtrace.jobs.summaries import TripSummaries
from cabtrace.plans import audit
from cabtrace.sources import csv
from cabtrace.sources.files import discard
from cabtrace.sources.scratch import scratch_folder
from cabtrace.sources.tables import read_for_parsing, read_table
from cabtrace.store import Store


@contextmanager
def _temporary_csv_delivery(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing `raw_trips` as gzipped CSV, one file per task."""
    temp_dir = scratch_folder(spark, "csv")
    try:
        sorted_trips = read_table(spark, data_dir, "raw_trips").sort("record_no")
        csv.export_trips_csv(sorted_trips, temp_dir, "trips", compression="gzip")
        yield f"{temp_dir}/trips"
    finally:
        discard(spark, temp_dir)


def read_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the delivery through CSV and return typed records numbered in file order."""
    with _temporary_csv_delivery(spark, data_dir) as csv_dir:
        return csv.read_trips_csv(spark, csv_dir)


def assign_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an initial load and return each record's trip id or rejection reason."""
    records = read_table(spark, data_dir, "raw_trips")
    return normalize.assign_trip_ids(records).select("record_no", "trip_id", "refusal")


def load_trip_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivery into a new store via CSV files and return the loaded trips."""
    target_dir = out_dir or scratch_folder(spark, "store")
    with _temporary_csv_delivery(spark, data_dir) as csv_dir:
        load.load_csv(spark, csv_dir, target_dir)
    return load.loaded_trips(Store(spark, target_dir))


def copy_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the five store tables and return the size of each copy."""
    target_dir = out_dir or scratch_folder(spark, "store")
    return audit.get_table_sizes(
        maintain.copy_store(Store(spark, data_dir), target_dir)
    )


def cluster_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the store clustered for queries and summarize each monthly partition."""
    target_dir = out_dir or scratch_folder(spark, "store")
    return audit.summarize_paths_by_month(
        maintain.cluster_store(Store(spark, data_dir), target_dir)
    )


def append_trip_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the delivery to a copy of the store, replay the batch, and compare table sizes."""
    source_store = Store(spark, data_dir)
    target_dir = out_dir or scratch_folder(spark, "store")
    maintain.copy_store(source_store, target_dir)
    records = read_table(spark, data_dir, "raw_trips")
    load.load_batch(records, target_dir)
    load.load_batch(records, target_dir)
    return audit.compare_table_sizes(source_store, Store(spark, target_dir))


def resume_stopped_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the staged fixes into a copy of the store and return the staged trips' path rows."""
    source_store = Store(spark, data_dir)
    target_dir = out_dir or scratch_folder(spark, "store")
    maintain.copy_store(source_store, target_dir, ["trips", "gps_points", "trip_paths"])
    staged_fixes = read_table(spark, data_dir, "staged_fixes")
    load.merge_staged_fixes(staged_fixes, target_dir)

    target_store = Store(spark, target_dir)
    staged_trips = target_store.trips.select("trip_id").join(
        staged_fixes, "trip_id", "left_semi"
    )
    existing_paths = source_store.paths.join(staged_trips, "trip_id").selectExpr(
        "trip_id", "idx", "true AS old"
    )
    return (
        target_store.attach_points(
            target_store.paths.join(staged_trips, "trip_id"), how="left"
        )
        .join(existing_paths, ["trip_id", "idx"], "left")
        .selectExpr("trip_id", "idx", "longitude", "latitude", "old IS NULL AS added")
    )


def validate_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the CSV export lines that would fail a strict load, each with its first error."""
    lines = read_for_parsing(spark, data_dir, "trip_csv_lines")
    rejected_lines = csv_exports.validate_lines(
        lines, out_dir or scratch_folder(spark, "validation")
    )
    return rejected_lines.drop("line_text")


def stage_csv_lenient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed staging table, repairing malformed fields."""
    lines = read_for_parsing(spark, data_dir, "trip_csv_lines")
    return csv_exports.stage_lines(lines, out_dir or scratch_folder(spark, "staging"))


def rebuild_store_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a store from the CSV exports and return its fixes."""
    lines = read_for_parsing(spark, data_dir, "trip_csv_lines")
    store = csv_exports.rebuild_store(lines, out_dir or scratch_folder(spark, "store"))
    return csv_exports.point_usage(store)


def write_clean_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the delivery as CSV, excluding trips with fewer than three fixes."""
    raw = read_for_parsing(spark, data_dir)
    return maintain.write_clean_csv(raw, out_dir or scratch_folder(spark, "export"))


def export_nested_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the store as one nested record per trip, partitioned by month."""
    target_dir = out_dir or scratch_folder(spark, "export")
    return maintain.export_nested_trips(Store(spark, data_dir), target_dir)


def delete_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests to a copy of the store and count the deleted rows per table."""
    source_store = Store(spark, data_dir)
    requests = read_table(spark, data_dir, "delete_requests")
    target_store = maintain.delete_cascade(
        source_store, requests, out_dir or scratch_folder(spark, "store")
    )
    return audit.compare_table_sizes(source_store, target_store).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def repair_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the store without orphaned rows or unused points and compare table sizes."""
    source_store = Store(spark, data_dir)
    target_store = maintain.repair_store(
        source_store, out_dir or scratch_folder(spark, "store")
    )
    return audit.compare_table_sizes(source_store, target_store).drop("max_trip_id")


def profile_raw_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the delivery's data profile and return its summary metrics."""
    raw = read_table(spark, data_dir, "raw_trips")
    return reports.profile_delivery(raw, out_dir or scratch_folder(spark, "profile"))


def check_delivery_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the delivery's start times, fix counts and distances for drift from the store."""
    raw = read_for_parsing(spark, data_dir)
    target_dir = out_dir or scratch_folder(spark, "report")
    return drift.check_delivery_drift(raw, Store(spark, data_dir), target_dir)


def publish_trip_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the delivery as an open dataset of anonymized flows between grid cells."""
    raw = read_table(spark, data_dir, "raw_trips")
    return release.publish_trip_flows(raw, out_dir or scratch_folder(spark, "release"))


def run_fleet_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the twelve fleet report analyses and return the row count of each."""
    return reports.run_fleet_report(
        spark, data_dir, out_dir or scratch_folder(spark, "report")
    )


def daily_fleet_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Aggregate fleet activity by local calendar day and call type."""
    target_dir = out_dir or scratch_folder(spark, "report")
    return reports.save_analysis(
        "daily_fleet_report", Store(spark, data_dir), target_dir, zone=zone
    )


def refresh_trip_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all trip summaries, then incrementally apply late-arriving fixes and deletions."""
    summaries = TripSummaries(
        Store(spark, data_dir), out_dir or scratch_folder(spark, "summaries")
    )
    summaries.start_over()
    summaries.add_fixes(read_table(spark, data_dir, "staged_fixes"))
    summaries.delete(read_table(spark, data_dir, "delete_requests"))
    return summaries.read()


def _run_and_save_analysis(
    name: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    target_dir = out_dir or scratch_folder(spark, "report")
    return reports.save_analysis(name, Store(spark, data_dir), target_dir)


def dataset_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the trips, taxis and distinct points in the store."""
    return _run_and_save_analysis("dataset_counts", spark, data_dir, out_dir)


def avg_trips_per_taxi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean number of trips per taxi."""
    return _run_and_save_analysis("avg_trips_per_taxi", spark, data_dir, out_dir)


def top_taxis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 20 taxis with the most trips."""
    return _run_and_save_analysis("top_taxis", spark, data_dir, out_dir)


def top_call_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each taxi's most frequent call type."""
    return _run_and_save_analysis("top_call_type", spark, data_dir, out_dir)


def call_type_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean duration, mean distance and start time distribution per call type."""
    return _run_and_save_analysis("call_type_profile", spark, data_dir, out_dir)


def taxi_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each taxi's total hours and start-to-end kilometres, sorted by hours descending."""
    return _run_and_save_analysis("taxi_totals", spark, data_dir, out_dir)


def trips_near_landmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the trips that passed within 100 m of the central landmark."""
    return _run_and_save_analysis("trips_near_landmark", spark, data_dir, out_dir)


def invalid_trip_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the trips with fewer than three fixes."""
    return _run_and_save_analysis("invalid_trip_count", spark, data_dir, out_dir)


def close_pairs_by_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return taxi pairs whose trips share a start time bucket and come within about 5 m."""
    return _run_and_save_analysis("close_pairs_by_start", spark, data_dir, out_dir)


def taxi_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return taxi pairs that were within 5 m and 5 seconds of each other."""
    return _run_and_save_analysis("taxi_encounters", spark, data_dir, out_dir)


def midnight_crossers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the trips that start and end on different calendar days."""
    return _run_and_save_analysis("midnight_crossers", spark, data_dir, out_dir)


def circular_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the trips that end less than 50 m from their start point."""
    return _run_and_save_analysis("circular_trips", spark, data_dir, out_dir)


def top_idle_taxis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 20 taxis with the longest mean idle time between trips."""
    return _run_and_save_analysis("top_idle_taxis", spark, data_dir, out_dir)
