"""Load, validate and analyse taxi trips and their GPS tracks."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabtrace.jobs import csv_exports, drift, load, maintain, release, reports
from cabtrace.jobs import queries as job_queries
from cabtrace.jobs.merge import merge_exports
from cabtrace.jobs.summaries import TripSummaries
from cabtrace.models import queries as model_queries
from cabtrace.plans import audit
from cabtrace.plans import queries as plan_queries
from cabtrace.schemas import SCHEMAS
from cabtrace.session import get_session
from cabtrace.sources.csv import HeaderError, read_csv_lines, read_trips_csv
from cabtrace.sources.results import FORMAT_OPTIONS, save_result
from cabtrace.store import Store
from cabtrace.streaming import alerts, boards, idle, ingest
from cabtrace.streaming import queries as stream_queries
from cabtrace.streaming.base import read_trip_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (job_queries, plan_queries, stream_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAM_JOBS = {
    "ingest": ingest.IngestTrips,
    "latest-trips": boards.LatestTrips,
    "stand-demand": boards.StandDemand,
    "taxi-status": boards.TaxiStatus,
    "idle-time": idle.IdleTime,
    "landmark-alerts": alerts.LandmarkAlerts,
    "encounters": alerts.TaxiEncounters,
}


def _read_parquet(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _read_source_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.parquet:
        return _read_parquet(spark, args.source, "raw_trips")
    return read_trips_csv(spark, args.source)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery into a store, creating the store if needed. Idempotent."""
    if args.parquet:
        batch = load.load_batch(_read_source_csv(spark, args), args.store)
    else:
        batch = load.load_csv(spark, args.source, args.store)
    status = "was loaded before" if batch.repeated else "loaded"
    print(
        f"Batch {batch.batch_id} {status}: {batch.trips} trips from id {batch.first_trip_id}, "
        f"{batch.refused} records in quarantine."
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the staged fixes of an interrupted load into a store."""
    load.merge_staged_fixes(
        _read_parquet(spark, args.source, "staged_fixes"), args.store
    )
    return audit.get_table_sizes(Store(spark, args.store))


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate CSV exports line by line against the strict schema."""
    rejected = csv_exports.validate_lines(
        read_csv_lines(spark, args.source), args.out, args.strict
    )
    return rejected.groupBy("problem").count().sort("problem")


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load dirty CSV exports into a typed staging table, repairing invalid fields."""
    staged = csv_exports.stage_lines(read_csv_lines(spark, args.source), args.out)
    return staged.selectExpr("count(*) AS staged_lines")


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite a store's tables with the trips from dirty CSV exports."""
    lines = read_csv_lines(spark, args.source)
    return audit.get_table_sizes(csv_exports.rebuild_store(lines, args.store))


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a folder of CSV exports with different schemas into one typed table."""
    return merge_exports(spark, args.source, args.out).groupBy("export_name").count()


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a delivery as CSV, dropping trips with fewer than three fixes."""
    records, n_corrupt = maintain.quarantine_corrupt_records(
        _read_source_csv(spark, args), args.out
    )
    cleaned = maintain.write_clean_csv(records, args.out)
    return cleaned.selectExpr(
        "count(*) AS kept_records", f"{n_corrupt} AS unreadable_records"
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile a delivery and save the results."""
    records, n_corrupt = maintain.quarantine_corrupt_records(
        _read_source_csv(spark, args), args.out
    )
    stats = reports.profile_delivery(records, args.out, args.format)
    return stats.selectExpr("*", f"{n_corrupt} AS unreadable_records")


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Test a delivery for distribution drift against the trips in a store."""
    records, _ = maintain.quarantine_corrupt_records(
        _read_source_csv(spark, args), args.out
    )
    report = drift.check_delivery_drift(records, Store(spark, args.store), args.out)
    return report.sort("measure", "call_type")


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a delivery as open data: trip flows between grid cells, without identifiers."""
    records = _read_source_csv(spark, args)
    if "unreadable_line" in records.columns:
        records = records.filter("unreadable_line IS NULL")
    flows = release.publish_trip_flows(records, args.out)
    return flows.groupBy("level_no").sum("trips").sort("level_no")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the fleet report for a store: all twelve analyses, or a selected subset."""
    analyses = args.only or reports.FLEET_REPORT
    return reports.run_fleet_report(
        spark, args.store, args.out, analyses, args.format, args.zone, args.trip_ids
    )


def _summarise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recompute a store's saved trip summaries, or incrementally apply late fixes and deletions."""
    summaries = TripSummaries(Store(spark, args.store), args.out)
    if not summaries.exist() or not (args.late_fixes or args.deletions):
        summaries.recompute(args.trip_ids)
    if args.late_fixes:
        summaries.add_fixes(_read_parquet(spark, args.late_fixes, "staged_fixes"))
    if args.deletions:
        summaries.delete(_read_parquet(spark, args.deletions, "delete_requests"))
    return summaries.read().selectExpr(
        "count(*) AS trips", "count_if(changed) AS changed"
    )


def _delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a store to a new folder, cascade-deleting the requested trips and points."""
    store = Store(spark, args.store)
    requests = _read_parquet(spark, args.source, "delete_requests")
    return audit.compare_table_sizes(
        store, maintain.delete_cascade(store, requests, args.out)
    )


def _cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a store to a new folder, bucketed by trip, partitioned by month and sorted spatially."""
    return audit.summarize_paths_by_month(
        maintain.cluster_store(Store(spark, args.store), args.out)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a store to a new folder, dropping orphaned rows and unreferenced points."""
    store = Store(spark, args.store)
    return audit.compare_table_sizes(store, maintain.repair_store(store, args.out))


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    extra_args = (
        [_read_parquet(spark, args.landmarks, "landmarks")] if args.landmarks else []
    )
    job = STREAM_JOBS[args.job](spark, args.out, *extra_args)
    job.start(read_trip_stream(spark, args.source), args.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    query = QUERIES[args.name]
    if not args.out:
        return query(spark, args.tables)
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = query(
        spark, args.tables, *([f"{args.out}/{args.name}"] if accepts_out_dir else [])
    )
    return save_result(result, f"{args.out}/{args.name}", "result", args.format)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabtrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    arg_specs = {
        "source": {"help": "input file, folder or glob"},
        "store": {"help": "folder of the store"},
        "tables": {"help": "folder of <table>.parquet files or folders"},
        "out": {"help": "folder for the output"},
        "job": {"choices": STREAM_JOBS},
        "name": {
            "choices": QUERIES,
            "metavar": "name",
            "help": "see the command 'list'",
        },
        "--out": {
            "help": "keep the result, and all that the query writes, in <out>/<name>"
        },
        "--parquet": {"action": "store_true", "help": "the source is Parquet, not CSV"},
        "--strict": {
            "action": "store_true",
            "help": "write no record if any line is refused",
        },
        "--format": {"choices": FORMAT_OPTIONS, "default": "parquet"},
        "--only": {"nargs": "+", "choices": reports.ANALYSES, "metavar": "analysis"},
        "--zone": {"default": "UTC", "help": "time zone of the bands and dates"},
        "--trip-ids": {"nargs": 2, "type": int, "metavar": ("lowest", "highest")},
        "--late-fixes": {"help": "Parquet fixes to add"},
        "--deletions": {"help": "Parquet requests to remove trips and points"},
        "--every": {"help": "keep running, with a batch every '1 minute', say"},
        "--landmarks": {
            "help": "Parquet list of landmarks, for the job landmark-alerts"
        },
    }
    for func, arg_names in (
        (_load, "source store --parquet"),
        (_resume, "source store"),
        (_validate, "source out --strict"),
        (_stage, "source out"),
        (_rebuild, "source store"),
        (_merge, "source out"),
        (_clean, "source out --parquet"),
        (_profile, "source out --parquet --format"),
        (_drift, "source store out --parquet"),
        (_publish, "source out --parquet"),
        (_report, "store out --only --format --zone --trip-ids"),
        (_summarise, "store out --trip-ids --late-fixes --deletions"),
        (_delete, "source store out"),
        (_cluster, "store out"),
        (_repair, "store out"),
        (_stream, "job source out --every --landmarks"),
        (_query, "name tables --out --format"),
    ):
        command = subparsers.add_parser(
            func.__name__[1:], help=func.__doc__, description=func.__doc__
        )
        command.set_defaults(run=func)
        for name in arg_names.split():
            command.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:28}{query.__doc__}")
        return 0
    if args.command == "stream" and (args.job == "landmark-alerts") != bool(
        args.landmarks
    ):
        parser.error("--landmarks goes with the job landmark-alerts, which needs it")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabtrace").setLevel(logging.INFO)
    try:
        summary = args.run(get_session(), args)
    except (HeaderError, csv_exports.RefusedLinesError, reports.ReportError) as error:
        print(error, file=sys.stderr)
        return 1
    if summary is not None:
        summary.show(truncate=40)
    return 0
