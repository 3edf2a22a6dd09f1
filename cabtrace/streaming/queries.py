"""Backfill entry points: each runs a streaming job over stored raw trips and returns its result.

A job writes its tables to `out_dir`, by default a new directory under the cluster's checkpoint
directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cabtrace.functions.columns import digest
from cabtrace.sources.files import glob_paths, get_size_in_bytes
from cabtrace.sources.scratch import materialize, scratch_folder, scratch_scope
from cabtrace.sources.tables import (
    MAX_SPLIT_BYTES,
    MIN_SPLIT_BYTES,
    append_parquet,
    read_table,
    table_path,
)
from cabtrace.streaming.alerts import LandmarkAlerts, TaxiEncounters
from cabtrace.streaming.base import TripStreamJob, read_trip_stream
from cabtrace.streaming.boards import LatestTrips, StandDemand, TaxiStatus
from cabtrace.streaming.idle import IdleTime
from cabtrace.streaming.ingest import IngestTrips


def _backfill(job: TripStreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Run a streaming job over `raw_trips` in several micro-batches.

    The file source cannot split a file across batches, so the records are first staged unchanged
    in the job's `inbox` directory, range-partitioned by record number. Later calls resume from the
    checkpoint and stage only new records.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/inbox"
    size_bytes = get_size_in_bytes(spark, table_path(data_dir, "raw_trips"))
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_SPLIT_BYTES + 1
    )
    files_per_batch = max(parallelism, size_bytes // (num_batches * MAX_SPLIT_BYTES))
    records = read_table(spark, data_dir, "raw_trips")
    with scratch_scope():
        if staged_files := glob_paths(spark, f"{staging_dir}/part-*"):
            records = _find_unstaged_records(records, staging_dir)
        if not (staged_files and records.isEmpty()):
            partitioned_df = records.repartitionByRange(
                num_batches * files_per_batch, "record_no"
            )
            append_parquet(partitioned_df, staging_dir, compression="zstd")
    return job.catch_up(read_trip_stream(spark, staging_dir, files_per_batch))


def _find_unstaged_records(records: DataFrame, staging_dir: str) -> DataFrame:
    """Return the records that are not yet in `staging_dir`.

    Raises ValueError if a staged record was changed or deleted in the source, because the stream
    cannot retract it.
    """
    staged_df = records.sparkSession.read.schema(records.schema).parquet(staging_dir)
    columns = records.columns
    if (
        not staged_df.select(digest(columns))
        .subtract(records.select(digest(columns)))
        .isEmpty()
    ):
        raise ValueError(
            f"Records in {staging_dir} have left the source or differ; use a new folder."
        )
    return materialize(records.join(staged_df, "record_no", "left_anti"), "new-records")


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or scratch_folder(spark, "stream")


def stream_ingest_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest trips exactly once and return the stored and quarantined counts per date."""
    return _backfill(IngestTrips(spark, _resolve_output_dir(spark, out_dir)), data_dir)


def stream_upsert_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each trip."""
    return _backfill(LatestTrips(spark, _resolve_output_dir(spark, out_dir)), data_dir)


def stream_stand_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count departures per stand over a one-hour sliding window."""
    return _backfill(StandDemand(spark, _resolve_output_dir(spark, out_dir)), data_dir)


def stream_taxi_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each taxi's trip count, hours, kilometres and last known position."""
    return _backfill(TaxiStatus(spark, _resolve_output_dir(spark, out_dir)), data_dir)


def stream_idle_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each taxi's idle-time statistics, updated as late trips arrive."""
    return _backfill(IdleTime(spark, _resolve_output_dir(spark, out_dir)), data_dir)


def stream_landmark_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one alert per trip for each landmark geofence it entered."""
    landmarks = read_table(spark, data_dir, "landmarks")
    return _backfill(
        LandmarkAlerts(spark, _resolve_output_dir(spark, out_dir), landmarks), data_dir
    )


def stream_taxi_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the pairs of trips whose taxis came within 5 m and 5 seconds of each other."""
    return _backfill(
        TaxiEncounters(spark, _resolve_output_dir(spark, out_dir)), data_dir
    )
