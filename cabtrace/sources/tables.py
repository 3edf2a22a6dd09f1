"""Read and write Parquet tables with declared schemas, stored at `<folder>/<name>.parquet`."""

import logging
import secrets
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Literal, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cabtrace.schemas import SCHEMAS, STORE_KEYS
from cabtrace.session import get_store_buckets, estimate_task_count
from cabtrace.sources.buckets import (
    TRIP_BUCKETED_TABLES,
    MONTH_COLUMN,
    get_bucket_count,
    read_bucketed,
    write_bucketed,
)
from cabtrace.sources.files import glob_paths, get_size_in_bytes
from cabtrace.sources.results import require_not_input_path

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")
WriteMode = Literal["append", "overwrite"]

# Spark's default lower and upper bounds on input split size.
MIN_SPLIT_BYTES = 4 << 20
MAX_SPLIT_BYTES = 128 << 20

_TRIPS_PER_RUN = 1024
# Small row groups cover small geographic areas, so spatial queries can skip more data.
_WRITE_OPTIONS = {"gps_points": {"parquet.block.row.count.limit": 1 << 16}}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_with_layout(spark, folder, name).drop(MONTH_COLUMN)


def read_with_layout(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, exposing any bucketing and the `start_month` partition column of paths."""
    path = table_path(folder, name)
    if num_buckets := get_table_bucket_count(spark, folder, name):
        return read_bucketed(spark, path, name, num_buckets)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def get_table_bucket_count(spark: SparkSession, folder: str, name: str) -> int | None:
    return (
        get_bucket_count(spark, table_path(folder, name))
        if name in TRIP_BUCKETED_TABLES
        else None
    )


def read_for_parsing(
    spark: SparkSession, folder: str, name: str = "raw_trips"
) -> DataFrame:
    """Read a table of raw text for a job that parses every row.

    Parsing costs far more than reading, so a table with too few splits to use half of the cores is
    repartitioned across all of them. Larger tables are not shuffled.
    """
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        get_size_in_bytes(spark, table_path(folder, name))
        < MIN_SPLIT_BYTES * num_cores / 2
    ):
        return df.repartition(num_cores, xxhash64(df.columns[0]))
    return df


def _isolated_staging_options() -> dict[str, int]:
    """Return writer options that give a write its own staging directory.

    By default, writes share one staging directory and a commit publishes everything in it,
    including files left by a killed application.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}


def append_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Append rows to a Parquet table."""
    writer = rows.write.options(**_isolated_staging_options())
    writer.parquet(
        path, mode="append", partitionBy=partition_by, compression=compression
    )


def write_table(
    rows: DataFrame, folder: str, name: str, mode: WriteMode, size: int | None = None
) -> None:
    """Write the columns in a table's declared schema. Path rows also require `start_month`.

    Tables keyed by trip are bucketed when created or overwritten. Appends preserve the existing
    layout. `size` is the expected row count and is used to limit how much each task sorts.
    If it is omitted, path rows are counted first.
    """
    spark, num_buckets = rows.sparkSession, None
    if size is None:
        size = rows.count() if name == "trip_paths" else 0
    if name in TRIP_BUCKETED_TABLES:
        num_buckets = (
            get_table_bucket_count(spark, folder, name)
            if mode == "append"
            else get_store_buckets(spark)
        )
        if not num_buckets and not glob_paths(
            spark, f"{table_path(folder, name)}/[^_.]*"
        ):
            existing_bucket_counts = filter(
                None,
                (
                    get_table_bucket_count(spark, folder, other)
                    for other in TRIP_BUCKETED_TABLES
                ),
            )
            num_buckets = next(existing_bucket_counts, get_store_buckets(spark))
        elif not num_buckets:
            # Cluster by trip for effective partial aggregation and file skipping on ID ranges.
            clustered_df = rows.repartition(
                estimate_task_count(spark, size), expr(f"trip_id div {_TRIPS_PER_RUN}")
            )
            rows = clustered_df.sortWithinPartitions(STORE_KEYS[name])
    write_with_layout(rows, folder, name, mode, num_buckets, size)


def write_with_layout(
    rows: DataFrame,
    folder: str,
    name: str,
    mode: WriteMode,
    num_buckets: int | None,
    size: int = 0,
) -> None:
    """Write a table with `num_buckets` buckets, or unbucketed if it is None or 0."""
    path = table_path(folder, name)
    options = _isolated_staging_options() | _WRITE_OPTIONS.get(name, {})
    if mode == "overwrite":
        require_not_input_path(rows, path)
    if num_buckets:
        write_bucketed(
            rows, path, name, num_buckets, mode == "overwrite", options, size
        )
    else:
        rows.select(SCHEMAS[name].names).write.options(**options).parquet(
            path, mode=mode
        )
    log.info("Wrote %s (%s)", path, mode)


def write_tables(tables: Mapping[str, DataFrame], folder: str, mode: WriteMode) -> None:
    """Write multiple tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    side_by_side(
        spark,
        [
            partial(write_table, rows, folder, name, mode)
            for name, rows in tables.items()
        ],
    )


def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], Outcome]]
) -> list[Outcome]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow so Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
