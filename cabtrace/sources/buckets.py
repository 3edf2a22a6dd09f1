"""Read and write Parquet directories that are bucketed and sorted by trip_id.

Joins and aggregations on trip_id over these tables need no shuffle. Spark reads bucketing metadata
only from a catalog, so a directory is registered as an external table while it is being opened or
written, and the table is then dropped. The bucket count is stored in the name of an empty marker
file. Parquet readers ignore the marker and can read the directory as a regular table.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import month, year

from cabtrace.schemas import SCHEMAS, STORE_KEYS
from cabtrace.session import estimate_task_count
from cabtrace.sources.files import get_qualified_path, glob_paths, write_text

TRIP_BUCKETED_TABLES = [name for name, key in STORE_KEYS.items() if key[0] == "trip_id"]

# The bucketed trip_paths table is also partitioned by trip start month, such as 202403.
MONTH_COLUMN = "start_month"

_BUCKET_MARKER_PREFIX = "_buckets-"


def start_month(start_time: Column | str = "start_time") -> Column:
    return (year(start_time) * 100 + month(start_time)).alias(MONTH_COLUMN)


def get_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of the table at `path`, or None if it is not bucketed."""
    marker_paths = glob_paths(spark, f"{path}/{_BUCKET_MARKER_PREFIX}*")
    return int(marker_paths[0].rpartition("-")[2]) if marker_paths else None


def read_bucketed(spark: SparkSession, path: str, name: str, buckets: int) -> DataFrame:
    """Read the table's current files. trip_paths also includes the start_month partition column."""
    with _temp_external_table(spark, path, name, buckets, {}) as table:
        return spark.table(table)


def write_bucketed(
    df: DataFrame,
    path: str,
    name: str,
    buckets: int,
    overwrite: bool,
    options: Mapping,
    estimated_rows: int = 0,
) -> None:
    """Write one file per bucket, or per bucket and start_month partition for trip_paths.

    If `estimated_rows` is large, each bucket is split across several tasks and files.
    """
    spark = df.sparkSession
    marker_path = f"{path}/{_BUCKET_MARKER_PREFIX}{buckets}"
    task_count = estimate_task_count(spark, estimated_rows, multiple_of=buckets)
    if not overwrite and get_bucket_count(spark, path) is None:
        write_text(spark, marker_path, "")
    write_options = {"partitionOverwriteMode": "static", **options}
    with _temp_external_table(spark, path, name, buckets, write_options) as table:
        columns = [*SCHEMAS[name].names, *[MONTH_COLUMN] * (name == "trip_paths")]
        df.select(columns).repartition(task_count, "trip_id").write.insertInto(
            table, overwrite
        )
    if overwrite:
        write_text(spark, marker_path, "")


@contextmanager
def _temp_external_table(
    spark: SparkSession, path: str, name: str, buckets: int, options: Mapping
) -> Iterator[str]:
    """Register `path` as an external table and yield its name.

    The table is dropped on exit, which leaves its data files in place.
    """
    table = f"spark_catalog.default.cabtrace_{uuid.uuid4().hex}"
    catalog_session = _get_catalog_session(spark)
    table_options = {"path": get_qualified_path(spark, path), **options}
    catalog_session.sql(
        f"""
        CREATE TABLE {table} ({SCHEMAS[name].toDDL()}) USING parquet
        OPTIONS ({", ".join(f"{_quote_sql_literal(key)} {_quote_sql_literal(value)}" for key, value in table_options.items())})
        {f"PARTITIONED BY ({MONTH_COLUMN} int)" if name == "trip_paths" else ""}
        CLUSTERED BY (trip_id) SORTED BY ({", ".join(STORE_KEYS[name])}) INTO {buckets} BUCKETS"""
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


@lru_cache(maxsize=4)
def _get_catalog_session(spark: SparkSession) -> SparkSession:
    """Return a session whose tables discover partitions from the filesystem, not the catalog."""
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    return session


def _quote_sql_literal(value: object) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", str(value)) + "'"
