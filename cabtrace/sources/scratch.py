"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cabtrace.sources.files import discard, delete_on_exit

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Writer options for tables with one row per GPS fix. Parquet v2 delta-encodes IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabtrace-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark)}/cabtrace-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a cached or checkpointed DataFrame, a Parquet table gives Spark size statistics for join
    planning and supports column pruning. The table exists until it is released, or until its
    `scratch_scope` or the application ends. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    rows.write.options(**options or {}).parquet(folder, mode="errorifexists")
    delete_on_exit(spark, folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _scratch_dirs[materialized_df] = folder
    _scope.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables created by `materialize` that are no longer needed.

    Other DataFrames are ignored, so this never deletes a caller's data.
    """
    for df in tables:
        if folder := _scratch_dirs.pop(df, None):
            discard(df.sparkSession, folder)


def replace_materialized(
    previous_df: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize the next state of an iteration and release the previous one."""
    next_df = materialize(rows, label)
    release(previous_df)
    return next_df


def materialize_only(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `build` and release any intermediate tables it created."""
    with scratch_scope():
        result_df = materialize(build(), label)
        _scope.get().remove(result_df)
    _scope.get([]).append(result_df)
    return result_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all tables materialized inside the block when it exits."""
    tables: list[DataFrame] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*tables)
