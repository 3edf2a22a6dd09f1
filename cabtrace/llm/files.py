"""Direct file I/O from tasks, on any file system supported by both Spark and Arrow.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows to
the folder's catalog, and readers only open files listed there, so orphaned files from failed or
duplicate attempts are never read.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cabtrace.sources.files import get_qualified_uri, ensure_directory, glob_paths

CATALOG = "catalog.parquet"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return a vocabulary file's path on the submitting machine, by default in $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` and return its URI. Raise FileExistsError if it has committed output."""
    if glob_paths(spark, f"{folder}/{CATALOG}/part-*"):
        raise FileExistsError(f"{folder} already holds a finished output.")
    ensure_directory(spark, folder)
    return get_qualified_uri(spark, folder)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{CATALOG}")


def task_file_name(index: int, suffix: str) -> str:
    """Generate a file name unique to this task attempt that sorts by partition, then `index`."""
    return f"part-{TaskContext.get().partitionId():07d}-{index:05d}-{os.urandom(8).hex()}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
