"""Distributed byte-for-byte copying of table files between Arrow-supported file systems."""

import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.files import get_qualified_uri
from cabtrace.sources.tables import create_small_df

_CHUNK_BYTES = 8 << 20


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow can access the file system of `path`, e.g. local, HDFS, S3 or GCS."""
    try:
        file_system, fs_path = fs.FileSystem.from_uri(get_qualified_uri(spark, path))
        file_system.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return False
    return True


def copy_files(spark: SparkSession, target_by_source: Mapping[str, str]) -> None:
    """Copy each source URI to its target URI.

    Each file is written to a temporary path and then renamed, so tasks can safely fail or rerun.
    """
    if target_by_source:
        paths_df = create_small_df(
            spark, list(target_by_source.items()), "source string, target string"
        )
        repartitioned_df = paths_df.repartition(
            min(len(target_by_source), get_shuffle_partitions(spark))
        )
        repartitioned_df.mapInArrow(_copy_file_batches, paths_df.schema).write.save(
            format="noop", mode="append"
        )


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, source_path), (target_fs, target_path) = map(
                fs.FileSystem.from_uri, row.values()
            )
            target_dir = target_path.rpartition("/")[0]
            temp_path = f"{target_dir}/.copy-{uuid.uuid4().hex}"
            target_fs.create_dir(target_dir)
            with (
                source_fs.open_input_stream(source_path, compression=None) as reader,
                target_fs.open_output_stream(temp_path, compression=None) as writer,
            ):
                while chunk := reader.read(_CHUNK_BYTES):
                    writer.write(chunk)
            target_fs.move(temp_path, target_path)
        yield batch
