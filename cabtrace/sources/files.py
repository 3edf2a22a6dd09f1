"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any path Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if missing. Given a schema, Spark reads a new one as an empty table."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, suitable for comparisons."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path without percent-encoding."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)


def discard(spark: SparkSession, path: str) -> None:
    """Immediately delete a scratch directory created by this application."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
