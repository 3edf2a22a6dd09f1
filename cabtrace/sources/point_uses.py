"""Heavy-hitter summary of point usage, stored alongside the bucketed `trip_paths` files.

Each write of path rows merges its summary with the latest one and saves a new version, so readers
open only one file. The summary only guides join salting and never affects query results.
"""

import json

from pyspark.sql import SparkSession

from cabtrace.operators.heavy_hitters import HeavyHitters, get_summary_capacity
from cabtrace.sources.buckets import get_bucket_count
from cabtrace.sources.files import glob_paths, read_text, write_text
from cabtrace.sources.tables import table_path


def read_point_usage(spark: SparkSession, folder: str) -> HeavyHitters | None:
    """Read the store's latest summary, skipping files truncated by an interrupted write."""
    for path in reversed(glob_paths(spark, _summary_path(folder, "*"))):
        try:
            total, error, counts = json.loads(read_text(spark, path))
        except ValueError:
            continue
        return HeavyHitters(
            total, error, {int(point_id): count for point_id, count in counts.items()}
        )
    return None


def merge_point_usage(
    spark: SparkSession, folder: str, summary: HeavyHitters, source: str
) -> None:
    """Merge the summary of new path rows into the stored one, at most once per `source`.

    Unbucketed path tables get no summary, since other tools may append rows to them.
    """
    existing_paths = glob_paths(spark, _summary_path(folder, "*"))
    already_merged = any(path.endswith(f"-{source}.json") for path in existing_paths)
    if already_merged or not get_bucket_count(spark, table_path(folder, "trip_paths")):
        return
    if previous_summary := read_point_usage(spark, folder):
        summary = previous_summary.merge(summary, get_summary_capacity(spark))
    write_text(
        spark,
        _summary_path(folder, f"{len(existing_paths):08d}-{source}"),
        json.dumps(summary),
    )


def _summary_path(folder: str, version: str) -> str:
    return f"{table_path(folder, 'trip_paths')}/_point-uses-{version}.json"
