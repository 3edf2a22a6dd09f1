"""Tests that store rewrites scale in task count, not task size (measured as rows per output file)."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabtrace.jobs import maintain
from cabtrace.session import (
    MAX_ROWS_PER_KEY_CONF,
    ROWS_PER_TASK_CONF,
    STORE_BUCKETS_CONF,
)
from cabtrace.sources.point_uses import read_point_usage
from cabtrace.store import Store
from tests.helpers import (
    assert_rows_equal,
    at,
    get_physical_plan,
    create_isolated_session,
    write_input_tables,
)

pytestmark = pytest.mark.side_by_side

TASK_ROWS = 150
# Trip 0 and point 1 are missing, point 0 is a hot key, and points 600 and above are unreferenced.
TRIPS = [(n, n, 1, datetime(2022, 6, 1), "A", False) for n in range(1, 300)]
PATHS = [
    (n, point, idx)
    for n in range(300)
    for idx, point in enumerate([0, 2 * n, 2 * n + 1, 1])
]
POINTS = [(n, *reversed(at(n, n % 30))) for n in range(900) if n != 1]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    tables = {"trips": TRIPS, "trip_paths": PATHS, "gps_points": POINTS}
    settings = {
        ROWS_PER_TASK_CONF: TASK_ROWS,
        STORE_BUCKETS_CONF: 2,
        MAX_ROWS_PER_KEY_CONF: 50,
    }
    settings |= {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    store_dir = write_input_tables(tmp_path_factory.mktemp("store"), **tables)
    return Store(create_isolated_session(spark, settings), store_dir)


def max_file_row_count(directory: Path) -> int:
    return max(pq.read_metadata(file).num_rows for file in directory.rglob("part-*"))


def test_clustering_splits_large_bucket_across_tasks(store, tmp_path):
    clustered = maintain.cluster_store(store, str(tmp_path))
    assert max_file_row_count(tmp_path) <= 1.6 * TASK_ROWS
    assert_rows_equal(clustered.paths, PATHS)
    assert_rows_equal(clustered.points, POINTS)
    joined_df = clustered.paths.join(clustered.trips, "trip_id")
    assert "Exchange" not in get_physical_plan(
        joined_df
    ) and joined_df.count() == 4 * len(TRIPS)
    assert read_point_usage(store.spark, clustered.folder).counts[0] == 301


def test_repair_splits_large_store_across_tasks(store, tmp_path):
    repaired = maintain.repair_store(store, str(tmp_path))
    assert max_file_row_count(tmp_path) <= 1.6 * TASK_ROWS
    assert_rows_equal(
        repaired.paths, [row for row in PATHS if row[0] != 0 and row[1] != 1]
    )
    assert_rows_equal(repaired.points, [point for point in POINTS if point[0] < 600])
