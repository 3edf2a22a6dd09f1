"""Tests that the store layout avoids shuffles and scans without changing query results."""

import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cabtrace.jobs import load, maintain
from cabtrace.jobs import queries as jobs
from cabtrace.operators.skew import collect_key_hashes
from cabtrace.plans import extracts, fleet
from cabtrace.plans import queries as plans
from cabtrace.session import STORE_BUCKETS_CONF
from cabtrace.sources.point_uses import read_point_usage
from cabtrace.sources.tables import create_small_df, write_table
from cabtrace.store import Store
from tests.helpers import (
    LAT,
    LON,
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_physical_plan,
    raw_trips,
    make_record,
    collect_rows,
    create_isolated_session,
)
from tests.statements import REFERENCE_SQL

pytestmark = pytest.mark.side_by_side


def make_trip_in_month(month: int, record_no: int) -> tuple:
    start = int(datetime(2024, month, 5, tzinfo=UTC).timestamp()) + record_no
    track = [*[at()] * 5, at(record_no, 10), at(record_no, 20)]
    return make_record(
        record_no, track, start_epoch=start, origin_call=record_no, origin_stand=1
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Path:
    """Load two batches into a store. The second ends with a late-arriving January trip."""
    store_dir = tmp_path_factory.mktemp("layout") / "the town's store 100%"
    first_batch = [make_trip_in_month(1 + n // 21, n) for n in range(1, 41)]
    second_batch = [
        *(make_trip_in_month(3, n) for n in range(41, 60)),
        make_trip_in_month(1, 60),
    ]
    load.load_batch(
        raw_trips(create_isolated_session(spark, {STORE_BUCKETS_CONF: 3}), first_batch),
        str(store_dir),
    )
    load.load_batch(raw_trips(spark, second_batch), str(store_dir))
    return store_dir


@pytest.fixture(scope="module")
def clustered(spark, folders, tmp_path_factory) -> str:
    store_dir = tmp_path_factory.mktemp("clustered")
    for name in ("raw_trips", "staged_fixes", "delete_requests"):
        shutil.copy(f"{folders['awkward']}/{name}.parquet", store_dir)
    two_bucket_session = create_isolated_session(spark, {STORE_BUCKETS_CONF: 2})
    return maintain.cluster_store(
        Store(two_bucket_session, folders["awkward"]), str(store_dir)
    ).folder


def copy_with_corrupt_paths(
    source_dir: Path, target_dir: Path, but: str = "no file"
) -> str:
    shutil.copytree(source_dir, target_dir)
    for file in target_dir.glob("trip_paths.parquet/*/part-*"):
        if but not in str(file):
            file.write_bytes(b"unreadable")
    return str(target_dir)


def read_file_contents(store_dir: Path) -> dict[Path, bytes]:
    files = (
        file
        for file in store_dir.glob("*.parquet/**/part-*")
        if "load_log" not in str(file)
    )
    return {file.relative_to(store_dir): file.read_bytes() for file in files}


def test_trip_joins_and_aggregations_avoid_shuffle_after_append(cramped, loaded):
    store = Store(cramped, str(loaded))
    views = [
        store.attach_origins(store.trips),
        store.path_bounds(),
        store.trip_spans(),
        store.paths_by_trip().join(store.trips, "trip_id"),
        fleet.count_points_per_trip(store),
    ]
    assert not any("Exchange" in get_physical_plan(view) for view in views)
    assert [view.count() for view in views] == [60, 60, 60, 420, 60]
    assert not re.search(
        r"hashpartitioning\(trip_id", get_physical_plan(extracts.resolve_fixes(store))
    )


def test_trip_paths_are_sorted_and_readable_with_pyarrow(loaded):
    paths = pq.read_table(loaded / "trip_paths.parquet")
    assert (len(paths), paths.column_names) == (
        420,
        ["trip_id", "point_id", "idx", "start_month"],
    )
    for file in loaded.glob("trip_paths.parquet/*/part-*"):
        table = pq.ParquetFile(file).read()
        assert table == table.sort_by([("trip_id", "ascending"), ("idx", "ascending")])


def test_single_month_query_prunes_other_path_partitions(cramped, loaded, tmp_path):
    store = Store(
        cramped, copy_with_corrupt_paths(loaded, tmp_path / "copy", but="=202401")
    )
    fixes_df = extracts.get_fixes_for_period(
        store, datetime(2024, 1, 1), datetime(2024, 2, 1)
    )
    assert "dynamicpruning" in get_physical_plan(
        fixes_df
    ) and "hashpartitioning(trip_id" not in get_physical_plan(fixes_df)
    assert_rows_equal(
        fixes_df.groupBy("trip_id").count(), [(n, 7) for n in [*range(1, 21), 60]]
    )


def test_hot_points_are_detected_without_scanning_paths(cramped, loaded, tmp_path):
    store = Store(cramped, copy_with_corrupt_paths(loaded, tmp_path / "copy"))
    (tmp_path / "copy/trip_paths.parquet/_point-uses-00000002-stopped.json").write_text(
        "[42"
    )
    centre_df = store.points.filter(f"longitude = {LON}D AND latitude = {LAT}D")
    assert store.hot_points() == collect_key_hashes(centre_df, ["point_id"])
    usage = read_point_usage(cramped, store.folder)
    assert (usage.total, usage.counts[centre_df.first().point_id]) == (420, 300)


@pytest.mark.parametrize("session", ["plain", "cramped"])
def test_delete_rewrites_only_affected_files(spark, cramped, loaded, tmp_path, session):
    store = Store(spark if session == "plain" else cramped, str(loaded))
    requests_df = create_small_df(
        store.spark, [(45, None), (999, -1)], "trip_id long, point_id long"
    )
    updated_store = maintain.delete_cascade(
        store, requests_df, str(tmp_path / "new 100%")
    )
    old_files = read_file_contents(loaded)
    new_files = read_file_contents(tmp_path / "new 100%")
    rewritten = sorted(
        file.parts[0] for file in old_files if new_files.get(file) != old_files[file]
    )
    assert rewritten == sorted(
        f"{name}.parquet" for name in store.tables() if name != "gps_points"
    )
    assert_rows_equal(
        updated_store.paths, collect_rows(store.paths.filter("trip_id != 45"))
    )
    assert "Exchange" not in get_physical_plan(
        Store(cramped, updated_store.folder).trip_spans()
    )
    assert read_point_usage(spark, updated_store.folder) == read_point_usage(
        spark, store.folder
    )


def test_copy_store_respects_trip_id_range(spark, loaded, tmp_path):
    copied_store = maintain.copy_store(
        Store(spark, str(loaded), trip_ids=(3, 4)), str(tmp_path)
    )
    assert_rows_equal(fleet.count_points_per_trip(copied_store), [(3, 7), (4, 7)])


@pytest.mark.parametrize(
    "query",
    [
        jobs.append_trip_batch,
        jobs.resume_stopped_load,
        jobs.delete_cascade,
        jobs.export_nested_trips,
        jobs.taxi_encounters,
        plans.fixes_in_period,
        plans.fixes_in_box,
        plans.trip_endpoints,
        plans.check_store_constraints,
    ],
)
def test_clustered_store_matches_reference_sql(cramped, folders, clustered, query):
    assert_matches_sql(
        query(cramped, clustered), REFERENCE_SQL[query], folders["awkward"]
    )
