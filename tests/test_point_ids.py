"""Tests for assigning point IDs to GPS fixes in one sort, which is skipped for duplicate batches."""

import pytest

from cabtrace.jobs import load
from cabtrace.jobs.normalize import index_fixes
from cabtrace.session import (
    MAX_BROADCAST_BYTES_CONF,
    MAX_ROWS_PER_KEY_CONF,
    ROWS_PER_TASK_CONF,
)
from cabtrace.sources import scratch
from cabtrace.sources.tables import create_small_df
from tests.helpers import (
    assert_rows_equal,
    at,
    raw_trips,
    make_record,
    collect_rows,
    create_isolated_session,
)

COORDINATE_SCHEMA = "longitude double, latitude double"


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "settings", [{}, {MAX_ROWS_PER_KEY_CONF: 10, MAX_BROADCAST_BYTES_CONF: 0}]
)
def test_hot_and_rare_coordinates_get_existing_or_next_point_id(spark, settings):
    session = create_isolated_session(spark, {ROWS_PER_TASK_CONF: 20, **settings})
    coordinates = [at(0)] * 90 + [at(1)] * 70 + [at(n // 2) for n in range(4, 60)]
    coordinates += [[0.0, 0.0], [-0.0, 0.0]]
    fixes = [(n, *coordinate) for n, coordinate in enumerate(coordinates)]
    existing_points = [(7, *at(0)), (8, *at(5)), (9, *at(999))]
    indexed = index_fixes(
        create_small_df(session, fixes, f"idx int, {COORDINATE_SCHEMA}"),
        create_small_df(
            session, existing_points, f"point_id bigint, {COORDINATE_SCHEMA}"
        ),
        after_id=10,
    )
    new_points = collect_rows(
        indexed.new_points.select("point_id", "longitude", "latitude")
    )
    assert sorted(point[0] for point in new_points) == list(range(11, 40))
    id_by_coordinate = {point[1:]: point[0] for point in existing_points + new_points}
    expected_ids = [id_by_coordinate[fix[1:]] for fix in fixes]
    assert_rows_equal(indexed.paths, enumerate(expected_ids))
    assert_rows_equal(
        indexed.uses,
        [(point_id, expected_ids.count(point_id)) for point_id in set(expected_ids)],
    )


def test_duplicate_batch_is_detected_before_processing_fixes(
    spark, tmp_path, monkeypatch
):
    raw_df = raw_trips(spark, [make_record(1, [at(), at(5)])])
    load.load_batch(raw_df, str(tmp_path))
    scratch_names = []
    real_scratch_folder = scratch.scratch_folder
    monkeypatch.setattr(
        scratch,
        "scratch_folder",
        lambda *args: scratch_names.append(args[1]) or real_scratch_folder(*args),
    )
    assert load.load_batch(raw_df, str(tmp_path)).repeated
    assert scratch_names == ["staged-batch", "numbered-batch"]
