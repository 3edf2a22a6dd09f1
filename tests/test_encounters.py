"""Test that joining on stays preserves every encounter and convoy among queued taxis."""

import random
from datetime import date, datetime, timedelta

import pytest

from cabtrace.jobs import queries as jobs
from cabtrace.operators.proximity import proximity_join
from cabtrace.plans import queries as plans
from cabtrace.plans.encounters import stays
from cabtrace.session import MAX_ROWS_PER_KEY_CONF
from cabtrace.store import Store
from cabtrace.streaming import queries as streaming
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_record,
    create_isolated_session,
    write_input_tables,
)
from tests.statements import REFERENCE_SQL


@pytest.fixture(scope="module")
def queue(tmp_path_factory) -> str:
    """Write a store where taxis queue near midnight at two points 4 m apart, leave, and requeue."""
    rng = random.Random(11)
    trips = []
    paths = []
    point_ids = {}
    for trip_id in range(60):
        num_stationary_fixes = rng.randrange(1, 120)
        offset_m = rng.choice([0, 0, 4])
        track = (
            [at(offset_m)] * num_stationary_fixes
            + [at(150 * n) for n in range(1, 5)]
            + [at(750)] * 30
        )
        departure_time = datetime(2022, 6, 2) + timedelta(
            seconds=rng.randrange(-300, 900)
        )
        start_time = departure_time - timedelta(seconds=15 * num_stationary_fixes)
        trips.append((trip_id, trip_id, trip_id % 50, start_time, "A", False))
        for idx, fix in enumerate(track):
            if rng.random() > 0.01:
                paths.append(
                    (trip_id, point_ids.setdefault(tuple(fix), len(point_ids)), idx)
                )
    points = [(point_id, lat, lon) for (lon, lat), point_id in point_ids.items()]
    input_dir = tmp_path_factory.mktemp("queue")
    return write_input_tables(
        input_dir, trips=trips, trip_paths=paths, gps_points=points
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows_per_key", [500, 200_000])
@pytest.mark.parametrize(
    "query",
    [
        jobs.taxi_encounters,
        plans.proximity_join,
        plans.encounter_groups,
        plans.convoy_trips,
    ],
)
def test_joining_stationary_fixes_as_stays_is_lossless(
    spark, queue, query, rows_per_key
):
    result_df = query(
        create_isolated_session(spark, {MAX_ROWS_PER_KEY_CONF: rows_per_key}), queue
    )
    assert result_df.count() > 10
    assert_matches_sql(result_df, REFERENCE_SQL[query], queue)


@pytest.mark.side_by_side
def test_multi_day_stay_counts_as_encounter_on_each_day(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        trips=[(n, n, n, datetime(2022, 6, 1, 23, 0, n), "A", False) for n in (1, 2)],
        trip_paths=[(taxi, 0, idx) for taxi in (1, 2) for idx in range(6_500)],
        gps_points=[(0, *reversed(at()))],
    )
    groups_df = plans.encounter_groups(
        create_isolated_session(spark, {MAX_ROWS_PER_KEY_CONF: 500}), input_dir
    )
    assert_rows_equal(
        groups_df,
        [(date(2022, 6, d), taxi, 1, 2, 1) for d in (1, 2, 3) for taxi in (1, 2)],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("fixes", [24, 240])
def test_join_row_count_does_not_grow_with_stay_duration(spark, tmp_path, fixes):
    input_dir = write_input_tables(
        tmp_path,
        trips=[
            (n, n, n, datetime(2022, 6, 1, 12, 0, n % 5), "A", False) for n in range(20)
        ],
        trip_paths=[(taxi, 0, idx) for taxi in range(20) for idx in range(fixes)],
        gps_points=[(0, *reversed(at()))],
    )
    joined_df = proximity_join(stays(Store(spark, input_dir)), radius_m=5, within_s=5)
    assert_rows_equal(joined_df.select("meetings"), [(fixes,)] * 190)


@pytest.mark.side_by_side
def test_stream_counts_all_queue_encounters_around_midnight(spark, tmp_path):
    rng = random.Random(12)
    stationary_tracks = [
        [at(rng.choice([0, 4]))] * rng.choice([1, 3, 50, 6_000]) for _ in range(30)
    ]
    records = [
        make_record(
            n,
            [*track, at(90), at()],
            taxi_id=n % 25,
            start_epoch=rng.randrange(-100, 20),
        )
        for n, track in enumerate(stationary_tracks)
    ]
    input_dir = write_input_tables(tmp_path, raw_trips=records)
    query = streaming.stream_taxi_encounters
    assert_matches_sql(query(spark, input_dir), REFERENCE_SQL[query], input_dir)
