"""Test the fleet report on seven synthetic trips against hand-calculated results.

All points lie due north of the central landmark, where 0.01 degrees of latitude is 1,111.949 m.

    trip taxi start (UTC)          origins         idx: point
    1    7    2022-07-01 23:59:30  caller, stand   0: centre, 1: far, 2: farther
    2    7    2022-07-02 00:10:00  stand           2: centre, 6: near
    3    7    2022-07-02 00:11:00  -               -
    4    7    2022-07-02 06:00:00  -               0: far
    5    8    2022-07-01 23:59:35  stand           0: centre, 1: missing from gps_points
    6    8    2022-07-02 22:59:45  caller          0: farther, 1: far, 2: far
    7    9    2022-12-01 17:30:00  -               0: farther, 8: far
"""

from datetime import date, datetime

import pytest

from cabtrace.jobs import reports
from cabtrace.jobs.summaries import TripSummaries
from cabtrace.schemas import SCHEMAS
from cabtrace.sources.tables import create_small_df
from cabtrace.store import Store
from tests.helpers import LAT, LON, assert_rows_equal, collect_rows, write_input_tables

pytestmark = pytest.mark.side_by_side

CENTRE, NEAR, FAR, FARTHER, LOST = range(5)
FAR_KM = 1.1119492664

EXPECTED = {
    "dataset_counts": [(7, 3, 4)],
    "avg_trips_per_taxi": [(2.33,)],
    "top_taxis": [(7, 4), (8, 2), (9, 1)],
    # Taxi 8 has one trip each of call types A and B; ties are broken alphabetically.
    "top_call_type": [(7, "C", 2), (8, "A", 1), (9, "C", 1)],
    # Trip 3 has no endpoints and trip 5 has an unknown endpoint. The idx gaps in trips 2 and 7
    # count towards duration.
    "call_type_profile": [
        ("Call", 0.5, 1.67, 0.0, 0.0, 0.0, 100.0),
        ("Stand", 1.0, 0.04, 100.0, 0.0, 0.0, 0.0),
        ("Street", 1.0, 0.56, 0.0, 50.0, 50.0, 0.0),
    ],
    # Taxi 7's 90 s is exactly 0.025 h, which rounds up to tie with taxi 9's 120 s.
    "taxi_totals": [(7, 0.03, 2.27), (9, 0.03, 1.11), (8, 0.01, 1.11)],
    "trips_near_landmark": [(101,), (102,), (105,)],
    "invalid_trip_count": [(5,)],
    "close_pairs_by_start": [(7, 8)],
    "taxi_encounters": [(7, 8)],
    # Trip 1 ends at exactly midnight, and trip 5 ten seconds before.
    "midnight_crossers": [(101,)],
    # Trip 2 ends 44 m from its start, and trip 4 has a single fix.
    "circular_trips": [(102,), (104,)],
    # Taxi 7's idle gaps are 600 s, -30 s, and unknown (after the trip with no fixes).
    "top_idle_taxis": [(8, 1379.92, 1), (7, 4.75, 3)],
}

# Local time (Europe/Lisbon) is UTC+1 in summer and UTC in December.
EXPECTED_IN_TOWN = {
    "midnight_crossers": [(106,)],
    "call_type_profile": [
        ("Call", 0.5, 1.67, 50.0, 0.0, 0.0, 50.0),
        *EXPECTED["call_type_profile"][1:],
    ],
    "daily_fleet_report": [
        (date(2022, 7, 2), "Call", 2, 2, 1, 0, 0, 1, 60, 1, 3 * FAR_KM),
        (date(2022, 7, 2), "Stand", 2, 2, 2, 0, 0, 0, 30, 0, 0.04 * FAR_KM),
        (date(2022, 7, 2), "Street", 2, 1, 1, 1, 0, 0, 0, 0, 0.0),
        (date(2022, 12, 1), "Street", 1, 1, 0, 0, 1, 0, 15, 0, FAR_KM),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    trips = {
        1: (7, datetime(2022, 7, 1, 23, 59, 30), {0: CENTRE, 1: FAR, 2: FARTHER}),
        2: (7, datetime(2022, 7, 2, 0, 10), {2: CENTRE, 6: NEAR}),
        3: (7, datetime(2022, 7, 2, 0, 11), {}),
        4: (7, datetime(2022, 7, 2, 6), {0: FAR}),
        5: (8, datetime(2022, 7, 1, 23, 59, 35), {0: CENTRE, 1: LOST}),
        6: (8, datetime(2022, 7, 2, 22, 59, 45), {0: FARTHER, 1: FAR, 2: FAR}),
        7: (9, datetime(2022, 12, 1, 17, 30), {0: FARTHER, 8: FAR}),
    }
    return write_input_tables(
        tmp_path_factory.mktemp("by-hand"),
        trips=[
            (n, 100 + n, taxi, start, "A", False)
            for n, (taxi, start, _) in trips.items()
        ],
        trip_paths=[
            (n, point, idx)
            for n, trip in trips.items()
            for idx, point in trip[2].items()
        ],
        gps_points=[
            (n, LAT + lat_offset, LON)
            for n, lat_offset in enumerate([0, 0.0004, 0.01, 0.02])
        ],
        origin_calls=[(1, 2002), (6, 2002)],
        origin_stands=[(1, 15), (2, 15), (5, 15)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_matches_expected_rows(spark, folder, tmp_path, name):
    result_df = reports.save_analysis(name, Store(spark, folder), str(tmp_path))
    assert_rows_equal(
        result_df, EXPECTED[name], ordered=bool(reports.ANALYSES[name].order)
    )


@pytest.mark.parametrize("name", EXPECTED_IN_TOWN)
def test_analysis_in_local_timezone(spark, folder, tmp_path, name):
    reports.run_fleet_report(spark, folder, str(tmp_path), [name], zone="Europe/Lisbon")
    assert_rows_equal(spark.read.parquet(str(tmp_path / name)), EXPECTED_IN_TOWN[name])


def test_report_filters_by_trip_id_range(spark, folder, tmp_path):
    reports.run_fleet_report(
        spark, folder, str(tmp_path), ["top_taxis"], trip_ids=(3, 6)
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "top_taxis"))) == [
        (7, 2),
        (8, 2),
    ]


def test_rewrites_summaries_only_for_affected_trips(spark, folder, tmp_path):
    summaries = TripSummaries(Store(spark, folder), str(tmp_path))
    summaries.start_over()
    late_fixes = [
        (3, 0, LAT, LON),
        (3, 4, LAT + 0.01, LON),
        (4, 1, LAT + 0.0004, LON),
        (5, 1, 0.0, 0.0),
    ]
    summaries.add_fixes(create_small_df(spark, late_fixes, SCHEMAS["staged_fixes"]))
    delete_requests = [
        (1, 7, NEAR, datetime(2023, 1, 1)),
        (2, None, LOST, datetime(2023, 1, 1)),
    ]
    summaries.delete(
        create_small_df(spark, delete_requests, SCHEMAS["delete_requests"])
    )
    summaries.recompute((2, 3))

    versions_df = spark.read.parquet(str(tmp_path / "summaries")).filter("batch_id > 0")
    rewritten = sorted(collect_rows(versions_df.select("batch_id", "trip_id")))
    assert rewritten == [(1, 3), (1, 4), (2, 2), (2, 4), (2, 7), (3, 2), (3, 3)]
    # The fix added to trip 4 is at the deleted point, so the trip has no net change.
    assert_rows_equal(
        summaries.read().select(
            "trip_id", "n_fixes", "duration_s", "route_m", "changed"
        ),
        [
            (1, 3, 30, 2_000 * FAR_KM, False),
            (2, 1, 0, 0.0, True),
            (3, 2, 60, 1_000 * FAR_KM, True),
            (4, 1, 0, 0.0, False),
            (5, 1, 0, 0.0, False),
            (6, 3, 30, 1_000 * FAR_KM, False),
        ],
    )
