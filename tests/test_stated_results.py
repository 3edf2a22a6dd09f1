"""Tests that every query matches its reference SQL on sample, edge-case and empty tables."""

import inspect

import pytest

from cabtrace.jobs import queries as jobs
from cabtrace.plans import queries as plans
from cabtrace.streaming import queries as streaming
from tests.helpers import assert_matches_sql
from tests.statements import REFERENCE_SQL

ORDERED_QUERIES = {
    jobs.top_taxis,
    jobs.call_type_profile,
    jobs.taxi_totals,
    jobs.trips_near_landmark,
    jobs.midnight_crossers,
    jobs.circular_trips,
    jobs.top_idle_taxis,
    plans.preview_trips,
    plans.similar_trip_search,
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["awkward", "tiny", "empty"])
def test_query_matches_reference_sql(spark, folders, tmp_path, tables, query):
    input_dir, extra_args = folders[tables], []
    if tables == "awkward" and "out_dir" in inspect.signature(query).parameters:
        # Check idempotency: a rerun into the same output directory must also match the reference.
        extra_args = [str(tmp_path)]
        query(spark, input_dir, *extra_args)
    assert_matches_sql(
        query(spark, input_dir, *extra_args),
        REFERENCE_SQL[query],
        input_dir,
        query in ORDERED_QUERIES,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query",
    [
        jobs.taxi_totals,
        jobs.close_pairs_by_start,
        jobs.delete_cascade,
        jobs.append_trip_batch,
        jobs.trips_near_landmark,
        plans.stand_profile,
        plans.detour_trips,
        plans.landmark_visits,
        plans.convoy_trips,
        plans.encounter_groups,
        streaming.stream_taxi_encounters,
    ],
)
def test_splitting_hot_keys_preserves_results(cramped, folders, query):
    result_df = query(cramped, folders["awkward"])
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, REFERENCE_SQL[query], folders["awkward"])
