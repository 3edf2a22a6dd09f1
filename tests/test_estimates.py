"""Test approximate analyses against brute-force results, within their stated error bounds."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cabtrace.plans import queries, sketches, traffic
from cabtrace.session import MAX_ROWS_PER_KEY_CONF
from cabtrace.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    query_parsed_records,
    collect_rows,
    create_isolated_session,
    load_tracks,
)

pytestmark = pytest.mark.side_by_side

parametrize_datasets = pytest.mark.parametrize("tables", ["small", "awkward"])


def get_cell(fix: list[float], cells_per_degree: int) -> tuple[int, int]:
    return math.floor(fix[0] * cells_per_degree), math.floor(fix[1] * cells_per_degree)


def count_flows(input_dir: str, cells_per_degree: int) -> Counter:
    tracks = [track for track in load_tracks(input_dir).values() if len(track) >= 3]
    return Counter(
        (get_cell(t[0], cells_per_degree), get_cell(t[-1], cells_per_degree))
        for t in tracks
    )


@parametrize_datasets
def test_endpoint_geodesic(spark, folders, tables):
    input_dir = folders[tables]
    tracks = load_tracks(input_dir)
    distances = collect_rows(queries.endpoint_geodesic(spark, input_dir))
    assert (
        len(distances)
        == query_parsed_records(input_dir, "SELECT count(*) FROM records")[0][0]
    )
    for record_no, distance in distances:
        track = tracks.get(record_no)
        if not track or max(abs(track[0][1]), abs(track[-1][1])) > 90:
            assert distance is None
        elif track[0] == track[-1]:
            assert distance == 0
        else:
            assert distance == pytest.approx(
                brute_force.vincenty_m(track[0], track[-1]), rel=1e-5
            )


@parametrize_datasets
def test_simplified_tracks_meet_error_and_size_bounds(spark, folders, tables):
    input_dir = folders[tables]
    tracks = load_tracks(input_dir)
    retained_count = 0
    reference_count = 0
    simplified = collect_rows(queries.simplify_trajectories(spark, input_dir))
    assert sorted(row[:2] for row in simplified) == sorted(
        (n, len(t)) for n, t in tracks.items()
    )
    for record_no, n_fixes, retained_indices in simplified:
        xy = brute_force.project_to_plane(tracks[record_no])
        assert retained_indices == sorted({0, *retained_indices, n_fixes - 1})
        for endpoints in pairwise(retained_indices):
            assert brute_force.distances_to_segment(xy, *endpoints).max(initial=0) <= 20
        retained_count += len(retained_indices)
        reference_count += len(brute_force.douglas_peucker(xy, 0, n_fixes - 1, 20))
    assert retained_count <= reference_count * 1.01


@parametrize_datasets
def test_cell_flow_rank(spark, folders, tables):
    input_dir = folders[tables]
    edges = count_flows(input_dir, 256)
    ranked = collect_rows(queries.cell_flow_rank(spark, input_dir))
    scores = {row[:2]: row[4] for row in ranked}
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=0.001)
    for endpoint in (0, 1):
        trip_counts = Counter({row[:2]: row[2 + endpoint] for row in ranked})
        assert trip_counts == Counter(edge[endpoint] for edge in edges.elements())


@parametrize_datasets
def test_flow_districts_are_deterministic_and_near_louvain_modularity(
    spark, folders, tables
):
    input_dir = folders[tables]
    edges = Counter(
        {
            edge: n
            for edge, n in count_flows(input_dir, 128).items()
            if edge[0] != edge[1]
        }
    )
    districts = collect_rows(queries.flow_districts(spark, input_dir))
    weighted_degrees = Counter(cell for edge in edges.elements() for cell in edge)
    assert {row[:2]: row[2] for row in districts} == weighted_degrees
    modularity = brute_force.modularity(edges, {row[:2]: row[3] for row in districts})
    assert (
        modularity >= brute_force.modularity(edges, brute_force.louvain(edges)) - 0.05
    )
    session = create_isolated_session(
        spark, {MAX_ROWS_PER_KEY_CONF: 10, "spark.sql.shuffle.partitions": 3}
    )
    repartitioned_df = read_table(session, input_dir, "raw_trips").repartition(
        3, "start_epoch"
    )
    assert_rows_equal(traffic.detect_flow_districts(repartitioned_df), districts)


@parametrize_datasets
def test_similar_route_matches_are_valid_and_near_optimal(spark, folders, tables):
    input_dir = folders[tables]
    trip_ids = dict(
        query_parsed_records(
            input_dir, "SELECT record_no, original_trip_id FROM records"
        )
    )
    routes = {
        n: {get_cell(fix, 256) for fix in track}
        for n, track in load_tracks(input_dir).items()
    }
    routes = {n: cells for n, cells in routes.items() if len(cells) >= 5}

    def jaccard_similarity(a: int, b: int) -> float:
        intersection_size = len(routes[a] & routes[b])
        return intersection_size / (len(routes[a]) + len(routes[b]) - intersection_size)

    matches = collect_rows(queries.approx_similar_routes(spark, input_dir))
    assert sorted(row[:2] for row in matches) == sorted(
        (n, len(c)) for n, c in routes.items()
    )
    within_tolerance = []
    for record_no, _, match, score in matches:
        assert (match is None) == (score is None)
        if match is not None:
            assert (
                trip_ids[match] != trip_ids[record_no]
                and score == jaccard_similarity(record_no, match) >= 0.6
            )
        best_score = max(
            jaccard_similarity(record_no, other)
            for other in routes
            if trip_ids[other] != trip_ids[record_no]
        )
        if best_score >= 0.7:
            within_tolerance.append((score or 0) >= best_score - 0.1)
    assert np.mean(within_tolerance) >= 0.95


@parametrize_datasets
def test_approx_distinct_counts_for_monthly_and_merged_sketches(
    spark, folders, tables, tmp_path
):
    input_dir = folders[tables]

    def get_exact_counts(month_pattern: str) -> tuple:
        counts_sql = "count(DISTINCT record_no), count(idx), count(DISTINCT (longitude, latitude))"
        return query_parsed_records(
            input_dir,
            f"""SELECT {counts_sql} FILTER (idx IS NOT NULL), count(DISTINCT taxi_id)
                FROM records LEFT JOIN record_fixes USING (record_no, taxi_id)
                WHERE strftime(start_time, '%Y-%m') SIMILAR TO '{month_pattern}'""",
        )[0]

    def assert_close(estimate: tuple, expected: tuple) -> None:
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)

    estimates = collect_rows(
        queries.approx_distinct_counts(spark, input_dir, str(tmp_path))
    )
    assert sum(row[1] for row in estimates) == 2 * get_exact_counts(".*")[0]
    for month, *estimate in estimates:
        assert_close(
            tuple(estimate), get_exact_counts(".*" if month == "all" else month)
        )

    summaries_df = spark.read.parquet(str(tmp_path / "monthly_summaries"))
    merged = collect_rows(
        sketches.estimate_counts_for_months(summaries_df, ["2023-03", "2023-10"])
    )
    assert_close(merged[0], get_exact_counts("2023-03|2023-10"))


@parametrize_datasets
def test_quantiles_are_observed_values_within_rank_error(spark, folders, tables):
    input_dir = folders[tables]
    trips = query_parsed_records(
        input_dir,
        """SELECT CASE WHEN origin_call NOTNULL THEN 'A' WHEN origin_stand NOTNULL THEN 'B' ELSE 'C'
                  END, duration_s, route_m FROM records JOIN routes USING (record_no)""",
    )
    quantiles = collect_rows(queries.approx_trip_quantiles(spark, input_dir))
    assert {row[:2] for row in quantiles} == {
        (t, pct) for t in "ABC" for pct in (50, 90, 99)
    }
    for call_type, pct, count, *estimates in quantiles:
        metrics = np.array([trip[1:] for trip in trips if trip[0] == call_type])
        assert count == len(metrics)
        for values, estimate in zip(metrics.T, estimates):
            assert np.abs(values - estimate).min() < 1e-6
            assert np.mean(values < estimate - 1e-6) * 100 <= pct + 0.5
            assert np.mean(values <= estimate + 1e-6) * 100 >= pct - 0.5


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.endpoint_geodesic, []),
        (queries.simplify_trajectories, []),
        (queries.cell_flow_rank, []),
        (queries.flow_districts, []),
        (queries.approx_similar_routes, []),
        (queries.approx_trip_quantiles, []),
        (queries.approx_distinct_counts, [("all", 0, 0, 0, 0)]),
    ],
)
def test_empty_input(spark, folders, query, expected):
    assert_rows_equal(query(spark, folders["empty"]), expected)
