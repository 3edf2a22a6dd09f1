"""Tests for model accuracy on held-out trips, target leakage and recovery of synthetic patterns."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from cabtrace.models import queries
from cabtrace.models.regression import DestinationModel
from cabtrace.models.unusual_routes import score_unusual_routes
from cabtrace.models.zones import ZoneModel
from cabtrace.plans.places import extract_pickups
from cabtrace.sources.tables import read_table
from tests import awkward, brute_force
from tests.helpers import (
    at,
    query_parsed_records,
    great_circle_m,
    raw_trips,
    make_record,
    collect_rows,
    write_input_tables,
)

pytestmark = pytest.mark.side_by_side

TRAINING_FILTER = "start_time < '2024-01-01'"


def test_destination_model_beats_last_position_and_median_baselines(spark, small_dir):
    from_clause = "FROM records WHERE n >= 16 AND"
    median_destination = query_parsed_records(
        small_dir,
        f"SELECT median(end_lon), median(end_lat) {from_clause} {TRAINING_FILTER}",
    )[0]
    tracks = dict(
        query_parsed_records(
            small_dir, f"SELECT record_no, track {from_clause} NOT {TRAINING_FILTER}"
        )
    )
    predictions = collect_rows(queries.predict_destination(spark, small_dir))

    assert {row[0]: list(row[1:3]) for row in predictions} == {
        n: t[-1] for n, t in tracks.items()
    }
    errors = [great_circle_m(row[1:3], row[3:5]) for row in predictions]
    assert [row[5] for row in predictions] == pytest.approx(errors)
    last_position_error = np.median(
        [great_circle_m(track[11], track[-1]) for track in tracks.values()]
    )
    median_baseline_error = np.median(
        [great_circle_m(median_destination, track[-1]) for track in tracks.values()]
    )
    assert np.median(errors) <= 0.85 * min(last_position_error, median_baseline_error)


def test_destination_prediction_uses_only_first_twelve_fixes(spark, tiny_dir):
    model = DestinationModel.fit(read_table(spark, tiny_dir, "raw_trips"))
    prefix = [at(80 * n) for n in range(12)]
    trips_df = raw_trips(
        spark, [make_record(1, prefix), make_record(2, prefix + [at(0, 9_000)] * 9)]
    )
    first, second = collect_rows(model.predict(trips_df).select("pred_lon", "pred_lat"))
    assert first == second and first[0] > prefix[-1][0]


def test_duration_model_beats_median_baseline(spark, small_dir):
    from_clause = "FROM records WHERE n >= 3 AND"
    median_duration = query_parsed_records(
        small_dir, f"SELECT median(duration_s) {from_clause} {TRAINING_FILTER}"
    )[0][0]
    predictions = collect_rows(queries.predict_trip_duration(spark, small_dir))
    held_out = query_parsed_records(
        small_dir, f"SELECT record_no, duration_s {from_clause} NOT {TRAINING_FILTER}"
    )
    assert sorted(row[:2] for row in predictions) == sorted(held_out)
    _, actual, predicted = np.array(predictions).T
    assert (predicted > 0).all()
    assert np.median(abs(actual - predicted)) <= 0.6 * np.median(
        abs(actual - median_duration)
    )


def test_demand_forecast_beats_per_type_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    type_and_date_sql = "if(origin_call NOTNULL, 'A', if(origin_stand NOTNULL, 'B', 'C')), start_time::DATE"
    trips = query_parsed_records(
        data_dir, f"SELECT {type_and_date_sql}, hour(start_time) // 6 FROM records"
    )
    history = [trip for trip in trips if trip[1] < date(2024, 2, 1)]
    num_slots = 4 * (date(2024, 2, 1) - min(trip[1] for trip in history)).days
    type_counts = Counter(trip[0] for trip in history)
    slot_counts = Counter(trips)

    forecast = collect_rows(queries.forecast_demand(spark, data_dir))
    assert len({row[:3] for row in forecast}) == len(forecast) == 348
    assert all(row[3] == slot_counts[row[:3]] and row[4] >= 0 for row in forecast)
    baseline_error = sum(
        (row[3] - type_counts[row[0]] / num_slots) ** 2 for row in forecast
    )
    assert sum((row[3] - row[4]) ** 2 for row in forecast) < 0.9 * baseline_error


def test_call_type_model_beats_majority_class_baseline(spark, small_dir):
    label_sql = "CASE WHEN upper(trim(call_type)) IN ('A', 'B', 'C') THEN upper(trim(call_type)) END"
    trips = query_parsed_records(
        small_dir,
        f"SELECT record_no, {label_sql}, {TRAINING_FILTER} FROM records WHERE n > 0",
    )
    majority_class = Counter(t[1] for t in trips if t[1] and t[2]).most_common(1)[0][0]
    predictions = collect_rows(queries.infer_call_type(spark, small_dir))
    assert {row[:2] for row in predictions} == {
        t[:2] for t in trips if not (t[1] and t[2])
    }
    labelled = [row for row in predictions if row[1]]
    accuracy_gain = np.mean(
        [int(row[1] == row[2]) - int(row[1] == majority_class) for row in labelled]
    )
    assert accuracy_gain >= 0.15


def test_pickups_get_nearest_zone_with_error_comparable_to_k_means(spark, small_dir):
    rows = np.array(collect_rows(queries.cluster_pickup_zones(spark, small_dir)))
    points = rows[:, 1:3] * [83_719, 111_195]
    assigned_centroids = rows[:, 4:6] * [83_719, 111_195]
    assert sorted(zone for zone, *_ in np.unique(rows[:, 3:], axis=0)) == list(
        range(16)
    )
    sq_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    all_sq_distances = (
        (points[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert sq_distances == pytest.approx(all_sq_distances.min(axis=1))
    assert sq_distances.sum() <= 1.3 * brute_force.k_means_error(points, k=16, runs=10)


def test_zones_are_independent_of_input_partitioning(spark, tiny_dir):
    pickups_df = extract_pickups(read_table(spark, tiny_dir, "raw_trips"))
    assert ZoneModel.fit(pickups_df) == ZoneModel.fit(
        pickups_df.repartition(5, "taxi_id")
    )


@pytest.mark.parametrize("distinct, zones", [(1, 1), (3, 3), (18, 16)])
def test_zone_count_with_few_distinct_nearby_pickups(spark, distinct, zones):
    pickups_df = extract_pickups(
        raw_trips(spark, [make_record(n, [at(n % distinct)]) for n in range(40)])
    )
    assigned_df = ZoneModel.fit(pickups_df).assign(pickups_df)
    assert sorted(collect_rows(assigned_df.select("zone_no").distinct())) == [
        (n,) for n in range(zones)
    ]


def simulate_track(
    rng: random.Random, *waypoints: tuple[float, float]
) -> list[list[float]]:
    """Generate a piecewise linear track through waypoints in steps of about 70 m with GPS noise."""
    vertices = np.array(waypoints, dtype=float)
    cumulative_m = np.append(
        0, np.linalg.norm(np.diff(vertices, axis=0), axis=1).cumsum()
    )
    sample_offsets_m = np.arange(
        rng.uniform(0, 70), cumulative_m[-1], rng.uniform(60, 80)
    )
    east, north = (
        np.interp(sample_offsets_m, cumulative_m, axis) for axis in vertices.T
    )
    return [at(rng.gauss(x, 3), rng.gauss(y, 3)) for x, y in zip(east, north)]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = random.Random(6)
    normal_route = [(0, 0), (2_000, 0), (2_000, 1_000)]
    gps_jump_track = simulate_track(rng, *normal_route)
    gps_jump_track[9] = at(0, 900_000)
    anomalies = {
        1_000: simulate_track(
            rng, (0, 0), (2_000, 0), (0, 0), (2_000, 0), (0, 0), *normal_route[1:]
        ),
        1_001: [at()] * 800 + simulate_track(rng, *normal_route),
        1_002: gps_jump_track,
        1_003: simulate_track(rng, (0, 0), (0, 1_000), (2_000, 1_000)),
    }
    trips = {
        n: simulate_track(rng, *normal_route[:: 1 if n % 2 else -1]) for n in range(200)
    } | anomalies
    records = [make_record(*trip) for trip in trips.items()]
    duplicates = [(record_no, *records[-1][1:]) for record_no in (1_004, 1_005)]
    scored_df = score_unusual_routes(raw_trips(spark, records + duplicates))
    ranked = collect_rows(
        scored_df.sort("unusual_rank").select("record_no", "reason", "unusual_rank")
    )
    assert [row[2] for row in ranked] == list(range(1, 207))
    reasons = ["detour", "standstill", "gps_jump", *["rare_route"] * 3]
    assert sorted(row[:2] for row in ranked[:6]) == list(
        enumerate(reasons, start=1_000)
    )
    assert {row[1] for row in ranked[6:]} == {"usual"}


def test_detects_low_traffic_street_despite_busy_neighbour_and_unrelated_records(
    spark, tmp_path
):
    rng = random.Random(8)
    low_traffic = [simulate_track(rng, (0, 70), (900, 70)) for _ in range(5)]
    high_traffic = [simulate_track(rng, (0, 0), (900, 0)) for _ in range(5_000)]
    unrelated = [[]] * 60_000 + [simulate_track(rng, (0, 90_000), (300, 90_000))]
    records = [
        make_record(*trip) for trip in enumerate(low_traffic + high_traffic + unrelated)
    ]
    data_dir = write_input_tables(tmp_path / "tables", raw_trips=records)
    for _ in range(2):
        matched_df = queries.infer_road_network(spark, data_dir, str(tmp_path))
    streets_df = spark.read.parquet(str(tmp_path / "streets")).sort("passes")
    assert [row.length_m for row in streets_df.collect()] == pytest.approx(
        [800] * 2, abs=120
    )
    low_traffic_df = matched_df.filter("record_no < 5").select("street_ids")
    assert collect_rows(low_traffic_df) == [([streets_df.first().street_id],)] * 5


def test_recovers_synthetic_road_network(spark, tmp_path):
    # A main street, a cross street, a parallel street 100 m north, and a diagonal avenue.
    routes = [
        [(0, 0), (1_500, 0)],
        [(0, 0), (600, 0), (600, 900)],
        [(600, 900), (600, 100), (1_500, 100)],
        [(0, 0), (1_500, 0), (2_200, -700)],
    ]
    rng = random.Random(7)
    trips = [make_record(n, simulate_track(rng, *routes[n % 4])) for n in range(160)]
    outliers = [
        make_record(200, simulate_track(rng, (0, 5_000), (900, 5_000))),
        make_record(201, None),
    ]
    outliers.append(
        make_record(202, [*simulate_track(rng, (0, 0), (1_200, 0)), at(1_200, 3_600)])
    )
    data_dir = write_input_tables(tmp_path / "tables", raw_trips=trips + outliers)
    matched = collect_rows(queries.infer_road_network(spark, data_dir, str(tmp_path)))

    sequences = {row[0]: tuple(row[2]) for row in matched}
    assert sequences[200] == sequences[201] == ()
    assert {row[0]: row[3] for row in matched}[202] == pytest.approx(0.25, abs=0.04)
    top_sequences = [
        Counter(sequences[n] for n in range(r, 160, 4)).most_common(1)[0]
        for r in range(4)
    ]
    assert all(trip_count >= 36 for _, trip_count in top_sequences)
    (main,), (_, cross), (_, parallel), (_, avenue) = (
        sequence for sequence, _ in top_sequences
    )

    streets_df = spark.read.parquet(str(tmp_path / "streets")).select(
        "street_id", "length_m"
    )
    expected_lengths = {main: 1_500, cross: 900, parallel: 900, avenue: 990}
    assert dict(collect_rows(streets_df)) == pytest.approx(expected_lengths, abs=250)
    junctions = collect_rows(spark.read.parquet(str(tmp_path / "junctions")))
    expected_junctions = {
        (main, cross): at(600),
        (cross, parallel): at(600, 100),
        (main, avenue): at(1_500),
    }
    assert {row[:2] for row in junctions} == set(expected_junctions)
    assert all(
        great_circle_m(row[3:], expected_junctions[row[:2]]) < 60 for row in junctions
    )


@pytest.mark.parametrize("tables", ["awkward", "unseen", "empty"])
@pytest.mark.parametrize(
    "query",
    [
        queries.predict_destination,
        queries.predict_trip_duration,
        queries.forecast_demand,
        queries.infer_call_type,
        queries.cluster_pickup_zones,
        queries.score_unusual_routes,
        queries.infer_road_network,
    ],
)
def test_outputs_are_finite_with_edge_case_or_missing_training_data(
    spark, tmp_path, query, tables
):
    outliers = [
        make_record(5_000 + n, [at()] * n + [[1e300, -1e300]] + [at()] * (15 - n))
        for n in (0, 15)
    ]
    edge_cases = awkward.make_raw_rows() + outliers
    held_out = [
        (-1_000 - n, *row[1:6], 1_707_000_000, *row[7:])
        for n, row in enumerate(edge_cases)
    ]
    records = {"awkward": edge_cases + held_out, "unseen": held_out, "empty": []}[
        tables
    ]
    rows = collect_rows(
        query(spark, write_input_tables(tmp_path, raw_trips=records)).drop("known_type")
    )
    assert rows or tables == "empty"
    values = [value for row in rows for value in row]
    assert None not in values
    assert np.isfinite([value for value in values if isinstance(value, float)]).all()
