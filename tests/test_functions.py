"""Test column expressions on inputs with known expected results."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_compact, when

from cabtrace.functions import columns, fields, geo, polyline, times
from cabtrace.sources.tables import create_small_df
from tests import brute_force
from tests.awkward import MALFORMED_POLYLINES
from tests.helpers import at, great_circle_m, collect_rows


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates a column expression over rows with the given schema."""

    def evaluate_expression(expression, schema: str, rows: list) -> list:
        df = create_small_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in collect_rows(df.select(expression.alias("value")))]

    return evaluate_expression


def parse_in_python(text: str) -> list | None:
    try:
        track = json.loads(text, parse_int=float, parse_constant=str)
    except ValueError:
        return None
    is_list = isinstance(track, list)
    is_valid = is_list and all(
        isinstance(p, list) and [*map(type, p)] == [float] * 2 for p in track
    )
    return track if is_valid else None


def test_rejects_malformed_polylines(evaluate):
    assert not any(
        evaluate(polyline.is_well_formed(), "polyline string", MALFORMED_POLYLINES)
    )


def test_polyline_parsing_matches_python_json(evaluate):
    # Fuzz valid polylines by replacing, deleting or inserting up to two characters.
    rng, texts = random.Random(3), []
    for _ in range(3_000):
        chars = list(
            rng.choice(["[[-8.61,41.15],[0,1e2],[-8.6,41.25]]", "[[1.5, 2]]", "[]"])
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", *"[],.-+e07 \n\tx"])
        texts.append("".join(chars))
    expected = [parse_in_python(text) for text in texts]

    def evaluate_if_well_formed(expression) -> list:
        return evaluate(
            when(polyline.is_well_formed(), expression), "polyline string", texts
        )

    assert evaluate_if_well_formed(polyline.parse()) == expected
    assert evaluate_if_well_formed(polyline.fix_count()) == [
        None if t is None else len(t) for t in expected
    ]
    endpoints = evaluate_if_well_formed(
        array_compact(array(*polyline.first_fix(), *polyline.last_fix()))
    )
    assert endpoints == [track and track[0] + track[-1] for track in expected]


def test_long_polyline_does_not_overflow_stack(evaluate):
    text = json.dumps([at(n) for n in range(100_000)])
    counts = evaluate(polyline.try_fix_count(), "polyline string", [text, text[:-1]])
    assert counts == [100_000, None]


def test_coordinates_use_decimal_rounding_half_away_from_zero(evaluate):
    text = "[[-8.12345675,41.00000005],[1.00000004999999999999,2]]"
    rounded = evaluate(polyline.parse(decimals=7), "polyline string", [text])
    assert rounded == [[[-8.1234568, 41.0000001], [1.0, 2.0]]]


def test_ratios_round_exact_halves_away_from_zero(evaluate):
    rows = [
        (1005, 1000),
        (-1005, 1000),
        (1, 3),
        (-1, 1000),
        (5, 0),
        (None, 2),
        (10**17, 10**16),
    ]
    ratios = evaluate(columns.rounded_ratio("a", "b"), "a bigint, b bigint", rows)
    assert ratios == [1.01, -1.01, 0.33, 0.0, None, None, 10.0]


def test_equal_value_runs(evaluate):
    actual = evaluate(
        columns.equal_value_runs("a"), "a array<int>", [[], [None, None, 1, 1, 2, None]]
    )
    assert [[tuple(run.values()) for run in runs] for runs in actual] == [
        [],
        [(0, 1), (2, 3), (4, 4), (5, 5)],
    ]


ENDS = "a double, b double, c double, d double"


def test_haversine_distance(evaluate):
    rows = [
        (*at(), *at(300, 400)),
        (179.9, 0, -179.9, 0),
        (10, 20, -170, -20),
        (*at(), *at()),
    ]
    distances = evaluate(geo.haversine_m(*"abcd"), ENDS, [*rows, (None, 0, 0, 0)])
    assert distances[:-1] == pytest.approx(
        [great_circle_m(row[:2], row[2:]) for row in rows]
    )
    assert distances[-1] is None


def test_geodesic_matches_vincenty_within_tolerance(evaluate):
    rng, rows = random.Random(4), [(0, 0, 90, 0), (0, -60, 0, 70), (5, 90, 80, 10)]
    for _ in range(3_000):
        lon = rng.uniform(-180, 180)
        lat = rng.uniform(-89, 89)
        span = 10 ** rng.uniform(-5, 2.3)
        other_lat = min(90, max(-90, lat + rng.uniform(-span, span)))
        rows.append((lon, lat, lon + rng.uniform(-span, span), other_lat))
    rows = [row for row in rows if great_circle_m(row[:2], row[2:]) < 15_050_000]
    expected = [brute_force.vincenty_m(row[:2], row[2:]) for row in rows]
    assert evaluate(geo.geodesic_m(*"abcd"), ENDS, rows) == pytest.approx(
        expected, rel=1e-5
    )


def test_geodesic_handles_identical_antipodal_and_invalid_endpoints(evaluate):
    antipodal = [
        (0, 0, 180, 0),
        (0, 90, 0, -90),
        (10, 40, -170, -40),
        (10, 40, -170, -40.0000001),
    ]
    rows = [(*at(), *at()), (0, 91, 0, 0), (None, None, 0, 0), *antipodal]
    half_meridian = pytest.approx(20_003_931, rel=0.005)
    assert evaluate(geo.geodesic_m(*"abcd"), ENDS, rows) == [
        0.0,
        None,
        None,
        *[half_meridian] * 4,
    ]


COORDINATES = st.tuples(st.floats(-180, 180), st.floats(-90, 90))


@given(COORDINATES, COORDINATES)
@settings(database=None, derandomize=True, max_examples=500, deadline=None)
def test_bbox_contains_circle_boundary(centre, boundary_point):
    bbox = geo.bbox_around(
        geo.GeoPoint(*centre), great_circle_m(centre, boundary_point)
    )
    within_west = boundary_point[0] >= bbox.west
    within_east = boundary_point[0] <= bbox.east
    assert bbox.south <= boundary_point[1] <= bbox.north
    assert (
        (within_west and within_east)
        if bbox.west <= bbox.east
        else (within_west or within_east)
    )


def test_cell_id_round_trip(evaluate):
    cells = [(0, 0), (-1, -1), (-2210, 10536), (2**31 - 1, -(2**31)), (-(2**31), -5)]
    packed = geo.cell_id("x", "y")
    unpacked = evaluate(
        array(geo.cell_x(packed), geo.cell_y(packed)), "x int, y int", cells
    )
    assert unpacked == [list(cell) for cell in cells]


def test_utc_conversions_ignore_session_timezone_dst_gap(evaluate):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    assert evaluate(times.utc_time("e"), "e bigint", [1_678_588_200]) == [dst_gap_time]
    assert evaluate(times.epoch_seconds("t"), "t timestamp_ntz", [dst_gap_time]) == [
        1_678_588_200
    ]


def test_local_time_repeats_during_dst_overlap(evaluate):
    local_time = times.epoch_to_local_time("e", "Europe/Lisbon")
    actual = evaluate(local_time, "e bigint", [1_698_539_400, 1_698_543_000])
    assert actual == [datetime(2023, 10, 29, 1, 30)] * 2


def test_time_bands_and_holidays(evaluate):
    texts = ["2023-12-24 05:59:59", "2023-12-26 06:00:00", "1999-01-01 23:00:00"]
    timestamps = [datetime.fromisoformat(text) for text in texts]
    assert evaluate(times.time_band("t"), "t timestamp_ntz", timestamps) == [0, 1, 3]
    assert evaluate(times.is_holiday("t"), "t timestamp_ntz", timestamps) == [
        True,
        False,
        True,
    ]


def test_parses_integers_and_flags_strictly(evaluate):
    numbers = ["117", "-117.0", "117.5", " 117", "117\n", "NA", "9" * 19, ""]
    assert evaluate(fields.to_integer("t"), "t string", numbers) == [
        117,
        -117,
        *[None] * 6,
    ]
    flags = ["tRUE", "False", "yes", "1", None]
    assert evaluate(fields.to_flag("t"), "t string", flags) == [
        True,
        False,
        None,
        None,
        None,
    ]
