"""Tests that the grid-based proximity join shuffles once and can skip previously found pairs."""

import random
from itertools import combinations

import pytest

from cabtrace.operators.proximity import order_pair_sides, proximity_join
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_rows_equal, at, great_circle_m, get_physical_plan

pytestmark = pytest.mark.side_by_side

STAYS_SCHEMA = (
    "trip_id bigint, taxi_id bigint, first_epoch bigint, last_epoch bigint, "
    "longitude double, latitude double"
)


def test_self_join_shuffles_stays_once(spark):
    stays_df = create_small_df(
        spark, [(n, n, 0, 0, *at(3 * n)) for n in range(400)], STAYS_SCHEMA
    )
    pairs_df = order_pair_sides(proximity_join(stays_df, 5, 5), "trip_id").select(
        "a.trip_id", "b.trip_id"
    )
    assert get_physical_plan(pairs_df).count("Exchange") == 1
    assert_rows_equal(pairs_df, [(n, n + 1) for n in range(399)])


@pytest.mark.parametrize("session", ["plain", "cramped"])
def test_incremental_join_returns_exactly_the_pairs_with_a_new_stay(
    spark, cramped, session
):
    rng = random.Random(6)
    coordinates = [at()] * 60 + [
        at(rng.uniform(0, 60), rng.uniform(0, 90)) for _ in range(300)
    ]
    stays = [
        (n, n % 7, *[rng.randrange(-9, 9)] * 2, *coordinate)
        for n, coordinate in enumerate(coordinates)
    ]
    stays_df = create_small_df(
        spark if session == "plain" else cramped, stays, STAYS_SCHEMA
    )
    pairs_df = order_pair_sides(
        proximity_join(stays_df, 5, 5, either="trip_id % 3 = 0"), "trip_id"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(stays, 2)
        if a[1] != b[1] and abs(a[2] - b[2]) <= 5 and great_circle_m(a[4:], b[4:]) <= 5
        if 0 in (a[0] % 3, b[0] % 3)
    ]
    assert_rows_equal(pairs_df.select("a.trip_id", "b.trip_id"), expected)
