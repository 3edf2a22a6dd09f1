"""Test fleet plans for feasibility and compare their size with a bipartite matching baseline."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from cabtrace.plans.dispatch import plan_minimum_fleet
from cabtrace.sources.scratch import materialize_only
from cabtrace.sources.tables import read_table
from tests.helpers import (
    at,
    query_parsed_records,
    great_circle_m,
    make_record,
    collect_rows,
    write_input_tables,
)

pytestmark = pytest.mark.side_by_side

TRIP_COLUMNS_SQL = "record_no, start_time::DATE, start_epoch, start_epoch + duration_s, track[1], track[-1]"


def may_follow(prev_trip: tuple, next_trip: tuple) -> bool:
    return next_trip[2] >= prev_trip[3] + great_circle_m(prev_trip[5], next_trip[4]) / 5


def min_fleet_size(trips: list[tuple]) -> int:
    successors = {
        a[0]: [b[0] for b in trips if a[1] == b[1] and may_follow(a, b)] for a in trips
    }
    predecessors = {}

    def try_augment(trip: int, visited: set[int]) -> bool:
        for successor in sorted(successors[trip], key=predecessors.__contains__):
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessors or try_augment(
                    predecessors[successor], visited
                ):
                    predecessors[successor] = trip
                    return True
        return False

    return sum(not try_augment(trip, set()) for trip in successors)


def get_planned_and_min_fleet_sizes(
    spark, input_dir: str, **plan_options
) -> tuple[int, int]:
    """Assert that the plan is feasible and return the planned and minimum fleet sizes."""
    trips = {
        row[0]: row
        for row in query_parsed_records(
            input_dir, f"SELECT {TRIP_COLUMNS_SQL} FROM records WHERE n >= 3"
        )
    }
    plan = collect_rows(
        plan_minimum_fleet(read_table(spark, input_dir, "raw_trips"), **plan_options)
    )
    assert sorted(row[:2] for row in plan) == sorted(
        trip[:2] for trip in trips.values()
    )
    chains = defaultdict(list)
    for record_no, day, vehicle_no, trip_no in sorted(plan, key=lambda row: row[3]):
        chains[day, vehicle_no].append(trips[record_no])
        assert trip_no == len(chains[day, vehicle_no])
    assert all(vehicle == 1 or (day, vehicle - 1) in chains for day, vehicle in chains)
    assert all(
        may_follow(*pair) for chain in chains.values() for pair in pairwise(chain)
    )
    return len(chains), min_fleet_size(list(trips.values()))


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_planned_fleet_size_is_optimal(spark, folders, tables):
    planned_size, min_size = get_planned_and_min_fleet_sizes(spark, folders[tables])
    assert planned_size == min_size


@pytest.mark.parametrize(("block_links", "excess"), [(2048, 0), (128, 0.02)])
def test_rush_hour_plan_is_within_tolerance_across_block_sizes(
    spark, tmp_path, block_links, excess
):
    rng = random.Random(13)
    points = [at(rng.gauss(0, 600), rng.gauss(0, 600)) for _ in range(50)]
    tracks = [rng.choices(points, k=rng.randint(10, 80)) for _ in range(600)]
    records = [
        make_record(*trip, start_epoch=rng.randrange(3_600))
        for trip in enumerate(tracks)
    ]
    input_dir = write_input_tables(tmp_path, raw_trips=records)
    planned_size, min_size = get_planned_and_min_fleet_sizes(
        spark, input_dir, block_links=block_links
    )
    assert min_size <= planned_size <= min_size * (1 + excess)


def test_high_volume_day_uses_one_vehicle_per_stand(spark, tmp_path):
    # Synthetic data: back-to-back one-minute round trips all day at each of 21 stands.
    tracks = [[at(1_000 * stand, 0)] * 5 for stand in range(21)]
    records = [
        make_record(n, tracks[n % 21], start_epoch=n // 21 * 60)
        for n in range(21 * 1_440)
    ]
    input_dir = write_input_tables(tmp_path, raw_trips=records)
    plan_df = plan_minimum_fleet(read_table(spark, input_dir, "raw_trips"))
    assert sorted(collect_rows(plan_df.groupBy("vehicle_no").count())) == [
        (n, 1_440) for n in range(1, 22)
    ]


def write_busy_hour_trips(path, num_trips: int) -> str:
    rng = random.Random(14)
    points = [at(rng.gauss(0, 600), rng.gauss(0, 600)) for _ in range(50)]
    tracks = [rng.choices(points, k=rng.randint(10, 80)) for _ in range(num_trips)]
    records = [
        make_record(*trip, start_epoch=rng.randrange(3_600))
        for trip in enumerate(tracks)
    ]
    return write_input_tables(path, raw_trips=records)


def test_multi_block_day_uses_single_shuffle_pass(spark, tmp_path):
    session, materialized_dfs = spark.newSession(), []

    def materialize_spy(build, label: str):
        materialized_dfs.append(df := materialize_only(build, label))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cabtrace.plans.dispatch.materialize_only", materialize_spy)
        planned_size, min_size = get_planned_and_min_fleet_sizes(
            session, write_busy_hour_trips(tmp_path, 300), block_links=128
        )
    assert sum(df.sparkSession is session for df in materialized_dfs) == 1
    assert min_size <= planned_size <= min_size * 1.02


def test_plan_is_near_optimal_when_day_exceeds_task_block_limit(spark, tmp_path):
    input_dir = write_busy_hour_trips(tmp_path, 150)
    planned_size, min_size = get_planned_and_min_fleet_sizes(
        spark, input_dir, block_links=128, task_blocks=2
    )
    assert min_size <= planned_size <= min_size * 1.02
