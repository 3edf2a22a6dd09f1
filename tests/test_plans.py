"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from cabtrace.functions.geo import CENTRE_BBOX
from cabtrace.plans import (
    encounters,
    extracts,
    fleet,
    places,
    profile,
    schedule,
    sketches,
    tracks,
    traffic,
)
from cabtrace.sources.files import glob_paths
from cabtrace.sources.scratch import (
    materialize,
    release,
    scratch_folder,
    scratch_scope,
    replace_materialized,
)
from cabtrace.sources.tables import read_table
from cabtrace.store import Store
from tests.helpers import at, get_physical_plan, raw_trips, make_record, collect_rows


@pytest.fixture
def raw(spark, tiny_dir):
    return read_table(spark, tiny_dir, "raw_trips")


@pytest.fixture
def store(cramped, tiny_dir) -> Store:
    return Store(cramped, tiny_dir)


@pytest.mark.parametrize(
    "analysis",
    [
        tracks.explode_fixes,
        tracks.trip_metrics,
        tracks.remove_gps_spikes,
        tracks.fill_trajectory_gaps,
        tracks.trip_stops,
    ],
)
def test_per_track_analyses_parse_json_once_without_shuffle_or_python_udf(
    raw, analysis
):
    plan = get_physical_plan(analysis(raw))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "analysis",
    [traffic.frequent_corridors, sketches.monthly_summaries, tracks.missing_flag_audit],
)
def test_fix_aggregations_parse_json_once(raw, analysis):
    assert get_physical_plan(analysis(raw)).count("from_json") == 1


@pytest.mark.parametrize(
    "analysis", [tracks.endpoint_geodesic, profile.headline_figures]
)
def test_endpoints_and_counts_skip_json_parsing(raw, analysis):
    assert "from_json" not in get_physical_plan(analysis(raw))


@pytest.mark.parametrize(
    "analysis",
    [profile.preview_trips, profile.first_missing_trajectory, fleet.busiest_taxis],
)
def test_top_n_queries_avoid_global_sort(raw, analysis):
    plan = get_physical_plan(analysis(raw))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_scans_prune_unused_columns(raw, store):
    assert "ReadSchema: struct<start_epoch:bigint>" in get_physical_plan(
        profile.holiday_counts(raw)
    )
    schemas = re.findall(
        r"ReadSchema: (\S+)", get_physical_plan(fleet.invalid_trip_count(store))
    )
    assert set(schemas) == {"struct<trip_id:bigint>"}


def test_filters_are_pushed_down_to_scan(store):
    trips_df = extracts.filter_trips_in_id_range(store, 2, 9_000)
    assert {2 <= trip[0] <= 9_000 for trip in collect_rows(trips_df)} == {True}
    assert "GreaterThanOrEqual(trip_id," in get_physical_plan(
        store.paths_around(trips_df)
    )
    assert "GreaterThanOrEqual(latitude," in get_physical_plan(
        store.points.filter(CENTRE_BBOX.contains())
    )


def test_skewed_point_join_is_salted(store):
    assert re.search(
        r"hashpartitioning\(point_id#\d+L, _salt", get_physical_plan(store.fixes())
    )


def test_idle_gaps_shuffle_trips_once_by_block(store):
    gaps_df = schedule.compute_idle_gaps(store)
    gaps_df.collect()
    final_plan = get_physical_plan(gaps_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange \S+\(_block", final_plan)) == 1
    assert "ReusedExchange" in final_plan


def test_encounter_search_joins_stays_once_without_broadcast(spark, tiny_dir):
    pairs_df = encounters.taxi_encounters(Store(spark, tiny_dir))
    assert re.findall(
        r"Exchange hashpartitioning\((_cell|_tile)", get_physical_plan(pairs_df)
    ) == ["_tile"]
    pairs_df.collect()
    assert "Broadcast" not in get_physical_plan(pairs_df)


def test_close_pairs_prefilter_shuffles_fixes_once(spark, tiny_dir):
    pairs_df = encounters.close_pairs_by_start(Store(spark, tiny_dir))
    pairs_df.collect()
    assert "ReusedExchange" in get_physical_plan(
        pairs_df
    ) and "Broadcast" not in get_physical_plan(pairs_df)


def test_nearest_landmark_lookup_does_not_shuffle_drop_offs(spark, tiny_dir, raw):
    nearest_df = places.find_nearest_landmark(
        raw, read_table(spark, tiny_dir, "landmarks")
    )
    plan_without_subquery = re.sub(r"(?m)^ *:.*", "", get_physical_plan(nearest_df))
    assert (
        "polyline:string" in plan_without_subquery
        and "Exchange" not in plan_without_subquery
    )


def test_small_point_lookup_does_not_shuffle_paths(spark, tiny_dir):
    store = Store(spark, tiny_dir)
    centre_points_df = store.points.filter(CENTRE_BBOX.contains())
    assert "hashpartitioning" not in get_physical_plan(store.paths_at(centre_points_df))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "analysis",
    [
        tracks.remove_gps_spikes,
        tracks.missing_flag_audit,
        tracks.trip_stops,
        tracks.simplify_trajectories,
        traffic.frequent_corridors,
        sketches.monthly_summaries,
    ],
)
def test_analyses_scale_linearly_with_track_length(spark, analysis):
    # This would run for hours if Spark inlined an array expression into a lambda.
    track = [at(n // 8 % 900 * 50) for n in range(100_000)]
    assert collect_rows(
        analysis(raw_trips(spark, [make_record(1, track), make_record(2, track)]))
    )


def test_materialize_writes_to_checkpoint_dir(spark, raw):
    scratch_root = scratch_folder(spark, "any").rpartition("/")[0]
    files = materialize(raw.select("taxi_id"), "taxis").inputFiles()
    assert files and all(scratch_root.removeprefix("file:") in file for file in files)


def test_only_superseded_intermediate_tables_are_removed(spark, raw):
    def exists(df) -> bool:
        return bool(glob_paths(spark, df.inputFiles()[0]))

    unscoped_df = materialize(raw.select("taxi_id"), "outside")
    with scratch_scope():
        first_df = materialize(unscoped_df, "first")
        second_df = replace_materialized(first_df, first_df.distinct(), "second")
        release(unscoped_df.distinct(), spark.read.parquet(*unscoped_df.inputFiles()))
        assert (exists(first_df), exists(second_df)) == (False, True)
    assert (exists(unscoped_df), exists(second_df)) == (True, False)
