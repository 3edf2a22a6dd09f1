"""Tests for the Bloom filter, heavy hitters and Gauss transform against exact computations."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabtrace.operators.bloom import BloomFilter, apply_bloom_filter, bloom_semi_join
from cabtrace.operators.gauss import Grid, compute_bin_moments, gauss_transform
from cabtrace.operators.heavy_hitters import HeavyHitters
from cabtrace.schemas import COORDINATE_COLUMNS
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows


def make_coordinates_df(spark, *range_args: int):
    return spark.range(*range_args).selectExpr(
        "id % 997 / 7 AS latitude", "id / 3 AS longitude"
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("filter_bytes", [1 << 20, 8_192])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    cramped, filter_bytes
):
    keys_df = make_coordinates_df(cramped, 0, 300_000, 20)
    for num_rows in (200_000, 2_000_000):
        probe_df = make_coordinates_df(cramped, num_rows)
        candidates_df = apply_bloom_filter(
            probe_df, keys_df, COORDINATE_COLUMNS, filter_bytes
        )
        num_matches = min(num_rows // 20, 15_000)
        assert (
            candidates_df.join(keys_df, COORDINATE_COLUMNS, "left_semi").count()
            == num_matches
        )
        assert candidates_df.count() < num_matches + 0.6 * 15_000


@pytest.mark.side_by_side
def test_bloom_filter_probe_does_not_shuffle(cramped):
    bloom_filter = BloomFilter.sized(100, 0.01)
    pages_df = materialize(
        bloom_filter.build(make_coordinates_df(cramped, 100), COORDINATE_COLUMNS),
        "pages",
    )
    assert "Exchange hash" not in get_physical_plan(
        bloom_filter.passing(
            make_coordinates_df(cramped, 9), COORDINATE_COLUMNS, pages_df
        )
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("keys", [[], [(-0.0, -0.0), (None, 0.0), (math.inf, 1.0)]])
def test_bloom_semi_join_is_exact_for_edge_case_keys(cramped, keys):
    keys_df = create_small_df(cramped, keys, "latitude double, longitude double")
    matched_df = bloom_semi_join(
        make_coordinates_df(cramped, 5_000), keys_df, COORDINATE_COLUMNS
    )
    assert_rows_equal(matched_df, [(0.0, 0.0)] * bool(keys))


@given(st.lists(st.lists(st.integers(0, 12)), min_size=1), st.integers(1, 6))
def test_merged_heavy_hitters_stay_within_error_bound(batches, capacity):
    summaries = (
        HeavyHitters(len(batch), 0, Counter(batch)).pruned(capacity)
        for batch in batches
    )
    merged = reduce(lambda acc, summary: acc.merge(summary, capacity), summaries)
    exact_counts = Counter(key for batch in batches for key in batch)
    assert len(merged.counts) <= capacity and merged.error <= exact_counts.total() / (
        capacity + 1
    )
    assert all(
        0 <= n - merged.counts.get(key, 0) <= merged.error
        for key, n in exact_counts.items()
    )
    assert {key for key, n in exact_counts.items() if n > merged.error} <= set(
        merged.above(merged.error)
    )
    assert merged.above(merged.error - 1) is None


@pytest.mark.side_by_side
@pytest.mark.parametrize("bandwidth", [3.0, 40.0, 5_000.0])
def test_gauss_transform_matches_direct_sum_including_tails(spark, bandwidth):
    values = np.append(np.random.default_rng(1).normal(0, 50, 3_000), [2_500.0] * 500)
    grid = Grid(-400.0, 17.3, 200)
    df = create_small_df(spark, [*zip(values), (None,)], "x double")
    points = grid.first + grid.step * np.arange(grid.size)
    expected = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2).sum(axis=1)
    totals = [
        total
        for _, total in sorted(collect_rows(gauss_transform(df, "x", bandwidth, grid)))
    ]
    assert totals == pytest.approx(expected, rel=1e-10, abs=1e-300)


@pytest.mark.side_by_side
def test_bin_count_does_not_grow_with_row_count(spark):
    assert (
        compute_bin_moments(
            spark.range(500_000).selectExpr("id / 1e5 AS scaled")
        ).count()
        == 80
    )
