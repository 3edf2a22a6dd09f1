"""Tests distributed operators against plain Python, with low thresholds to force every split."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col

from cabtrace.functions.geo import cell_id, cell_x, cell_y
from cabtrace.operators.circles import circle_join, nearest_join, broadcast_nearest_join
from cabtrace.operators.communities import detect_communities
from cabtrace.operators.components import connected_components
from cabtrace.operators.density import find_dense_clusters
from cabtrace.operators.median import group_medians
from cabtrace.operators.ordered import number_rows, running_max, with_next_row
from cabtrace.operators.pagerank import page_rank
from cabtrace.operators.proximity import order_pair_sides, proximity_join
from cabtrace.operators.shortest_paths import shortest_path_costs
from cabtrace.operators.skew import find_hot_keys, lookup_join
from cabtrace.sources.tables import create_small_df
from tests import brute_force
from tests.awkward import ACROSS_THE_DATE_LINE, ACROSS_THE_POLE
from tests.helpers import assert_rows_equal, at, great_circle_m, collect_rows

pytestmark = pytest.mark.side_by_side


def test_rows_are_numbered_in_order_across_blocks(cramped):
    rng = random.Random(5)
    keys = rng.sample(range(-(10**12), 10**12), 2_000) + [2**63 - 1, -(2**63)]
    df = create_small_df(cramped, [(key,) for key in keys], "k bigint")
    expected = [(key, n) for n, key in enumerate(sorted(keys), start=1)]
    assert_rows_equal(number_rows(df, ["k"], "n"), expected)


def test_running_max_propagates_across_blocks(cramped):
    rng = random.Random(5)
    values = [rng.randrange(-5_000, -4_000) + n for n in range(2_000)]
    df = create_small_df(
        cramped, list(enumerate(values)), "k bigint, v bigint"
    ).repartition(5)
    expected = zip(range(2_000), values, accumulate(values, max))
    assert_rows_equal(running_max(df, ["k"], "v", "highest"), expected)


def test_with_next_row_handles_skewed_group_and_tied_timestamps(cramped):
    rng = random.Random(5)
    rows = [
        (rng.choice([1] * 8 + [2, 3]), rng.choice([7, 7, 7, n]), n)
        for n in range(2_000)
    ]
    rows.append((4, 0, 0))
    actual_df = with_next_row(
        create_small_df(cramped, rows, "g int, t int, n int"), ["g"], ["t", "n"], ["n"]
    )
    expected = [
        (*row, next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*sorted(rows), (None,)])
    ]
    assert_rows_equal(
        actual_df.select("g", "t", "n", col("next.n").alias("after")), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    rng = random.Random(5)
    keys = [rng.choice([1, 1, 2, None, rng.randrange(300)]) for _ in range(900)]
    facts_df = create_small_df(cramped, list(enumerate(keys)), "n int, k bigint")
    lookup_df = create_small_df(
        cramped, [(1, -1), *((k, k) for k in range(1, 300, 2))], "k bigint, v int"
    )
    assert len(find_hot_keys(facts_df, ["k"])) == 3
    salted_df = lookup_join(facts_df, lookup_df, ["k"], ["n"], how)
    assert_rows_equal(salted_df, collect_rows(facts_df.join(lookup_df, "k", how)))


def test_medians_of_large_small_tied_and_skewed_groups(cramped):
    rng = random.Random(5)
    groups = {
        1: [rng.gauss(41.15, 1e-6) for _ in range(1_500)],
        2: [rng.lognormvariate(0, 2) for _ in range(801)],
        3: [5.0] * 300 + [rng.random() * 10 for _ in range(100)],
        4: [-1.0] * 50 + [9.0] * 50,
        5: [3.0],
        6: [1.0, 2.0],
    }
    df = create_small_df(
        cramped, [(g, v) for g in groups for v in groups[g]], "g int, v double"
    )
    medians = dict(collect_rows(group_medians(df, ["g"], {"middle": "v"})))
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


STAYS_SCHEMA = (
    "trip_id bigint, taxi_id bigint, first_epoch bigint, last_epoch bigint, "
    "longitude double, latitude double"
)


def test_proximity_join_returns_each_pair_once_even_in_hot_cell(cramped):
    rng = random.Random(5)
    edge_cases = [
        (n, 0, *point) for n, point in enumerate(ACROSS_THE_DATE_LINE + ACROSS_THE_POLE)
    ]
    colocated = [(rng.choice([7, 7, 7, n]), 0, *at()) for n in range(90)]
    scattered = [
        (n % 9, rng.randrange(-30, 30), *at(rng.uniform(0, 90), rng.uniform(0, 190)))
        for n in range(700)
    ]
    fixes = [(n, *fix) for n, fix in enumerate(edge_cases + colocated + scattered)]
    stays_df = create_small_df(
        cramped, [(*fix[:3], *fix[2:]) for fix in fixes], STAYS_SCHEMA
    )
    pairs_df = order_pair_sides(proximity_join(stays_df, 5, 5), "trip_id").select(
        "a.trip_id", "b.trip_id"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(fixes, 2)
        if a[1] != b[1] and abs(a[2] - b[2]) <= 5 and great_circle_m(a[3:], b[3:]) <= 5
    ]
    assert {(0, 1), (2, 3)} < set(expected)
    assert_rows_equal(pairs_df, expected)


def test_proximity_join_skips_same_taxi_pairs_among_many_colocated_fixes(spark):
    # A pairwise comparison of these fixes would take hours.
    stays_df = spark.range(500_000).selectExpr(
        "id", "least(id, 1)", "0", "0", "-8.6D", "41.1D"
    )
    columns = [field.split()[0] for field in STAYS_SCHEMA.split(",")]
    assert proximity_join(stays_df.toDF(*columns), 5, 5).count() == 499_999


@pytest.mark.parametrize("within_s", [0, 5, 15, 40])
def test_proximity_series_expand_to_exactly_the_fix_pairs_within_tolerance(
    spark, within_s
):
    rng = random.Random(within_s)
    start_epochs = [rng.randrange(-400, 400) for _ in range(60)]
    stays = [
        (n, n, t, t + 15 * rng.choice([0, 1, 30]), *at())
        for n, t in enumerate(start_epochs)
    ]
    series_df = order_pair_sides(
        proximity_join(create_small_df(spark, stays, STAYS_SCHEMA), 5, within_s),
        "trip_id",
    )
    actual = [
        (
            a["trip_id"],
            a["first_epoch"] + 15 * n,
            b["trip_id"],
            b["first_epoch"] + 15 * n,
        )
        for a, b, count, _ in collect_rows(series_df)
        for n in range(count)
    ]
    fixes = [
        (n, t) for n, _, first, last, *_ in stays for t in range(first, last + 1, 15)
    ]
    close_pairs = [
        (*a, *b) for a, b in combinations(fixes, 2) if abs(a[1] - b[1]) <= within_s
    ]
    assert sorted(actual) == [pair for pair in close_pairs if pair[0] != pair[2]]


def make_random_locations(rng: random.Random, count: int) -> list[tuple]:
    """Generate (id, longitude, latitude) tuples, half in the city and half worldwide."""
    city_points = [
        at(rng.gauss(0, 2_000), rng.gauss(0, 2_000)) for _ in range(count // 2)
    ]
    global_points = [
        (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count // 2)
    ]
    return [(n, *point) for n, point in enumerate(city_points + global_points)]


def test_circle_join_matches_brute_force_across_radii(cramped):
    rng = random.Random(5)
    points = make_random_locations(rng, 300)
    circles = [
        (*centre, 10 ** rng.uniform(1, 8)) for centre in make_random_locations(rng, 60)
    ]
    actual_df = circle_join(
        create_small_df(cramped, points, "s int, longitude double, latitude double"),
        create_small_df(
            cramped,
            circles,
            "c int, longitude double, latitude double, radius_m double",
        ),
    )
    expected = [
        (p[0], c[0])
        for p in points
        for c in circles
        if great_circle_m(p[1:], c[1:3]) <= c[3]
    ]
    assert_rows_equal(actual_df.select("s", "c"), expected)


def test_nearest_joins_find_nearest_target_at_any_distance(cramped):
    rng = random.Random(5)
    points = make_random_locations(rng, 400)
    targets = make_random_locations(rng, 80)[:44]
    targets.append((-1, *targets[0][1:]))
    points_df = create_small_df(
        cramped, points, "s int, longitude double, latitude double"
    )
    targets_df = create_small_df(
        cramped, targets, "t int, longitude double, latitude double"
    )
    expected = [
        (p[0], min((great_circle_m(p[1:], t[1:]), t[0]) for t in targets)[1])
        for p in points
    ]
    assert_rows_equal(
        nearest_join(points_df, "s", targets_df, "t").select("s", "t"), expected
    )
    assert_rows_equal(
        broadcast_nearest_join(points_df, targets_df, "t").select("s", "nearest.t"),
        expected,
    )


def test_connected_components_of_chain_star_and_random_graphs(cramped):
    rng = random.Random(5)
    chain = [(0, n, n + 1) for n in range(150)]
    star = [(1, 75, n) for n in range(100)]
    random_edges = [(2, rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges_df = create_small_df(
        cramped, chain + star + random_edges, "day int, a bigint, b bigint"
    )
    labels = collect_rows(connected_components(edges_df.repartition(6), within=["day"]))
    actual = brute_force.group_by_label(
        ((day, node), (day, label)) for day, node, label in labels
    )
    assert actual == brute_force.find_connected_components(
        ((d, a), (d, b)) for d, a, b in chain + star + random_edges
    )
    assert len(labels) == sum(map(len, actual))


def test_dense_clusters_when_grid_cells_need_subdivision(cramped):
    rng = random.Random(5)

    def make_blob(east: float, stddev: float, count: int) -> list[list[float]]:
        return [at(rng.gauss(east, stddev), rng.gauss(0, stddev)) for _ in range(count)]

    point_counts = Counter(
        map(
            tuple,
            make_blob(0, 3, 350) + make_blob(108, 3, 350) + make_blob(600, 60, 600),
        )
    )
    point_counts[tuple(at(-2_000))] = 400
    neighbours = {
        a: [b for b in point_counts if great_circle_m(a, b) <= 100]
        for a in point_counts
    }
    core_points = {
        a for a in point_counts if sum(point_counts[b] for b in neighbours[a]) >= 355
    }
    expected = brute_force.find_connected_components(
        (a, b) for a in core_points for b in neighbours[a] if b in core_points
    )

    rows = [(*point, weight) for point, weight in point_counts.items()]
    points_df = create_small_df(
        cramped, rows, "longitude double, latitude double, weight bigint"
    )
    actual = collect_rows(find_dense_clusters(points_df, radius_m=100, min_weight=355))
    assert len(expected) >= 3 and len(actual) == len(core_points)
    assert brute_force.group_by_label((row[:2], row[2]) for row in actual) == expected


def test_page_rank_with_self_loops_dangling_nodes_and_rank_sink(spark):
    rng = random.Random(5)
    edges = Counter((rng.randrange(20), rng.randrange(30)) for _ in range(150))
    edges.update({(40, 40): 3, (41, 42): 1, (42, 41): 1, (0, 41): 2, (1, 1): 500})
    rows = [(*edge, weight) for edge, weight in edges.items()]
    ranks_df = page_rank(
        create_small_df(spark, rows, "source bigint, target bigint, weight bigint")
    )
    scores = dict(collect_rows(ranks_df.select("node", "score")))
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_shortest_path_costs_when_path_leaves_and_reenters_tile(spark):
    rng = random.Random(5)
    cells = [(x, y) for x in range(-4, 4) for y in range(-4, 4)]
    edges = [
        (*a, *b, rng.choice([1.0, 2.5, 40.0]))
        for a in cells
        for b in cells
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1
        and (a == (0, 0) or rng.random() < 0.4)
    ]
    expected = {(0, 0): 0.0}
    for x, y, to_x, to_y, cost in edges * len(cells):
        if (x, y) in expected:
            expected[to_x, to_y] = min(
                expected[x, y] + cost, expected.get((to_x, to_y), 1e9)
            )

    edges_df = create_small_df(
        spark, edges, "x int, y int, to_x int, to_y int, cost double"
    ).select(
        cell_id("x", "y").alias("source"),
        cell_id("to_x", "to_y").alias("target"),
        "cost",
    )
    costs_df = shortest_path_costs(
        edges_df, spark.range(1).select(cell_id(0, 0).alias("cell")), tile_cells=3
    )
    assert len(expected) > 30
    actual_df = costs_df.select(cell_x("cell"), cell_y("cell"), "cost")
    assert_rows_equal(actual_df, [(*cell, cost) for cell, cost in expected.items()])


def test_multi_block_community_modularity_is_comparable_to_louvain(spark):
    rng = random.Random(5)
    edges = Counter()
    while len(edges) < 900:
        a, b = sorted(rng.sample(range(120), 2))
        if a // 20 == b // 20 or rng.random() < 0.08:
            edges[a, b] += 1
    rows = [(*edge, weight) for edge, weight in edges.items()]
    communities_df = detect_communities(
        create_small_df(spark, rows, "a bigint, b bigint, weight bigint")
    )
    modularity = brute_force.modularity(
        edges, dict(collect_rows(communities_df.select("node", "community")))
    )
    assert (
        modularity >= brute_force.modularity(edges, brute_force.louvain(edges)) - 0.05
    )
