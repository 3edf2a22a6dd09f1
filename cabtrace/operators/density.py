"""Exact density-based clustering of coordinates, without enumerating all neighbour pairs.

In a dense area each point has a fixed fraction of all rows as neighbours, so a self-join is
quadratic. Instead, points are aggregated into cubes with a total weight and a bounding box.
Comparing two boxes usually shows that either all or none of their points are neighbours. Only the
undecided cubes are subdivided, and individual points are compared only once few candidates remain.

A `top` cube is small enough that all of its points are neighbours. Each further level splits a cube
into 4 x 4 x 4 subcubes, and a point's `path` encodes its subcube at every level, coarsest first.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, expr

from cabtrace.functions.geo import chord_m, to_ecef
from cabtrace.operators.components import connected_components
from cabtrace.operators.relational import repartition_for_fanout, union_all
from cabtrace.operators.skew import lookup_join
from cabtrace.session import get_max_rows_per_key
from cabtrace.sources.scratch import materialize

_AXES = "xyz"
_COORDINATE_COLUMNS = ["longitude", "latitude"]
_FINEST_LEVEL = 6

# Stop subdividing and compare points directly once it takes at most this many comparisons each.
_COMPARISONS_PER_PLACE = 200


def find_dense_clusters(
    points: DataFrame, radius_m: float, min_weight: int
) -> DataFrame:
    """Return the core points, each labelled with its `cluster`.

    `points` holds distinct locations (`longitude`, `latitude`, `weight`). A core point has a total
    weight of at least `min_weight` within `radius_m`, including its own. Core points share a
    cluster if a chain of core points connects them, each within `radius_m` of the next.
    """
    grid = _Grid(chord_m(radius_m))
    points = materialize(grid.locate(points), "places")
    core_points = materialize(
        _find_core_points(grid, points, min_weight), "dense-places"
    )
    clusters = connected_components(_link_neighbouring_cubes(grid, core_points)).toDF(
        "top", "cluster"
    )
    return lookup_join(core_points, clusters, ["top"], _COORDINATE_COLUMNS).select(
        *_COORDINATE_COLUMNS, "cluster"
    )


def _subcube_id_sql(level: int, path_col: str = "path") -> str:
    """Return SQL for the subcube id that, with `top`, identifies a point's cube at `level`."""
    return f"shiftright({path_col}, {6 * (_FINEST_LEVEL - level)})"


class _Grid:
    """Hierarchical grid index for neighbour searches.

    A cube pair is a row of a_top, a_part, b_top, b_part and `known`, the weight already confirmed
    to be within the radius of every point in cube a.
    """

    def __init__(self, chord_length: float):
        self.reach = chord_length
        self.top_width = chord_length / math.sqrt(3) * 0.999

    def locate(self, points: DataFrame) -> DataFrame:
        path_terms = [
            f"(floor({axis} / {self.top_width}D * {4**level}) & 3)"
            f" * {4**axis_index * 64 ** (_FINEST_LEVEL - level)}"
            for level in range(1, _FINEST_LEVEL + 1)
            for axis_index, axis in enumerate(_AXES)
        ]
        top_indices = ", ".join(f"floor({axis} / {self.top_width}D)" for axis in _AXES)
        ecef_points = points.withColumns(dict(zip(_AXES, to_ecef())))
        return ecef_points.selectExpr(
            "*", f"xxhash64({top_indices}) AS top", f"{' + '.join(path_terms)} AS path"
        )

    def undecided_neighbours(
        self, points: DataFrame, prune_pairs: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Return neighbouring points `a` and `b` from the cube pairs that remain after pruning.

        `prune_pairs` receives one level's compared cube pairs and returns those still undecided.
        """
        max_rows_per_task = get_max_rows_per_key(points.sparkSession)
        effective_rows = max(points.count(), max_rows_per_task)
        candidates = self._adjacent_top_cubes(points)
        for level in range(_FINEST_LEVEL + 1):
            pairs = prune_pairs(self._compare(candidates, level), level)
            # A single task runs all comparisons against one cube's points.
            cost_per_cube = pairs.groupBy("b_top", "b_part").agg(
                F.sum("comparisons").alias("work")
            )
            cost_sql = f"greatest(sum(work) / {effective_rows}, max(work) / {max_rows_per_task}, 0)"
            within_budget = (
                cost_per_cube.selectExpr(cost_sql).first()[0] <= _COMPARISONS_PER_PLACE
            )
            if within_budget or level == _FINEST_LEVEL:
                break
            subcubes = materialize(self._cubes(points, level + 1), "finer-cubes")
            candidates = self._contents(pairs, subcubes, level)
        return self._contents(pairs, points, level).filter(
            self._within_reach("a.{0} - b.{0}")
        )

    def _within_reach(self, delta_template: str) -> str:
        squared_distance = " + ".join(
            f"pow({delta_template.format(axis)}, 2)" for axis in _AXES
        )
        return f"{squared_distance} <= {self.reach**2}D"

    def _cubes(self, points: DataFrame, level: int) -> DataFrame:
        """Aggregate each cube's weight, point count, bounding box and one representative point."""
        agg_exprs = [
            "sum(weight) AS weight",
            "count(*) AS places",
            *[f"first({name}) AS {name}" for name in ("path", *_AXES)],
            *[
                f"{bound}({axis}) AS {axis}_{bound}"
                for axis in _AXES
                for bound in ("min", "max")
            ],
        ]
        cube_keys = ["top", expr(f"{_subcube_id_sql(level)} AS part")]
        return points.groupBy(cube_keys).agg(*map(expr, agg_exprs))

    def _adjacent_top_cubes(self, points: DataFrame) -> DataFrame:
        """Pair top cubes `a` and `b` that may contain neighbours, at most 125 pairs per cube."""
        cubes = self._cubes(points, 0)
        exploded = repartition_for_fanout(cubes, "top").alias("a")
        for axis in _AXES:
            lower = f"floor(({axis}_min - {self.reach}D) / {self.top_width}D)"
            upper = f"floor(({axis}_max + {self.reach}D) / {self.top_width}D)"
            indices = expr(f"sequence({lower}, {upper})")
            exploded = exploded.withColumn(f"near_{axis}", explode(indices))
        join_condition = expr("b.top = xxhash64(near_x, near_y, near_z)")
        return exploded.join(cubes.alias("b"), join_condition).selectExpr(
            "*", "0L AS known"
        )

    def _compare(self, candidates: DataFrame, level: int) -> DataFrame:
        """Drop out-of-range cube pairs and flag those where all or some points are neighbours."""
        min_delta = "greatest(a.{0}_min - b.{0}_max, b.{0}_min - a.{0}_max, 0)"
        max_delta = "greatest(a.{0}_max - b.{0}_min, b.{0}_max - a.{0}_min)"
        return candidates.filter(self._within_reach(min_delta)).selectExpr(
            *[f"{side}.top AS {side}_top" for side in "ab"],
            *[
                f"{_subcube_id_sql(level, f'{side}.path')} AS {side}_part"
                for side in "ab"
            ],
            "known",
            "b.weight AS b_weight",
            "double(a.places) * b.places AS comparisons",
            f"{self._within_reach(max_delta)} AS all_near",
            f"{self._within_reach('a.{0} - b.{0}')} AS some_near",
        )

    def _contents(self, pairs: DataFrame, children: DataFrame, level: int) -> DataFrame:
        """Join both cubes of each pair to their subcubes or points, aliased `a` and `b`."""
        pairs = repartition_for_fanout(pairs, "a_top", "a_part")
        for side in "ab":
            join_condition = f"{side}.top = {side}_top AND {_subcube_id_sql(level, f'{side}.path')} = {side}_part"
            pairs = pairs.join(children.alias(side), expr(join_condition))
        return pairs


def _find_core_points(grid: _Grid, points: DataFrame, min_weight: int) -> DataFrame:
    core_dfs, cube_keys = [], ["a_top", "a_part"]

    def add_to_known_weight(weight_sql: str) -> Column:
        return col("known") + F.sum(expr(weight_sql)).over(
            Window.partitionBy(cube_keys)
        )

    def prune_pairs(pairs: DataFrame, level: int) -> DataFrame:
        with_bounds = pairs.withColumns(
            {
                "known": add_to_known_weight("if(all_near, b_weight, 0)"),
                "possible": add_to_known_weight("b_weight"),
            }
        )
        pairs = materialize(
            with_bounds.filter(f"possible >= {min_weight}"), "density-pairs"
        )
        dense_cubes = (
            pairs.filter(f"known >= {min_weight}").select(cube_keys).distinct()
        )
        indexed_points = points.selectExpr(
            "*", "top AS a_top", f"{_subcube_id_sql(level)} AS a_part"
        )
        core_dfs.append(
            lookup_join(
                indexed_points, dense_cubes, cube_keys, _COORDINATE_COLUMNS, "left_semi"
            )
        )
        return pairs.filter(f"known < {min_weight} AND NOT all_near")

    neighbour_weights = (
        grid.undecided_neighbours(points, prune_pairs)
        .groupBy("known", *[f"a.{name}" for name in points.columns])
        .agg(F.sum("b.weight").alias("nearby"))
    )
    core_dfs.append(neighbour_weights.filter(f"known + nearby >= {min_weight}"))
    return union_all(df.select(points.columns) for df in core_dfs)


def _link_neighbouring_cubes(grid: _Grid, points: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between top cubes with neighbouring points, including self-loops."""
    edge_dfs = []

    def prune_pairs(pairs: DataFrame, level: int) -> DataFrame:
        is_connected = bool_or("some_near").over(Window.partitionBy("a_top", "b_top"))
        pairs = materialize(
            pairs.filter("a_top <= b_top").withColumn("touch", is_connected),
            "cube-pairs",
        )
        edge_dfs.append(pairs.filter("touch"))
        return pairs.filter("NOT touch")

    edge_dfs.append(grid.undecided_neighbours(points, prune_pairs))
    return union_all(
        pairs.selectExpr("a_top AS a", "b_top AS b") for pairs in edge_dfs
    ).distinct()
