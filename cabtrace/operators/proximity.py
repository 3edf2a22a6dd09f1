"""Proximity joins: generate candidate pairs per grid cell, then apply the exact predicate.

A *stay* is a run of one trip's consecutive fixes at the same coordinate, usually a single fix.
Joining stays instead of fixes pairs queued taxis only once, however long they wait.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)

from cabtrace.functions.geo import DISTANCE_TOLERANCE_M, haversine_m, to_ecef
from cabtrace.functions.times import FIX_INTERVAL_S
from cabtrace.operators.relational import union_all
from cabtrace.operators.skew import fits_in_broadcast, weighted_sample
from cabtrace.session import get_max_rows_per_key, estimate_task_count
from cabtrace.sources.scratch import materialize

# Cell width as a multiple of the axis reach. At this width, few rows are replicated across an edge.
_CELL_WIDTH_FACTOR = 10
# Shuffle by tiles of 16 cells per side, so that a row's replicas are adjacent and compress well.
_TILE_BITS = 4


class Axis(NamedTuple):
    """One grid dimension. Rows can only match if their `value` differs by at most `reach`.

    If `until` names a column, each row is an interval from `value` to that column, and `a` can only
    match a `b` that started no later than `a` and ended at most `reach` before `a` started.
    """

    value: Column
    reach: float
    until: str | None = None


def _replicate_to_cells(
    df: DataFrame, axes: Sequence[Axis], spanning: bool = True
) -> DataFrame:
    """Assign each row to its `_cell` and replicate it to the higher cells within reach.

    `_moved` is a bitmask of the axes along which a replica was shifted. Two rows within reach share
    exactly one cell where their masks do not overlap. If `spanning` is false, an interval axis uses
    only the cell where the interval starts. A cell is also identified by its `_tile` and its
    position in that tile, `_spot`.
    """
    axis_cols = [f"_axis{i}" for i in range(len(axes))]
    replicas = df.withColumns({name: axis.value for name, axis in zip(axis_cols, axes)})
    for name, (_, reach, until) in zip(axis_cols, axes):
        width = reach * _CELL_WIDTH_FACTOR or 1
        first = f"floor({name} / {width}D)"
        last = f"floor(({until or name} + {reach}D) / {width}D)"
        indices = (
            f"array({first})"
            if until and not spanning
            else f"sequence({first}, {last})"
        )
        replicas = replicas.selectExpr(
            "*", f"posexplode({indices}) AS ({name}_moved, {name}_no)"
        )
    shift_mask = " + ".join(
        f"least({name}_moved, 1) * {2**i}" for i, name in enumerate(axis_cols)
    )
    cell = f"xxhash64({', '.join(f'{name}_no' for name in axis_cols)})"
    tile = f"xxhash64({', '.join(f'{name}_no >> {_TILE_BITS}' for name in axis_cols)})"
    tile_size = 2**_TILE_BITS
    position = " + ".join(
        f"({name}_no & {tile_size - 1}) * {tile_size**i}"
        for i, name in enumerate(axis_cols)
    )
    grid_exprs = {"_cell": cell, "_tile": tile, "_spot": position, "_moved": shift_mask}
    return replicas.selectExpr(
        *df.columns, *(f"{sql} AS {name}" for name, sql in grid_exprs.items())
    )


def _is_span_start_sql(axes: Sequence[Axis]) -> str:
    """Return a SQL predicate matching replicas that were not shifted along an interval axis."""
    return f"_moved & {sum(2**i for i, axis in enumerate(axes) if axis.until is not None)} = 0"


def grid_join(
    df: DataFrame,
    axes: Sequence[Axis],
    condition: Column,
    left_filter: str = "true",
    right_filter: str = "true",
    either: str = "true",
) -> DataFrame:
    """Return pairs of rows from different taxis that satisfy `condition`, as structs `a` and `b`.

    `condition` must imply that the rows are within reach on every axis. The SQL predicates
    `left_filter` and `right_filter` restrict `a` and `b` respectively, and at least one side must
    satisfy `either`. Identical rows may be deduplicated. `df` is scanned several times and should
    be a stored or materialized table.
    """
    flagged = df.withColumn("_wanted", expr(f"({either}) IS TRUE"))
    sparse_df = _replicate_to_cells(
        flagged.filter(f"({left_filter}) OR ({right_filter})"), axes
    )
    candidates = []
    fields = [*flagged.columns, "_moved"]
    hot_cells = materialize(
        _find_hot_cells(df, axes, left_filter, right_filter), "crowded-cells"
    )
    if not hot_cells.isEmpty():
        hot_cells = broadcast(hot_cells) if fits_in_broadcast(hot_cells) else hot_cells
        sparse_df = sparse_df.join(hot_cells, "_cell", "left_anti")
        a = _replicate_to_cells(flagged.filter(left_filter), axes, spanning=False)
        b = _replicate_to_cells(flagged.filter(right_filter), axes)
        candidates.append(_join_hot_cells(a.filter("_wanted"), b, hot_cells, fields))
        candidates.append(
            _join_hot_cells(
                a.filter("NOT _wanted"), b.filter("_wanted"), hot_cells, fields
            )
        )
    if left_filter == right_filter and all(axis.until is None for axis in axes):
        candidates.append(_self_join_cells(sparse_df, fields))
    else:
        tiled_df = sparse_df.repartition(
            estimate_task_count(df.sparkSession, df.count()), "_tile"
        )
        candidates.append(
            _join_sparse_cells(
                tiled_df,
                f"({left_filter}) AND {_is_span_start_sql(axes)}",
                right_filter,
                fields,
            )
        )
    is_valid_pair = expr(
        "a.taxi_id != b.taxi_id AND a._moved & b._moved = 0 AND (a._wanted OR b._wanted)"
    )
    return union_all(candidates).filter(is_valid_pair & condition)


def _self_join_cells(replicas: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pair the rows in each cell with a self-join, so that both sides reuse one shuffle."""
    joined = replicas.alias("a").join(
        replicas.hint("merge").alias("b"), expr("a._cell = b._cell")
    )
    sides = [
        struct(*(f"{side}.{name}" for name in fields)).alias(side) for side in "ab"
    ]
    return joined.select(sides)


def _join_sparse_cells(
    tiled_df: DataFrame, left_filter: str, right_filter: str, fields: Sequence[str]
) -> DataFrame:
    """Pair rows in sparse cells with a window. An asymmetric join would shuffle each row twice."""
    row = struct(*fields)
    cell_window = Window.partitionBy("_tile", "_spot")
    collected = tiled_df.withColumns(
        {
            "_others": collect_list(when(expr(right_filter), row)).over(cell_window),
            "_has_pairs": F.max("_wanted").over(cell_window)
            & (count("*").over(cell_window) > 1),
        }
    )
    left_df = collected.filter(f"_has_pairs AND {left_filter}")
    return left_df.select(row.alias("a"), explode("_others").alias("b"))


def _join_hot_cells(
    a: DataFrame, b: DataFrame, hot_cells: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Pair the rows in hot cells with a salted join, using two salt ranges per cell.

    The first range distributes all left rows and replicates the right rows, except the dominant
    taxi's. The second distributes that taxi's right rows and replicates the other taxis' left rows.
    The dominant taxi is therefore never replicated or joined with itself.
    """
    lower_salts = "sequence(0L, _parts - 1)"
    upper_salts = "sequence(_parts, 2 * _parts - 1)"
    a = _salt_hot_cells(
        a, hot_cells, "array(_own)", f"array_append({upper_salts}, _own)"
    )
    b = _salt_hot_cells(b, hot_cells, "array(_parts + _own)", lower_salts)
    row = struct(*fields)
    a = a.select("_cell", row.alias("a"))
    b = b.select("_cell", row.alias("b"))
    # Force a sort-merge join: Spark's size estimate ignores replicas and could trigger a broadcast.
    return a.join(b.hint("merge"), "_cell").drop("_cell")


def _find_hot_cells(
    df: DataFrame, axes: Sequence[Axis], left_filter: str, right_filter: str
) -> DataFrame:
    """Find the cells with too many rows for `collect_list`.

    Each has its number of salts per range (`_parts`) and its dominant taxi (`_main_taxi`).
    """
    # Join cost is the product of a cell's two sides, so it becomes a problem long before size does.
    rows_per_salt = math.isqrt(get_max_rows_per_key(df.sparkSession) * 20)
    return (
        _replicate_to_cells(weighted_sample(df, rows_per_salt), axes)
        .groupBy("_cell", "taxi_id")
        .agg(
            expr(
                f"sum(if(({left_filter}) AND {_is_span_start_sql(axes)}, stands_for, 0)) AS lefts"
            ),
            expr(f"sum(if({right_filter}, stands_for, 0)) AS rights"),
            expr("sum(stands_for) AS size"),
        )
        .groupBy("_cell")
        .agg(
            expr(
                f"ceil(sqrt((sum(lefts) + 1) * (sum(rights) + 1)) / {rows_per_salt}) AS _parts"
            ),
            expr("max_by(taxi_id, lefts + rights) AS _main_taxi"),
            expr("sum(size) AS size"),
        )
        .filter(f"size >= {rows_per_salt}")
        .drop("size")
    )


def _salt_hot_cells(
    df: DataFrame, hot_cells: DataFrame, dominant_salts: str, other_salts: str
) -> DataFrame:
    """Deduplicate the rows in hot cells and salt `_cell` from one of two SQL arrays, by taxi."""
    return (
        df.join(hot_cells, "_cell")
        .distinct()
        .withColumn("_own", pmod(xxhash64(*df.columns), col("_parts")))
        .withColumn(
            "_part",
            expr(f"explode(if(taxi_id = _main_taxi, {dominant_salts}, {other_salts}))"),
        )
        .withColumn("_cell", xxhash64("_cell", "_part"))
    )


def proximity_join(
    stays: DataFrame,
    radius_m: float,
    within_s: int,
    left_filter: str = "true",
    right_filter: str = "true",
    either: str = "true",
) -> DataFrame:
    """Find pairs of fixes from different taxis within `radius_m` metres and `within_s` seconds.

    `stays` must have trip_id, taxi_id, longitude, latitude, first_epoch and last_epoch. Fixes are
    evenly spaced, so each output row represents a run of `meetings` consecutive pairs. Its structs
    `a` and `b` are the two stays, trimmed to the matching fixes, and `a` is the later arrival.
    `left_filter`, `right_filter` and `either` restrict the two sides as in `grid_join`.
    """
    axes = [Axis(value, radius_m + DISTANCE_TOLERANCE_M) for value in to_ecef()]
    axes.append(Axis(col("first_epoch"), within_s, until="last_epoch"))
    distance = haversine_m("a.longitude", "a.latitude", "b.longitude", "b.latitude")
    time_condition = expr(f"""
        a.first_epoch <= b.last_epoch + {within_s}
        AND a.first_epoch >= b.first_epoch + if(a.trip_id > b.trip_id, 0, 1)""")
    stay_pairs = grid_join(
        stays,
        axes,
        time_condition & (distance <= radius_m),
        left_filter,
        right_filter,
        either,
    )

    # `lag` is the offset in seconds from a fix of `a` to the matching fix of `b`.
    min_lag = f"pmod(b.first_epoch - a.first_epoch + {within_s}, {FIX_INTERVAL_S}) - {within_s}"
    lags = [
        f"{min_lag} + {offset}" for offset in range(0, 2 * within_s + 1, FIX_INTERVAL_S)
    ]
    overlap_start = "greatest(a.first_epoch, b.first_epoch - lag)"
    overlap_end = "least(a.last_epoch, b.last_epoch - lag)"
    passthrough_cols = [
        name for name in stays.columns if name not in ("first_epoch", "last_epoch")
    ]

    def trim_to_overlap(side: str, lag: str) -> Column:
        epochs = f"{overlap_start} + {lag} AS first_epoch, {overlap_end} + {lag} AS last_epoch"
        return expr(
            f"({', '.join(f'{side}.{name}' for name in passthrough_cols)}, {epochs}) AS {side}"
        )

    lagged_pairs = stay_pairs.withColumn(
        "lag", expr(f"explode(array({', '.join(lags)}))")
    )
    return lagged_pairs.filter(
        f"lag <= {within_s} AND {overlap_start} <= {overlap_end}"
    ).select(
        trim_to_overlap("a", "0"),
        trim_to_overlap("b", "lag"),
        expr(f"({overlap_end} - {overlap_start}) DIV {FIX_INTERVAL_S} + 1 AS meetings"),
        distance.alias("distance_m"),
    )


def order_pair_sides(pairs: DataFrame, field: str) -> DataFrame:
    """Swap the sides of a `proximity_join` result as needed so that `a` has the lower `field`."""
    in_order = f"a.{field} < b.{field}"
    return pairs.withColumns(
        {"a": expr(f"if({in_order}, a, b)"), "b": expr(f"if({in_order}, b, a)")}
    )
