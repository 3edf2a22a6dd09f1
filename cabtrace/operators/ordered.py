"""Scalable window functions over a whole table or over groups of any size.

A standard window sends each group to one task. Here, rows are range-partitioned into blocks of
roughly equal size, regardless of group boundaries. Windows run within each block, and a per-block
summary carries state between blocks. Ordering columns must be non-null numbers or strings.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import LongType

from cabtrace.functions.columns import Value, array_literal, column
from cabtrace.operators.skew import size_aware_join
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import side_by_side

_SAMPLES_PER_BLOCK = 100
_MAX_SAMPLE_ROWS = 500_000
_MIN_BIGINT = -(2**63)


def assign_range_blocks(
    rows: DataFrame,
    order: Sequence[str],
    cut_from: DataFrame,
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a `_block` id that is non-decreasing along `order`, with roughly equal rows per block.

    As in Spark's own range partitioning, the boundaries come from a sample of bounded size. They
    are literals in the plan, so a retried task computes the same blocks. Defaults to one block per
    shuffle partition.
    """
    keys = cut_from.select(*order)
    num_blocks = num_blocks or get_shuffle_partitions(rows.sparkSession)
    fraction = min(
        1.0,
        min(num_blocks * _SAMPLES_PER_BLOCK, _MAX_SAMPLE_ROWS) / max(keys.count(), 1),
    )
    sample = sorted(set(keys.sample(fraction, seed=1).collect()))
    bounds = sample[:: len(sample) // num_blocks + 1][1:]

    # Binary search, unrolled into one projection per step so that it stays in generated code.
    bounds_array = array_literal([bound.asDict() for bound in bounds], keys.schema)
    with_blocks = rows.withColumns({"_cuts": bounds_array, "_block": lit(0)})
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        reaches_bound = f"get(_cuts, _block + {step - 1}) <= struct({', '.join(order)})"
        with_blocks = with_blocks.withColumn(
            "_block", expr(f"_block + if({reaches_bound}, {step}, 0)")
        )
    return with_blocks.drop("_cuts")


def _repartition_by_block(df: DataFrame) -> DataFrame:
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_block")


def running_total(
    rows: DataFrame,
    order: Sequence[str],
    value: Value,
    name: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the cumulative sum of the integer `value`, including the current row.

    The `tiebreakers` columns, which may be long strings, sort rows that are equal on `order`.
    """
    return _running_aggregate(rows, order, value, name, F.sum, add, add, 0, tiebreakers)


def running_max(
    rows: DataFrame, order: Sequence[str], value: Value, name: str
) -> DataFrame:
    """Add column `name` with the running max of the integer `value`, including the current row."""
    return _running_aggregate(
        rows, order, value, name, F.max, max, greatest, _MIN_BIGINT
    )


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add column `name` with the 1-based row number by `order`, which must be unique."""
    return running_total(rows, order, 1, name)


def number_rows_per_group(
    rows: DataFrame, by: str, order: Sequence[str], name: str
) -> DataFrame:
    """Apply `number_rows` within each group, and add group_size.

    Intended for a small number of groups of any size, such as days.
    """
    sizes = rows.groupBy(by).agg(count("*").alias("group_size"))
    group_offset = F.sum("group_size").over(Window.orderBy(by)) - col("group_size")
    offsets, numbered = side_by_side(
        rows.sparkSession,
        [
            partial(
                materialize, sizes.withColumn("_before", group_offset), "group-offsets"
            ),
            partial(number_rows, rows, [by, *order], name),
        ],
    )
    joined = size_aware_join(numbered, offsets, [by], spread_by=[name])
    return joined.withColumn(name, col(name) - col("_before")).drop("_before")


def _running_aggregate(
    rows: DataFrame,
    order: Sequence[str],
    value: Value,
    name: str,
    aggregate: Callable[[Column], Column],
    merge_scalars: Callable[[int, int], int],
    merge_columns: Callable[[Column, Column], Column],
    identity: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    with_blocks = assign_range_blocks(rows, order, rows)
    agg_expr = aggregate(column(value))
    totals_by_block = dict(with_blocks.groupBy("_block").agg(agg_expr).collect())
    totals = [
        totals_by_block.get(block, identity)
        for block in range(max(totals_by_block, default=0))
    ]
    prefix_totals = array_literal(
        accumulate(totals, merge_scalars, initial=identity), LongType()
    )

    block_window = Window.partitionBy("_block").orderBy(*order, *tiebreakers)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    running_value = merge_columns(
        prefix_totals[col("_block")], agg_expr.over(running_window)
    )
    return (
        _repartition_by_block(with_blocks)
        .withColumn(name, running_value)
        .drop("_block")
    )


def with_next_row(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    cut_from: DataFrame | None = None,
) -> DataFrame:
    """Add a `next` struct with the `values` of the group's next row, or null for its last row.

    Block boundaries are sampled from `cut_from`, a table with the same keys that is cheaper to scan
    than `rows`. Only each block's first and last rows go through a window over the whole group.
    """
    with_blocks = assign_range_blocks(
        rows, [*by, *order], rows if cut_from is None else cut_from
    )
    next_row = lead(struct(*values))
    block_window = Window.partitionBy("_block", *by).orderBy(*order)
    with_next = _repartition_by_block(with_blocks).withColumns(
        {"next": next_row.over(block_window), "_place": row_number().over(block_window)}
    )
    block_ends = (
        with_next.filter("_place = 1 OR next IS NULL")
        .withColumn("_across", next_row.over(Window.partitionBy(*by).orderBy(*order)))
        .filter("next IS NULL")
        .select(*rows.columns, col("_across").alias("next"))
    )
    return (
        with_next.filter("next IS NOT NULL")
        .select(*rows.columns, "next")
        .unionByName(block_ends)
    )
