"""Exact medians for groups of any size.

Spark's `median` holds a group's distinct values in one task's memory. When a group is too large for
that, histograms first narrow down the range containing the median. Histograms are plain counts, so
they are partially aggregated before the shuffle. Only the few values left in the range are sorted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median

from cabtrace.operators.skew import find_hot_keys, find_large_keys, lookup_join
from cabtrace.session import get_max_rows_per_key
from cabtrace.sources.scratch import materialize, replace_materialized

_NUM_BINS = 64

# Zero-based indices of a group's two middle values, which are equal for an odd count.
_LOWER = "((total - 1) div 2)"
_UPPER = "(total div 2)"


def group_medians(
    df: DataFrame, group_cols: Sequence[str], median_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row of medians per group; `median_cols` maps output columns to input columns.

    For an even count, the median is the mean of the two middle values. Keys must be non-null and
    values finite. `df` is scanned several times, so it should be a stored or materialized table.
    """
    group_cols = list(group_cols)
    if find_large_keys(df, group_cols, get_max_rows_per_key(df.sparkSession)).isEmpty():
        return df.groupBy(group_cols).agg(
            *[median(input_col).alias(name) for name, input_col in median_cols.items()]
        )
    hot_keys = find_hot_keys(df, group_cols)
    median_dfs = [
        _medians_by_histogram(
            df.select(*group_cols, col(input_col).alias("value")), group_cols, hot_keys
        ).toDF(*group_cols, name)
        for name, input_col in median_cols.items()
    ]
    return reduce(lambda left, right: left.join(right, group_cols), median_dfs)


def _medians_by_histogram(
    df: DataFrame, group_cols: list[str], hot_keys: list[int]
) -> DataFrame:
    """Compute each group's median by repeatedly narrowing the range [`low`, `high`] around it.

    `inside` counts the values in the range, and `below` counts the values less than `low`.
    """

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, ranges.filter("low < high"), group_cols, ["value"], hot=hot_keys
        )
        return joined.filter("value BETWEEN low AND high")

    agg_exprs = ["count(*) AS inside", "min(value) AS low", "max(value) AS high"]
    initial_ranges = df.groupBy(group_cols).agg(
        *map(expr, ["count(*) AS total", "0L AS below", *agg_exprs])
    )
    ranges = materialize(initial_ranges, "median-ranges")
    needs_narrowing = f"low < high AND inside > {get_max_rows_per_key(df.sparkSession)}"
    while not ranges.filter(needs_narrowing).isEmpty():
        bins = (
            filter_to_ranges(ranges)
            .withColumn(
                "bin", expr(f"floor((value - low) / (high - low) * {_NUM_BINS})")
            )
            .groupBy(*group_cols, "total", "below", "bin")
            .agg(*map(expr, agg_exprs))
        )
        narrowed_ranges = _find_median_bins(bins, group_cols).unionByName(
            ranges.filter("low = high")
        )
        ranges = replace_materialized(ranges, narrowed_ranges, "median-ranges")

    median_sql = f"(sorted[int({_LOWER} - below)] + sorted[int({_UPPER} - below)]) / 2"
    return (
        filter_to_ranges(ranges)
        .groupBy(*group_cols, "total", "below")
        .agg(expr("sort_array(collect_list(value)) AS sorted"))
        .selectExpr(*group_cols, median_sql)
        .union(ranges.filter("low = high").select(*group_cols, "low"))
    )


def _find_median_bins(bins: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the bin containing each group's middle values.

    If they fall in two different bins, the range collapses to their mean, which is the median.
    """
    preceding_count = F.sum("inside").over(
        Window.partitionBy(group_cols).orderBy("low")
    ) - col("inside")
    midpoint_sql = "(min(high) + max(low)) / 2"
    return (
        bins.withColumn("below", col("below") + preceding_count)
        .filter(f"below <= {_UPPER} AND below + inside > {_LOWER}")
        .groupBy(*group_cols, "total")
        .agg(
            expr("min(below) AS below"),
            expr("sum(inside) AS inside"),
            expr(f"if(count(*) = 1, min(low), {midpoint_sql}) AS low"),
            expr(f"if(count(*) = 1, max(high), {midpoint_sql}) AS high"),
        )
    )
