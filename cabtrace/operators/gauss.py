"""Gaussian kernel sums on a uniform grid, using a fast Gauss transform (Yang et al., 2003).

Let u be a value and t a grid point, both in bandwidths from the centre of the value's bin. Then

    exp(-(t - u)**2 / 2) = exp(-t**2 / 2) * sum over n of t**n / n! * (exp(-u**2 / 2) * u**n)

The last factor does not depend on t, so a single aggregation sums it per bin. Only the bins, whose
number barely grows with the row count, are then evaluated at the grid points.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

# The kernel underflows a double beyond this many bandwidths.
_CUTOFF_BANDWIDTHS = 39
# These keep t * u below 1.3 and the series accurate to rounding error, even in the far tails.
_BINS_PER_BANDWIDTH = 16
_NUM_SERIES_TERMS = 20


class Grid(NamedTuple):
    """A uniform grid of `size` points, starting at `first` and spaced `step` apart."""

    first: float
    step: float
    size: int

    def at(self, index_col: str = "grid_no") -> Column:
        return col(index_col) * self.step + self.first


def gauss_transform(
    df: DataFrame, value_col: str, bandwidth: float, grid: Grid
) -> DataFrame:
    """Sum exp(-((point - value) / bandwidth)**2 / 2) over all rows into a `total` per grid_no."""
    scale = bandwidth / grid.step
    min_index = greatest(floor((col("centre") - _CUTOFF_BANDWIDTHS) * scale), lit(0))
    max_index = least(
        ceil((col("centre") + _CUTOFF_BANDWIDTHS) * scale), lit(grid.size - 1)
    )
    series = reduce(
        lambda acc, n: f"m{n} + t / {n + 1} * ({acc})",
        reversed(range(_NUM_SERIES_TERMS)),
        "0",
    )
    contributions = (
        compute_bin_moments(
            df.select(((col(value_col) - grid.first) / bandwidth).alias("scaled"))
        )
        .filter(min_index <= max_index)
        .withColumn("grid_no", explode(sequence(min_index, max_index)))
        .withColumn("t", (grid.at() - grid.first) / bandwidth - col("centre"))
        .selectExpr("int(grid_no)", f"exp(t * t / -2) * ({series})")
    )
    zero_grid = df.sparkSession.range(grid.size, numPartitions=1).selectExpr(
        "int(id)", "0D"
    )
    zero_filled = contributions.union(zero_grid).toDF("grid_no", "share")
    return zero_filled.groupBy("grid_no").agg(F.sum("share").alias("total"))


def compute_bin_moments(df: DataFrame) -> DataFrame:
    """Bin the `scaled` values and return each bin's `centre` and weighted moments m0, m1, etc."""
    centre = (floor(col("scaled") * _BINS_PER_BANDWIDTH) + 0.5) / _BINS_PER_BANDWIDTH
    offsets = df.dropna().select(
        centre.alias("centre"), (col("scaled") - centre).alias("u")
    )
    moments = [
        expr(f"sum(weight{' * u' * n}) AS m{n}") for n in range(_NUM_SERIES_TERMS)
    ]
    return (
        offsets.withColumn("weight", expr("exp(u * u / -2)"))
        .groupBy("centre")
        .agg(*moments)
    )
