"""Shared helpers for building column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    col,
    expr,
    from_json,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, DataType

Value = Column | str | int | float


def column(value: Value) -> Column:
    """Coerce a Column, column name or numeric literal to a Column."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def array_literal(items: Sequence, element_type: DataType) -> Column:
    """Build a constant array from one JSON string, so it is a single plan node at any length."""
    return from_json(lit(json.dumps(list(items))), ArrayType(element_type))


def array_sum(values: Value) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return aggregate(column(values), lit(0.0), lambda acc, value: acc + value)


def equal_value_runs(array_col: str) -> Column:
    """Return the maximal runs of equal elements in an array as zero-based (first, last) indices."""

    def boundary_indices_sql(offset: int) -> str:
        equals_neighbour = f"i + {offset} BETWEEN 0 AND size({array_col}) - 1 AND value <=> {array_col}[i + {offset}]"
        return f"array_compact(transform({array_col}, (value, i) -> if({equals_neighbour}, NULL, i)))"

    return arrays_zip(
        expr(boundary_indices_sql(-1)).alias("first"),
        expr(boundary_indices_sql(1)).alias("last"),
    )


def rounded_ratio(numerator: Value, denominator: Value, decimals: int = 2) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero.

    Returns null when the denominator is 0. Uses integer arithmetic because a double cannot
    represent ties such as 1.005 exactly.
    """
    dividend = column(numerator).cast("decimal(25,0)")
    divisor = nullif(column(denominator), lit(0))
    scale = 10**decimals
    magnitude = call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    return when(dividend < 0, -magnitude).otherwise(magnitude) / scale


def digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 row hash, so rows can be compared without shuffling long strings."""
    return unhex(sha2(to_json(struct(*columns)), 256))
