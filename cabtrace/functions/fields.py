"""Expressions for parsing, validating and deriving trip record fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    substring,
    when,
)

from cabtrace.functions.columns import Value, column

# Labels for trips ordered by phone, taken at a stand, and hailed in the street.
CALL_TYPE_LETTERS = ("A", "B", "C")
CALL_TYPE_NAMES = ("Call", "Stand", "Street")


def to_integer(text: Value, allow_point_zero: bool = True) -> Column:
    """Parse a 64-bit integer written in ASCII digits, returning null if invalid.

    `allow_point_zero` accepts the '.0' that spreadsheets append to integers in columns with blanks.
    """
    suffix = r"(?:\.0)?" if allow_point_zero else ""
    return regexp_extract(column(text), rf"\A(-?[0-9]++){suffix}\z", 1).try_cast(
        "bigint"
    )


def to_flag(text: Value) -> Column:
    """Parse 'true' or 'false' case-insensitively. Anything else, including 'yes' or 1, is null."""
    text_col = column(text)
    return when(text_col.rlike(r"(?i)\Atrue\z"), True).when(
        text_col.rlike(r"(?i)\Afalse\z"), False
    )


def first_character(text: Value) -> Column:
    """Return the first character, or null for an empty string."""
    return nullif(substring(column(text), 1, 1), lit(""))


def call_type(
    caller: Value, stand: Value, labels: Sequence[str] = CALL_TYPE_LETTERS
) -> Column:
    """Infer the call type from the origin fields. A caller takes precedence over a stand."""
    phone_label, stand_label, street_label = labels
    return (
        when(isnotnull(column(caller)), phone_label)
        .when(isnotnull(column(stand)), stand_label)
        .otherwise(street_label)
    )


def first_failed_check(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null. Evaluation short-circuits."""
    return coalesce(
        *[when(condition, name) for name, condition in failure_conditions.items()]
    )
