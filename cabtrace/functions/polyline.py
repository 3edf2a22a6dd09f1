"""Polylines and tracks.

A *polyline* is a JSON string holding an array of [longitude, latitude] pairs. A *track* is its
parsed form, an array of two-element arrays. Parsing numbers is the most expensive step of most
jobs, so the fix count and both endpoints are extracted directly from the string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    octet_length,
    replace,
    size,
    substring_index,
    transform,
    when,
)

from cabtrace.functions.columns import Value, array_sum, column
from cabtrace.functions.geo import cell_id_at, haversine_m

# `from_json` alone accepts incomplete pairs, nulls, "NaN" and trailing text. Possessive quantifiers
# match the pairs in linear time without growing the stack, whatever the track length. Trying the
# most common pair format first nearly halves the matching time.
_WHITESPACE = r"[ \t\r\n]*"
_NUMBER = r"-?(?:[1-9]\d*|0)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_PAIR = rf"{_WHITESPACE}\[{_WHITESPACE}{_NUMBER}{_WHITESPACE},{_WHITESPACE}{_NUMBER}{_WHITESPACE}\]"
_FAST_PATH_PAIR = r"\[-?[1-9]\d*\.\d+,-?[1-9]\d*\.\d+\]"
_POLYLINE = rf"\A{_WHITESPACE}\[(?:{_PAIR}(?:,{_FAST_PATH_PAIR}|{_WHITESPACE},{_PAIR})*+)?+{_WHITESPACE}\]{_WHITESPACE}\z"


def is_well_formed(polyline: Value = "polyline") -> Column:
    """Test if the string is a possibly empty JSON array of number pairs. False for null."""
    return coalesce(column(polyline).rlike(_POLYLINE), lit(False))


def empty_if_malformed(polyline: Value = "polyline") -> Column:
    """Replace a null or malformed polyline with '[]'."""
    return when(is_well_formed(polyline), column(polyline)).otherwise("[]")


def fix_count(polyline: Value = "polyline") -> Column:
    """Count the fixes in a well-formed polyline."""
    text = column(polyline)
    n_open_brackets = octet_length(text) - octet_length(replace(text, lit("[")))
    return (n_open_brackets - 1).cast("bigint")


def try_fix_count(polyline: Value = "polyline") -> Column:
    """Count the fixes in a polyline, returning null rather than 0 if it is null or malformed."""
    return when(is_well_formed(polyline), fix_count(polyline))


def first_fix(polyline: Value = "polyline") -> tuple[Column, Column]:
    """Return the first (longitude, latitude) of a well-formed polyline, or nulls if it is empty."""
    return _parse_pair(
        substring_index(substring_index(column(polyline), "]", 1), "[", -1)
    )


def last_fix(polyline: Value = "polyline") -> tuple[Column, Column]:
    """Return the last (longitude, latitude) of a well-formed polyline, or nulls if it is empty."""
    return _parse_pair(
        substring_index(substring_index(column(polyline), "[", -1), "]", 1)
    )


def _parse_pair(pair: Column) -> tuple[Column, Column]:
    return (
        substring_index(pair, ",", 1).try_cast("double"),
        substring_index(pair, ",", -1).try_cast("double"),
    )


def take_fixes(count: int, polyline: Value = "polyline") -> Column:
    """Truncate a well-formed polyline to its first `count` fixes. It must have at least `count`."""
    return concat(substring_index(column(polyline), "]", count), lit("]]"))


def parse(polyline: Value = "polyline", decimals: int | None = None) -> Column:
    """Parse a well-formed polyline into a track.

    If `decimals` is set, coordinates are parsed as exact decimals and rounded half away from zero
    before being cast to double.
    """
    if decimals is None:
        return from_json(column(polyline), "array<array<double>>")
    decimal_track = from_json(column(polyline), f"array<array<decimal(38,{decimals})>>")
    return decimal_track.cast("array<array<double>>")


def fix_distance_m(fix1: Column, fix2: Column) -> Column:
    """Return the haversine distance in metres between two fixes of a track."""
    return haversine_m(fix1[0], fix1[1], fix2[0], fix2[1])


def step_lengths_m(track: Value = "track") -> Column:
    """Return the distances between consecutive fixes, one element fewer than the track."""
    fixes = column(track)
    next_fixes = F.slice(fixes, 2, size(fixes))
    return transform(
        next_fixes, lambda fix, prev_idx: fix_distance_m(fixes[prev_idx], fix)
    )


def route_m(track: Value = "track") -> Column:
    """Return the driven distance in metres: the sum of a track's step lengths."""
    return array_sum(step_lengths_m(track))


def track_cells(cells_per_degree: int, track: Value = "track") -> Column:
    """Map each fix to its grid cell id, preserving order."""
    return transform(
        column(track), lambda fix: cell_id_at(fix[0], fix[1], cells_per_degree)
    )
