"""Trip timestamps and calendar fields.

Timestamps use TIMESTAMP_NTZ and interval arithmetic, so results do not depend on the system or
session time zone. (`timestamp_diff` is avoided because it converts through the session time zone.)
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    count_if,
    date_format,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    when,
)

from cabtrace.functions.columns import Value, column, rounded_ratio

FIX_INTERVAL_S = 15
HOUR_S = 3_600
DAY_S = 86_400
BAND_HOURS = 6
LOCAL_TIMEZONE = "Europe/Lisbon"

# Fixed-date public holidays plus Christmas Eve and New Year's Eve, as 'MM-dd'.
HOLIDAYS = (
    "01-01",
    "04-25",
    "05-01",
    "06-10",
    "08-15",
    "10-05",
    "11-01",
    "12-01",
    "12-08",
    "12-24",
    "12-25",
    "12-31",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def add_seconds(timestamp: Value, seconds: Value) -> Column:
    """Add whole seconds to a timestamp, returning null if the interval overflows."""
    return column(timestamp) + column(seconds).try_cast("interval second")


def seconds_between(start: Value, end: Value) -> Column:
    """Return the signed number of whole seconds from `start` to `end`."""
    return (column(end) - column(start)).cast("interval second").cast("bigint")


def utc_time(epoch: Value) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return add_seconds(expr(_EPOCH), epoch)


def utc_date(epoch: Value) -> Column:
    return utc_time(epoch).cast("date")


def epoch_seconds(timestamp: Value) -> Column:
    """Convert a UTC timestamp to epoch seconds."""
    return seconds_between(expr(_EPOCH), timestamp)


def epoch_to_local_time(epoch: Value, timezone: str) -> Column:
    """Convert epoch seconds to local time in `timezone`, accounting for daylight saving time."""
    return utc_to_local_time(utc_time(epoch), timezone)


def utc_to_local_time(timestamp: Value, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in `timezone`."""
    return convert_timezone(lit("UTC"), lit(timezone), column(timestamp))


def crosses_midnight(start: Value, seconds: Value, timezone: str) -> Column:
    """Test if `start` (UTC) and `start` + `seconds` fall on different dates in `timezone`."""
    end = add_seconds(start, seconds)
    start_date, end_date = (
        utc_to_local_time(ts, timezone).cast("date") for ts in (start, end)
    )
    return start_date != end_date


def time_bucket(epoch: Value, width_s: int) -> Column:
    """Return the index of the `width_s`-second bucket containing `epoch`, counted from 1970."""
    return floor(column(epoch) / width_s)


def fix_epoch(start_epoch: Value = "start_epoch", idx: Value = "idx") -> Column:
    """Derive the epoch seconds of the fix at index `idx`. Fixes have no timestamp of their own."""
    return column(start_epoch) + column(idx).cast("bigint") * FIX_INTERVAL_S


def duration_s(n_fixes: Value = "n_fixes") -> Column:
    """Return the seconds from a trip's first fix to its last, or null if it has no fixes."""
    count = column(n_fixes)
    return when(count > 0, (count - 1) * FIX_INTERVAL_S)


def time_band(timestamp: Value) -> Column:
    """Return the index of the six-hour time-of-day band, 0 to 3."""
    return (F.hour(column(timestamp)) / BAND_HOURS).cast("int")


def band_counts(timestamp: Value) -> dict[str, Column]:
    """Return a row count aggregate per time band, keyed by band label (00_06 to 18_24)."""
    return {
        f"{hour:02}_{hour + BAND_HOURS:02}": count_if(
            time_band(timestamp) == hour // BAND_HOURS
        )
        for hour in range(0, 24, BAND_HOURS)
    }


def band_percentages(timestamp: Value) -> list[Column]:
    """Return aggregates pct_00_06 to pct_18_24: the percentage of a group's rows in each band."""
    return [
        rounded_ratio(count * 100, F.count("*")).alias(f"pct_{band}")
        for band, count in band_counts(timestamp).items()
    ]


def month_label(timestamp: Value) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return date_format(column(timestamp).cast("date"), "yyyy-MM")


def is_holiday(timestamp: Value, holidays: Sequence[str] = HOLIDAYS) -> Column:
    """Test if a timestamp or date falls on one of the 'MM-dd' `holidays`, in any year."""
    month_day = month(column(timestamp)) * 100 + dayofmonth(column(timestamp))
    return month_day.isin([int(day.replace("-", "")) for day in holidays])
