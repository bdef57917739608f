"""Date and time expressions for wall-clock timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and `date_format` interpret a `timestamp_ntz` in the session time zone,
which shifts timestamps that fall in a DST gap. These functions are independent of that time zone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Meteorological seasons: three months each, starting in March.
SEASON_NAMES = ("Spring", "Summer", "Autumn", "Winter")

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12
MICROS_PER_HOUR = 3_600_000_000

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= DAY_NAMES.index("Saturday")


def season_of_month(month: Column) -> Column:
    """Map a month number (1 to 12) to a season number, from 1 (spring) to 4 (winter)."""
    return (F.floor(F.pmod(month - 3, F.lit(MONTHS_PER_YEAR)) / 3) + 1).cast("int")


def day_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return _name_at(DAY_NAMES, F.weekday(timestamp) + 1)


def month_name(timestamp: Column | str) -> Column:
    """Return the full English name of the month."""
    return _name_at(MONTH_NAMES, F.month(timestamp))


def season_name(timestamp: Column | str) -> Column:
    """Return the English name of the season."""
    return _name_at(SEASON_NAMES, season_of_month(F.month(timestamp)))


def cyclical_encoding(prefix: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a value as `<prefix>_sin` and `<prefix>_cos`, so the ends of its cycle are adjacent."""
    angle = 2 * math.pi * value / period
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}


def calendar_indicators(timestamp_col: str) -> dict[str, Column]:
    """One-hot encode the weekday (`wd_0` is Monday) and hour. A null timestamp gives all zeros."""
    encodings = [("wd", "weekday", DAYS_PER_WEEK), ("hour", "hour", HOURS_PER_DAY)]
    return {
        f"{prefix}_{level}": F.expr(f"int({sql_func}(`{timestamp_col}`) <=> {level})")
        for prefix, sql_func, num_levels in encodings
        for level in range(num_levels)
    }


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00 in wall-clock time."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to `timestamp_ntz`. The inverse of `epoch_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to wall-clock time in the given time zone."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), from_epoch_micros(F.unix_micros(instant))
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_weeks_between(start: Column, end: Column) -> Column:
    """Return the number of complete 168-hour weeks from `start` to a later `end`."""
    micros_per_week = F.lit(MICROS_PER_HOUR * HOURS_PER_DAY * DAYS_PER_WEEK)
    return F.call_function("div", micros_between(start, end), micros_per_week).cast(
        "int"
    )


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to a wall-clock timestamp."""
    return timestamp + F.make_dt_interval(hours=F.lit(hours))


def _name_at(names: Sequence[str], index: Column) -> Column:
    # In ANSI mode `element_at` is treated as non-nullable and returns a name for a null index.
    return F.try_element_at(F.lit(list(names)), index)
