"""Calendar periods, identified by pandas-style frequency codes.

`H`, `D`, `W`, `M`, `Q` and `Y` (or `A`) denote the hour, day, Monday-to-Sunday week, month,
quarter and year. An anchor suffix sets where a period ends: `W-MON` runs from Tuesday to Monday,
`Q-JAN` has a quarter ending in January, and `Y-JUN` runs from July to June.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipsight.functions.calendar import DAYS_PER_WEEK, DAY_NAMES, MONTH_NAMES, add_hours

_MONTHS_PER_UNIT = {"M": 1, "Q": 3, "Y": 12, "A": 12}
_DAY_SUFFIXES = [name[:3].upper() for name in DAY_NAMES]
_MONTH_SUFFIXES = [name[:3].upper() for name in MONTH_NAMES]
_SUFFIXES = {
    "H": [],
    "D": [],
    "W": _DAY_SUFFIXES,
    "M": [],
    "Q": _MONTH_SUFFIXES,
    "Y": _MONTH_SUFFIXES,
    "A": _MONTH_SUFFIXES,
}


def period_start(timestamp: Column | str, period_code: str) -> Column:
    """Truncate `timestamp` to the start of its period, as `timestamp_ntz`."""
    midnight = period_start_date(timestamp, period_code).cast("timestamp_ntz")
    return add_hours(midnight, F.hour(timestamp)) if period_code == "H" else midnight


def period_start_date(timestamp: Column | str, period_code: str) -> Column:
    """Return the first date of the period containing `timestamp`."""
    unit, offset = _parse_period_code(period_code)
    day = F.to_date(timestamp)
    if unit == "W":
        return F.date_sub(day, F.pmod(F.weekday(day) - offset, F.lit(DAYS_PER_WEEK)))
    if unit in _MONTHS_PER_UNIT:
        months_since_start = F.pmod(
            F.month(day) - 1 - offset, F.lit(_MONTHS_PER_UNIT[unit])
        )
        return F.add_months(F.trunc(day, "month"), -months_since_start)
    return day


def period_label(timestamp: Column | str, period_code: str) -> Column:
    """Return a period label such as `2024-03`, `2024Q1` or `2024-01-01/2024-01-07`.

    Fiscal years and their quarters are labelled with the calendar year in which the fiscal year ends.
    """
    unit, _ = _parse_period_code(period_code)
    start_date = period_start_date(timestamp, period_code)
    start_date_str = start_date.cast("string")
    if unit == "H":
        return F.format_string("%s %02d:00", start_date_str, F.hour(timestamp))
    if unit == "D":
        return start_date_str
    if unit == "W":
        return F.concat(
            start_date_str, F.lit("/"), F.date_add(start_date, 6).cast("string")
        )
    if unit == "M":
        return F.format_string("%04d-%02d", F.year(start_date), F.month(start_date))
    year_start = period_start_date(timestamp, "Y" + period_code[1:])
    year = F.year(F.add_months(year_start, 11)).cast("string")
    if unit == "Q":
        quarter = (
            F.floor(F.pmod(F.month(start_date) - F.month(year_start), F.lit(12)) / 3)
            + 1
        )
        return F.concat(year, F.lit("Q"), quarter.cast("string"))
    return year


def _parse_period_code(period_code: str) -> tuple[str, int]:
    """Return the unit and its start offset, in days after Monday or months after January."""
    unit, separator, suffix = period_code.partition("-")
    if unit not in _SUFFIXES or (separator and suffix not in _SUFFIXES[unit]):
        raise ValueError(
            f"Unknown period code {period_code!r}: use one of {', '.join(_SUFFIXES)}, "
            "optionally with an end as in W-MON, Q-JAN or Y-JUN"
        )
    return unit, _SUFFIXES[unit].index(suffix) + 1 if separator else 0
