"""Parse, format and filter index dates such as 02JAN2018, independent of time zone and locale."""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations used in the DDMONYYYY format.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_DAY_PATTERN = re.compile(rf"([0-9]{{2}})({'|'.join(MONTHS)})([0-9]{{4}})")
_SECONDS_PER_DAY = 86400
_MAX_RANGES = 128


def parse_day(text: str) -> datetime.date:
    """Parse a string such as '01oct2018' into a date."""
    match = _DAY_PATTERN.fullmatch(text.upper())
    if match is None:
        raise ValueError(f"{text!r} is not a day like '02JAN2018'")
    day, month, year = match.groups()
    return datetime.date(int(year), MONTHS.index(month) + 1, int(day))


def format_day(day: Column) -> Column:
    """Format a date as DDMONYYYY, using its individual fields to avoid time zone conversion."""
    return F.concat(
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.upper(F.monthname(day)),
        F.lpad(F.year(day).cast("string"), 4, "0"),
    )


def day_from_text(text: Column) -> Column:
    """Parse a DDMONYYYY column into dates, with null for invalid input. Inverse of `format_day`."""
    return F.to_date(F.try_to_timestamp(text, F.lit("ddMMMyyyy")))


def is_on_day(timestamp: Column, day: datetime.date) -> Column:
    """Check whether a timestamp falls on `day`, using a half-open range to allow predicate pushdown."""
    return (timestamp >= _midnight(day)) & (
        timestamp < _midnight(day + datetime.timedelta(days=1))
    )


def within_days(timestamp: Column, days: Iterable[datetime.date]) -> Column:
    """Build a pushdown predicate that matches every date or timestamp on the given days.

    Consecutive days are merged into one range. Beyond `_MAX_RANGES`, ranges are also merged across
    the smallest gaps, so the predicate may match extra days.
    """
    sorted_days = sorted(set(days))
    gap_indices = [
        i
        for i in range(1, len(sorted_days))
        if (sorted_days[i] - sorted_days[i - 1]).days > 1
    ]
    split_indices = sorted(
        gap_indices, key=lambda i: sorted_days[i - 1] - sorted_days[i]
    )[: _MAX_RANGES - 1]
    boundaries = [0, *sorted(split_indices), len(sorted_days)]

    def build_predicate(start: int, stop: int) -> Column:
        if stop - start > 1:
            return build_predicate(start, (start + stop) // 2) | build_predicate(
                (start + stop) // 2, stop
            )
        # String literals are coerced to the column's type, so no column cast blocks predicate pushdown.
        return timestamp.between(
            f"{sorted_days[boundaries[start]]}",
            f"{sorted_days[boundaries[stop] - 1]} 23:59:59.999999",
        )

    return build_predicate(0, len(boundaries) - 1) if sorted_days else F.lit(False)


def has_time_of_day(timestamp: Column) -> Column:
    return timestamp != timestamp.cast("date").cast("timestamp_ntz")


def days_since_epoch(timestamp: Column) -> Column:
    """Return fractional days since 1970-01-01 in wall-clock time."""
    elapsed = timestamp.cast("timestamp_ntz") - _midnight(datetime.date(1970, 1, 1))
    return elapsed.cast("decimal(18, 6)").cast("double") / _SECONDS_PER_DAY


def _midnight(day: datetime.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
