"""Timezone-naive timestamp and duration helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    month,
    raise_error,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_date,
    when,
    year,
)

from lapsewatch.functions.numbers import floor_divide

MICROS_PER_DAY = 86_400_000_000

# yyyy-MM-dd with an optional HH:mm:ss. Year 0000 is rejected because it is not a calendar year.
_DATE_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_EPOCH = datetime(1970, 1, 1)


def parse_timestamp(
    text: Column, format: str | None = None, strict: bool = False
) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]``, or the given format, as a ``timestamp_ntz``.

    Unparseable text returns null, or fails the job if ``strict`` is set. A plain cast would be too
    lenient: it trims whitespace and accepts ``2024`` and ``2024-1-2T03``.
    """
    if format is None:
        parsed = when(text.rlike(_DATE_TEXT), text.try_cast("timestamp_ntz"))
    else:
        is_parseable = try_to_timestamp(text, lit(format)).isNotNull()
        parsed = when(is_parseable, to_timestamp_ntz(text, lit(format)))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("unreadable date: '"), text, lit("'")))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return the job's reference time: ``as_of`` if given, otherwise the current local time."""
    if as_of is not None and as_of.tzinfo is not None:
        raise ValueError("booking times have no zone, so the as-of time must have none")
    return as_of or datetime.now()


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would apply a time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the signed difference in microseconds between two ``timestamp_ntz`` columns."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, floored: +2 hours is 0 even across midnight; -2 hours is -1."""
    return floor_divide(elapsed_micros(start, end), lit(MICROS_PER_DAY))


def mean_days(total_micros: Column, count: Column) -> Column:
    """Average ``count`` durations, then floor to whole days. Return null if there are none."""
    return when(
        count > 0, floor_divide(floor_divide(total_micros, count), lit(MICROS_PER_DAY))
    )


def period_number(timestamp: Column, days: int) -> Column:
    """Return the time bucket index. Timestamps in one bucket are less than ``days`` days apart."""
    return floor_divide(unix_date(timestamp.cast("date")), lit(days))


def month_number(timestamp: Column) -> Column:
    """Return the number of calendar months since January 1970."""
    return (year(timestamp) - _EPOCH.year) * 12 + month(timestamp) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return add_months(lit(_EPOCH.date()), month_index)
