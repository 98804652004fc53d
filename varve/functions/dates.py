"""Date and timezone-naive timestamp helpers, independent of the system clock and the session time zone."""

import re
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    rpad,
    to_date,
    when,
)

# Sentinel end date for a version that is still current.
OPEN_END = date(9999, 12, 31)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def as_date(value: date | str) -> date:
    """Convert a date or a valid yyyy-MM-dd string to a date; raise ``ValueError`` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(_DATE_PATTERN, value):
        try:
            return date.fromisoformat(value)
        except ValueError as error:
            raise ValueError(f"{value!r} is not a real date") from error
    raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")


def as_time(value: datetime | str) -> datetime:
    """Convert a naive datetime or a valid yyyy-MM-dd HH:mm:ss string to a datetime; raise ``ValueError`` otherwise."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return value
    if isinstance(value, str) and re.fullmatch(
        f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}", value
    ):
        try:
            return datetime.fromisoformat(value)
        except ValueError as error:
            raise ValueError(f"{value!r} is not a real time") from error
    raise ValueError(
        f"expected a time written yyyy-MM-dd HH:mm:ss without a zone, got {value!r}"
    )


def literal(value: Any) -> Column:
    """Create a literal column. Unlike ``F.lit``, this ignores the system time zone and supports years before 1000."""
    if isinstance(value, date):
        return lit(value.isoformat()).cast(
            "timestamp_ntz" if isinstance(value, datetime) else "date"
        )
    return lit(value)


def parse_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd date, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss timestamp with up to six fractional digits, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_time(time: Column) -> Column:
    """Format a timestamp with six fractional digits. ``date_format`` would shift timestamps in a DST gap."""
    text = time.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def start_of_hour(time: Column) -> Column:
    """Truncate a naive timestamp to the hour. ``date_trunc`` would convert it using the session time zone."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    return floor((end - start).cast("decimal(24,6)")).cast("bigint")


def inclusive_end_date(next_start: Column) -> Column:
    """Return a version's inclusive end date: the day before ``next_start``, or ``OPEN_END`` if that is null."""
    return coalesce(date_sub(next_start, 1), lit(OPEN_END))
