"""Strict date and timestamp parsing. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    translate,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid date in exact YYYY-MM-DD format. Other strings give null, or fail the job if ``strict``."""
    parsed = when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a date: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def days_between(start: Column, end: Column) -> Column:
    """Return the days between two date strings: negative if ``end`` is earlier, null if either is invalid."""
    return datediff(parse_date(end), parse_date(start)).cast("bigint")


def parse_log_time(text: Column) -> Column:
    """Parse a date, optionally followed by ``T`` or a space and HH:MM:SS with up to six decimals; null if invalid."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN}([T ]{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips through :func:`parse_log_time`."""
    return translate(timestamp.cast("string"), " ", "T")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def timestamp_literal(value: date) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
