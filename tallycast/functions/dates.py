"""Date parsing, formatting and calendar fields, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_replace,
    substring_index,
    trim,
    unix_seconds,
    when,
    year,
)

CALENDAR_FIELDS = ("year", "month", "day_of_week", "is_weekend")

_SATURDAY = 5
_SECONDS_PER_DAY = 86_400

# Accepted date and timestamp formats.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_US_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})\z"
_ISO_MIDNIGHT_PATTERN = rf"\A{_ISO_DATE_PATTERN}(T00:00:00\.000)?\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"{_ISO_DATE_PATTERN}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{3}})?"
)
_UTC_OFFSET_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"


def parse_day(text: Column | str) -> Column:
    """Reads ``3/7/2025``, ``2025-03-07`` or ``2025-03-07T00:00:00.000``; null for anything else."""
    trimmed = trim(text)
    return (
        when(
            trimmed.rlike(_US_DATE_PATTERN),
            regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2"),
        )
        .when(trimmed.rlike(_ISO_MIDNIGHT_PATTERN), trimmed)
        .try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return (
        when(text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text)
        .try_cast("timestamp")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def calendar_fields(date_col: Column | str) -> dict[str, Column]:
    """Return year, month (1-12), weekday (Monday is 0) and weekend flag (0 or 1) by column name."""
    weekday = F.weekday(date_col)
    values = (
        year(date_col),
        month(date_col),
        weekday,
        (weekday >= _SATURDAY).cast("int"),
    )
    return dict(zip(CALENDAR_FIELDS, values, strict=True))
