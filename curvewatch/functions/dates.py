"""Date and time expressions. Timestamps are truncated in UTC by epoch arithmetic, ignoring the session time zone."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

Day = datetime.date | str

FIRST_DAY = "0001-01-01"
LAST_DAY = "9999-12-31"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

INSTANT_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)
_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm") + 1


def day(value: Day) -> Column:
    """Build a date literal from a date or ISO string. Invalid input raises ``ValueError`` immediately."""
    return lit(datetime.date.fromisoformat(str(value)).isoformat()).cast("date")


def build_date_filter_sql(column: str, dates: Collection[str]) -> str:
    """Build a SQL predicate matching any of the given ISO dates, in a form that supports predicate pushdown."""
    date_literals = ", ".join(f"DATE '{iso_date}'" for iso_date in sorted(dates))
    return f"{column} IN ({date_literals})" if dates else "false"


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO string, assuming UTC if it has no offset."""
    parsed = datetime.datetime.fromisoformat(text)
    return lit(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=datetime.UTC)).isoformat()
    ).cast("timestamp")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_number(date: Column) -> Column:
    """Return the index of a date's Monday-to-Sunday week since the epoch. Epoch day 0 was a Thursday."""
    return floor((unix_date(date) + 3) / 7).cast("int")


def week_start(week: Column) -> Column:
    """Return the Monday of a week indexed by ``week_number``."""
    return date_from_unix_date(week * 7 - 3)


def time_slot(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_slot(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_today() -> Column:
    """Return the UTC date at query execution time."""
    return utc_day(current_timestamp())


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset. Return null for invalid input and local times."""
    # Seconds are optional in ISO 8601, but Spark's cast requires them before a time zone.
    with_seconds = when(substring(text, _SECONDS_POSITION, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), _SECONDS_POSITION, 0)
    )
    return when(text.rlike(INSTANT_PATTERN), with_seconds.try_cast("timestamp"))
