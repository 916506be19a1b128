"""Date and time expressions that use epoch arithmetic to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.text import PADDING
from kerbflow.settings import LOCAL_OFFSET_MINUTES

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"\A{PADDING}((?!0000)\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)"
    rf"(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?{PADDING}\z"
)
_CANONICAL_TIMESTAMP_PATTERN = r"\A[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\+00:00\z"
MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds, an optional fraction and an optional offset (default UTC).

    Other formats and invalid dates or times return null.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    local_datetime, offset = (
        F.regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    utc_offset = F.rpad(offset, len("+00:00"), "+00:00").cast("interval hour to minute")
    # Fast path: nearly all devices use the canonical format, which is far cheaper to match than the full regex.
    since_epoch = F.when(
        text.rlike(_CANONICAL_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz") - epoch,
    ).when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_datetime.try_cast("timestamp_ntz") - epoch - utc_offset,
    )
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def epoch_hour(timestamp: Column, offset_minutes: int = 0) -> Column:
    """Return whole hours since the epoch in a time zone `offset_minutes` ahead of UTC."""
    return F.floor((F.unix_seconds(timestamp) + offset_minutes * 60) / 3600)


def local_epoch_hour(timestamp: Column) -> Column:
    """Return whole hours since the epoch in local time."""
    return epoch_hour(timestamp, LOCAL_OFFSET_MINUTES)


def epoch_hour_to_date(hours: Column) -> Column:
    """Convert an epoch hour to a date."""
    return F.date_from_unix_date(F.floor(hours / 24).cast("int"))


def epoch_hour_to_hour_of_day(hours: Column) -> Column:
    """Convert an epoch hour to the hour of the day (0-23)."""
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(epoch_hour(timestamp) * 3600)


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date in UTC."""
    return epoch_hour_to_date(epoch_hour(timestamp))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def local_date(timestamp: Column) -> Column:
    """Return the calendar date in local time."""
    return epoch_hour_to_date(local_epoch_hour(timestamp))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
