"""Timestamp and UTC date helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.text import matches

_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_SECONDS_PATTERN = r"\d\d(?:[.,]\d+)?"
_COMMON_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET_PATTERN}"
)
# ISO 8601 extended (with separators) or basic (without) format. Seconds and offset are optional in both.
_ISO_TIMESTAMP_PATTERN = rf"(?:\d{{4}}-\d\d-\d\dT\d\d:\d\d(?::{_SECONDS_PATTERN})?|\d{{8}}T\d{{4}}(?:{_SECONDS_PATTERN})?){_OFFSET_PATTERN}?"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_SECOND = 1_000_000


def instant(moment: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC rather than system local time."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((aware - _EPOCH) // timedelta(microseconds=1)))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would also accept bare dates and years, and would apply the session time zone.
    """
    extended = F.regexp_replace(
        text, r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?", "$1-$2-$3T$4:$5:"
    )
    with_seconds = F.regexp_replace(F.translate(extended, ",", "."), r":(?!\d)", ":00")
    with_offset = F.regexp_replace(with_seconds, r"(T[\d:.]+)\z", "$1Z")
    return (
        F.when(matches(text, _COMMON_TIMESTAMP_PATTERN), text)
        .when(matches(text, _ISO_TIMESTAMP_PATTERN), with_offset)
        .try_cast("timestamp")
    )


def utc_date(moment: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        _floor_div(F.unix_micros(moment), 86_400 * _MICROS_PER_SECOND).cast("int")
    )


def utc_month(moment: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(moment), "month")


def utc_hour(moment: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        _floor_div(F.unix_micros(moment), 3_600 * _MICROS_PER_SECOND) * 3_600
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_SECOND


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
