"""Strict parsing and calendar arithmetic in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larderlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Components of the source timestamp formats: yyyy-MM-dd, HH:mm and :ss. Year 0000 is invalid.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r" \d\d:\d\d"
_SECOND_PATTERN = r"(?::\d\d)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date strictly as ``yyyy-MM-dd``; null for any other format or an invalid date."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName, *, seconds_optional: bool = False) -> Column:
    """Parse a UTC timestamp strictly as ``yyyy-MM-dd HH:mm:ss``; null for anything else.

    With ``seconds_optional``, ``yyyy-MM-dd HH:mm`` is also accepted. A regex check followed by a
    cast avoids the exception that a format-based parser throws for each row in the other format.
    """
    text = as_column(text)
    pattern = (
        _DATE_PATTERN
        + _HOUR_MINUTE_PATTERN
        + _SECOND_PATTERN
        + ("?" if seconds_optional else "")
    )
    # A timestamp_ntz is interpreted as UTC when converted to epoch seconds.
    instant = F.timestamp_seconds(F.to_unix_timestamp(text.try_cast("timestamp_ntz")))
    return F.when(text.rlike(rf"\A{pattern}\z"), instant)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    return (F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def epoch_day(instant: ColumnOrName, offset_seconds: int = 0) -> Column:
    """Return UTC days since 1970-01-01. The result is not limited to the date type's range."""
    return F.floor((F.unix_seconds(instant) + offset_seconds) / SECONDS_PER_DAY)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed minutes to two decimal places; negative if ``end`` is before ``start``."""
    # Whole seconds never fall halfway between two hundredths of a minute, so rint is exact.
    return F.rint(seconds_between(start, end) * 100 / 60) / 100
