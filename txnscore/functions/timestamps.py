"""Expressions for timezone-naive timestamps: parsing, calendar features and elapsed days.

All results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    month,
    nullif,
    regexp_extract,
    trunc,
    when,
    year,
)

from txnscore.schemas import CALENDAR_FEATURES

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE = r"[T ](?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = r":[0-5]\d"
_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_SIMPLE_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:{_MINUTE}{_SECOND})?\z"


def parse_plain_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or T and ``HH:mm:ss``. Return null if invalid."""
    return when(text.rlike(_SIMPLE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column, seconds_optional: bool = False) -> Column:
    """Parse like :func:`parse_plain_timestamp`, also allowing fractional seconds, a UTC offset and surrounding spaces.

    The offset is dropped rather than applied, to preserve the customer's local time.
    """
    seconds_pattern = rf"(?:{_SECOND}(?:\.\d{{1,6}})?)" + "?" * seconds_optional
    pattern = rf"\A *+({_DATE}(?:{_MINUTE}{seconds_pattern}|(?= *\z))){_OFFSET}? *\z"
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("timestamp_ntz")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the hour, day of month, month and year, keyed by feature name."""
    extractors = (hour, dayofmonth, month, year)
    return {
        name: extract(timestamp)
        for name, extract in zip(CALENDAR_FEATURES, extractors, strict=True)
    }


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps. This can be one less than the calendar-day difference."""
    return F.extract(lit("DAY"), end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")
