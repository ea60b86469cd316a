"""Date parsing and calendar attributes."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    get,
    lit,
    make_date,
    month,
    quarter,
    raise_error,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
    year,
)

MONTH_FIRST_FORMAT = "MM/dd/yyyy hh:mm:ss a"

WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# yyyy, yyyy-m or yyyy-m-d; only a full date may be followed by a time. Spark's built-in cast also
# accepts signed and seven-digit years, which can't be represented as a date key.
_ISO_DATE_PATTERN = r"\A\s*(?!0000)\d{4}(?:-\d\d?-\d\d?(?:[ T]|\s*\z)|(?:-\d\d?)?\s*\z)"


def parse_date(
    text: Column, date_format: str | None = None, *, strict: bool = False
) -> Column:
    """Parse a string as a date in the years 1 to 9999, dropping any time component.

    Without a format the string is trimmed and parsed as ``yyyy[-m[-d]]``. Invalid input returns
    null, or fails the job when ``strict`` is set. Null stays null in both modes. The result is
    independent of the session time zone: a format with a time zone field returns the UTC date.
    """
    if date_format is None:
        date = when(text.rlike(_ISO_DATE_PATTERN), try_to_date(text))
    else:
        parsed = _parse_date_utc(text, date_format)
        date = when(year(parsed).between(1, 9999), parsed)
    if not strict:
        return date
    parse_error = raise_error(format_string("Unreadable date: '%s'", text))
    return when(text.isNotNull(), coalesce(date, parse_error))


def parse_month_first(text: Column) -> Column:
    """The day of a text such as ``03/09/2022 01:15:00 PM``, else null."""
    # Failed parses are slow, so prefilter with a cheap LIKE pattern.
    return when(text.like("__/__/____ %"), parse_date(text, MONTH_FIRST_FORMAT))


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Return a date's numeric calendar attributes, keyed by column name."""
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "quarter": quarter(date),
    }


def date_names(date: Column) -> dict[str, Column]:
    """Return a date's full English weekday and month names, keyed by column name."""
    return {
        "day_of_week": get(lit(WEEKDAY_NAMES), weekday(date)),
        "month_name": get(lit(MONTH_NAMES), month(date) - 1),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timezone-naive timestamps, rounded down.

    ``timestampdiff`` would convert through the session time zone and shift times in a DST gap.
    """
    return floor((end - start).cast("decimal(20, 6)")).cast("long")


def month_number(date: Column) -> Column:
    """Return a sequential month index, so that month arithmetic is integer arithmetic."""
    return year(date) * 12 + month(date) - 1


def month_parts(month_index: Column) -> dict[str, Column]:
    """Split a :func:`month_number` into year and month, keyed by column name."""
    return {"year": floor(month_index / 12).cast("int"), "month": month_index % 12 + 1}


def _parse_date_utc(text: Column, date_format: str) -> Column:
    """Parse a date in UTC. Spark defaults to the session time zone, where it may not exist."""
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", date_format)):
        text = concat(text, lit("|Z"))
        date_format = f"{date_format}|X"
    epoch_seconds = unix_seconds(try_to_timestamp(text, lit(date_format)))
    return date_from_unix_date(floor(epoch_seconds / 86_400).cast("int"))
