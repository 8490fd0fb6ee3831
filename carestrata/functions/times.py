"""FHIR date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    least,
    lit,
    sequence,
    substr,
    substring,
    timestamp_micros,
    translate,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from carestrata.config import DateWindow
from carestrata.functions.text import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_YEAR = r"^(?!0000)\d{4}"
_TIME_OF_DAY = r"T\d\d:\d\d:\d\d(\.\d{1,6})?"
_WITH_ZONE = rf"{_YEAR}-\d\d-\d\d{_TIME_OF_DAY}(Z|[+-]\d\d:\d\d)\z"
_WITHOUT_ZONE = rf"{_YEAR}(-\d\d(-\d\d({_TIME_OF_DAY})?)?)?\z"
_PERIOD_START = "0000-01-01T00:00:00Z"


def instant(text: ColumnOrName) -> Column:
    """Parse a FHIR date or dateTime as a timestamp; a year, month or day resolves to its start.

    Any other format returns null, including many that a plain cast would accept.
    """
    text = as_column(text)
    suffix_start = least(F.length(text) + 1, lit(len(_PERIOD_START)))
    padded = concat(text, substr(lit(_PERIOD_START), suffix_start))
    with_zone = when(text.rlike(_WITH_ZONE), text).when(
        text.rlike(_WITHOUT_ZONE), padded
    )
    # Unlike try_cast, this does not throw and catch an exception for every invalid date.
    return try_to_timestamp(with_zone)


def time_precision(text: ColumnOrName) -> Column:
    """Return the precision of a valid FHIR dateTime: ``year``, ``month``, ``day`` or ``time``."""
    length = F.length(text)
    precision = (
        when(length == 4, "year").when(length == 7, "month").when(length == 10, "day")
    )
    return when(instant(text).isNotNull(), precision.otherwise("time"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for anything else."""
    text = as_column(text)
    return try_to_date(when(text.rlike(rf"{_YEAR}-\d\d-\d\d\z"), text))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as YYYY-MM."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_day(timestamp))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with a ``Z`` suffix, omitting fractional seconds if zero."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    utc_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down without casting to double."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def window_dates(window: DateWindow) -> Column:
    """Return the dates in the window as an array."""
    return sequence(lit(window.start), lit(window.end))


def in_window(date_col: ColumnOrName, window: DateWindow) -> Column:
    """Return whether a date falls within the window."""
    return as_column(date_col).between(window.start, window.end)
