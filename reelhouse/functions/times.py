"""Conversions between epoch seconds, dates and ISO strings. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Maximum number of seconds before or after the Unix epoch that fits in a 64-bit nanosecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036

_ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def iso_time(epoch_seconds: Column) -> Column:
    """Format epoch seconds as YYYY-MM-DDTHH:MM:SS. Return null for null or out-of-range input."""
    timestamp = F.timestamp_add("SECOND", epoch_seconds, _epoch())
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), text)


def is_iso_time(text: ColumnOrName) -> Column:
    """Check whether text matches YYYY-MM-DDTHH:MM:SS with a valid time of day. `parse_iso_date` validates the date."""
    return F.rlike(text, F.lit(_ISO_TIME))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO timestamp. Return null if the date is invalid."""
    return F.substring(text, 1, len("YYYY-MM-DD")).try_cast("date")


def iso_date(text: ColumnOrName) -> Column:
    """Return the date of a YYYY-MM-DDTHH:MM:SS timestamp, or null if the timestamp is invalid."""
    return F.when(is_iso_time(text), parse_iso_date(text))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch(), timestamp)


def epoch_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to UTC days since the Unix epoch, rounding down."""
    return F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int")


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, for use in month arithmetic and window frames."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` value as YYYY-MM."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)
