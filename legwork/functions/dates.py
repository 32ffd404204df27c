"""Date and timestamp helpers. None depend on the session time zone or fail on malformed strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

# Spark's cast also accepts '2024', '2024-1-5' and trailing text; flight dates must be exactly yyyy-MM-dd.
ISO_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86_400


def parse_flight_date(column: str = "fl_dt") -> Column:
    """Parse a string column as a date, returning null unless it is a valid ``yyyy-MM-dd`` date."""
    date_str = col(column)
    return when(date_str.rlike(ISO_DAY_PATTERN), date_str.try_cast("date"))


def utc_midnight(date: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date.cast("string"), 1, 7)
