"""Venue timestamp parsing and time bucketing. All times are UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from marketfeed.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats sent by venues.
EPOCH_MILLIS = r"^[0-9]{13}\z"
EPOCH_SECONDS = r"^[0-9]{10}\z"
ISO_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?\z"


def _parse_timestamp(text: Column, iso_part: Column) -> Column:
    return (
        when(text.rlike(ISO_TIME), concat(iso_part, lit("Z")).try_cast("timestamp"))
        .when(text.rlike(EPOCH_MILLIS), timestamp_millis(text.try_cast("bigint")))
        .when(text.rlike(EPOCH_SECONDS), timestamp_seconds(text.try_cast("bigint")))
    )


def event_time(text: ColumnOrName) -> Column:
    """Parse a timestamp string, preserving fractional seconds. Return null if it is invalid."""
    text = as_column(text)
    return _parse_timestamp(text, substring_index(text, "Z", 1))


def model_time(text: ColumnOrName) -> Column:
    """Parse the timestamp the price model uses to order trades. ISO timestamps are truncated to seconds."""
    text = as_column(text)
    return _parse_timestamp(text, text.substr(1, len("yyyy-MM-ddTHH:mm:ss")))


def live_model_time(text: ColumnOrName) -> Column:
    """Parse `model_time` for the live feed, returning null for ISO timestamps without fractional seconds."""
    text = as_column(text)
    return when(text.contains(".") | ~text.contains("T"), model_time(text))


def detect_time_format(text: ColumnOrName) -> Column:
    """Return the format name of a timestamp string, or 'unreadable' if it cannot be parsed."""
    text = as_column(text)
    return (
        when(text.rlike(EPOCH_MILLIS), "epoch_millis")
        .when(text.rlike(EPOCH_SECONDS), "epoch_seconds")
        .when(event_time(text).isNull(), "unreadable")
        .when(text.contains("."), "iso_fraction")
        .otherwise("iso_plain")
    )


def stored_time(text: ColumnOrName) -> Column:
    """Format a timestamp string for the trades table: epoch milliseconds become ISO, truncated to seconds."""
    text = as_column(text)
    since_epoch = text.substr(1, 10).try_cast("bigint").cast("interval second")
    timestamp_ntz = lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    iso_string = concat(translate(timestamp_ntz.cast("string"), " ", "T"), lit(".000"))
    return when(text.rlike(EPOCH_MILLIS), iso_string).otherwise(text)


def extract_date_string(text: ColumnOrName) -> Column:
    """Extract the date prefix of an ISO timestamp string without validating it."""
    return as_column(text).substr(1, len("yyyy-MM-dd"))


def add_micros(time: ColumnOrName, micros: int | Column) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def interval_start(time: ColumnOrName, interval_micros: int) -> Column:
    """Round `time` down to the start of its epoch-aligned interval of `interval_micros` microseconds."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_day(time: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)).cast("int"))
