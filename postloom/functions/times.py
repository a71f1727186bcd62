"""Strict timestamp parsing and formatting, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from postloom.functions.columns import ColumnOrName, as_column
from postloom.functions.text import full_match

DATE = r"(?!0000)\d{4}-\d\d-\d\d"
HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
LOCAL_TIME = rf"{DATE}T{HOUR_AND_MINUTE}:[0-5]\d(?:\.\d{{3}})?"
ZONE = rf"(?:Z|[+-]{HOUR_AND_MINUTE})"
BATCH_TIME = r"(?!0000)\d{4}-\d\d?-\d\d? (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# Unix timestamps above this magnitude are interpreted as milliseconds.
MAX_UNIX_SECONDS = 20_000_000_000


def to_epoch_micros(dt: datetime) -> int:
    """Convert `dt` to microseconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def floor_periods(micros: ColumnOrName, period_micros: int) -> Column:
    """Floor-divide `micros` by `period_micros`, rounding towards negative infinity."""
    micros = as_column(micros)
    return call_function(
        "div", micros - pmod(micros, period_micros), lit(period_micros)
    )


def date_prefix(text: ColumnOrName = "created_at") -> Column:
    """Return the date part (first ten characters) of a timestamp string without parsing it."""
    return substring(text, 1, 10)


def batch_date() -> Column:
    """Return the date part of `batch_datetime` as a string."""
    return date_prefix("batch_datetime")


def date_hour_prefix(text: ColumnOrName = "created_at") -> Column:
    """Return the date and hour (first thirteen characters) of a timestamp string."""
    return substring(text, 1, 13)


def try_parse_date(text: ColumnOrName = "created_at") -> Column:
    """Parse the date prefix, returning null unless it is a valid YYYY-MM-DD in year 1 or later."""
    date_text = date_prefix(text)
    return when(full_match(date_text, DATE), date_text.try_cast("date"))


def instant(text: ColumnOrName = "created_at") -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.mmm] followed by Z or +/-HH:MM as a timestamp; null if invalid.

    The offset is applied arithmetically because Spark's parser rejects offsets beyond 18 hours.
    """
    text = as_column(text)
    local_as_utc = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    offset_minutes = substring(text, -5, 2).cast("long") * 60 + substring(
        text, -2, 2
    ).cast("long")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    adjusted = timestamp_micros(
        unix_micros(local_as_utc) - sign * offset_minutes * MINUTE_MICROS
    )
    parsed = when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(adjusted)
    return when(full_match(text, LOCAL_TIME + ZONE), parsed)


# SQL equivalent of `instant(text)`, for use as a SQL function body. A test checks that they match.
INSTANT_SQL = rf"""
    CASE WHEN text RLIKE r'\A{LOCAL_TIME}{ZONE}\z' THEN if(
        endswith(text, 'Z'),
        try_cast(text AS TIMESTAMP),
        timestamp_micros(
            unix_micros(try_cast(left(text, length(text) - 6) || 'Z' AS TIMESTAMP))
            - if(substring(text, -6, 1) = '-', -1, 1) * {MINUTE_MICROS}
            * (bigint(substring(text, -5, 2)) * 60 + bigint(substring(text, -2, 2)))
        )
    ) END
"""


def local_instant(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.mmm] without a time zone as a UTC timestamp; null if invalid."""
    return when(
        full_match(text, LOCAL_TIME), concat(text, lit("Z")).try_cast("timestamp")
    )


def batch_instant(text: ColumnOrName = "batch_datetime") -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (leading zeros optional) as a UTC timestamp; null if invalid."""
    return when(
        full_match(text, BATCH_TIME), concat(text, lit("Z")).try_cast("timestamp")
    )


def is_unix_seconds(unix_time: ColumnOrName) -> Column:
    """Check whether a Unix timestamp's magnitude implies seconds rather than milliseconds."""
    return as_column(unix_time).between(-MAX_UNIX_SECONDS, MAX_UNIX_SECONDS)


def to_epoch_millis(unix_time: ColumnOrName) -> Column:
    """Convert a Unix timestamp in seconds or milliseconds to milliseconds."""
    unix_time = as_column(unix_time)
    return when(is_unix_seconds(unix_time), unix_time * 1000).otherwise(unix_time)


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of `timestamp`."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` as 'YYYY-MM-DD HH:MM:SS' in UTC, truncating fractional seconds."""
    return substring_index(to_utc_timestamp_ntz(timestamp).cast("string"), ".", 1)


def format_utc_millis(millis: ColumnOrName) -> Column:
    """Format Unix milliseconds as 'YYYY-MM-DD HH:MM:SS.mmm' in UTC; null outside years 1-9999."""
    millis = as_column(millis)
    in_range = millis.between(
        to_epoch_micros(datetime.min) // 1000, to_epoch_micros(datetime.max) // 1000
    )
    fraction = lpad(pmod(millis, 1000).cast("string"), 3, "0")
    return concat(
        format_utc_timestamp(timestamp_millis(when(in_range, millis))),
        lit("."),
        fraction,
    )


def normalize_batch_time(text: ColumnOrName = "batch_datetime") -> Column:
    """Zero-pad a valid batch timestamp so that it can be sorted and sliced as a string."""
    return regexp_replace(text, r"(?<=[- :])\d(?!\d)", "0$0")


def date_partition_columns(text: ColumnOrName = "batch_datetime") -> dict[str, Column]:
    """Extract year, month and day partition values from a zero-padded timestamp string."""
    return {
        "year": substring(text, 1, 4),
        "month": substring(text, 6, 2),
        "day": substring(text, 9, 2),
    }


def batch_partition_columns(text: ColumnOrName = "batch_datetime") -> dict[str, Column]:
    """Return `date_partition_columns` for an unvalidated batch time; empty strings if invalid."""
    is_valid = isnotnull(batch_instant(text))
    return date_partition_columns(
        when(is_valid, normalize_batch_time(text)).otherwise("")
    )
