"""Column expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts them around daylight-saving transitions. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.numbers import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def event_time(text: Column | str = "timestamp") -> Column:
    """Strictly parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_DATETIME_PATTERN + r"\z"), text.try_cast("timestamp_ntz")
    )


def processing_time(text: Column | str = "processed_at") -> Column:
    """Strictly parse a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` timestamp as UTC wall-clock time, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_DATETIME_PATTERN + r"\.\d{3}Z\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601, dropping fractional seconds. Inverse of :func:`event_time`."""
    return F.replace(
        F.substring_index(as_column(timestamp).cast("string"), ".", 1),
        F.lit(" "),
        F.lit("T"),
    )


def compose_timestamp(
    day: Column, hour: Column, minute: Column, second: Column
) -> Column:
    """Combine a date and a time of day into an ISO-8601 string."""
    time_of_day = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in (hour, minute, second))
    )
    return F.concat(day.cast("string"), F.lit("T"), time_of_day)


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a date or naive datetime. ``lit`` would use the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def seconds(n_seconds: Column | int) -> Column:
    """Return an interval of ``n_seconds`` whole seconds."""
    return F.lit(n_seconds).cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch for a timestamp without fractional seconds, such as an event time."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(F.expr(_EPOCH), timestamp) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def floor_time(timestamp: Column | str, step_seconds: int) -> Column:
    """Round an event time down to a multiple of ``step_seconds``."""
    return as_column(timestamp) - seconds(
        F.pmod(epoch_seconds(timestamp), F.lit(step_seconds))
    )
