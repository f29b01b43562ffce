"""Date and time expressions that are independent of the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``month`` interpret timestamps in the session time zone.
These functions use epoch seconds instead, and take a time zone only for local time conversions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Maps IANA names that the JVM does not support to equivalent time zones.
TIMEZONE_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}

_EPOCH = date(1970, 1, 1)


def bucket_index(value: ColumnOrName, width: int) -> Column:
    """Return the zero-based index of the bucket of size ``width`` that contains a value."""
    return F.floor(as_column(value) / width)


def to_epoch_day(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole UTC days since the epoch."""
    return bucket_index(F.unix_seconds(timestamp), DAY_S)


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return bucket_index(F.unix_seconds(timestamp), HOUR_S)


def from_epoch_day(epoch_day: ColumnOrName) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(as_column(epoch_day).cast("int"))


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return F.timestamp_seconds(as_column(epoch_hour) * HOUR_S)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return from_epoch_day(to_epoch_day(timestamp))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def utc_midnight(day: date) -> Column:
    """Return a constant timestamp for midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.lit((day - _EPOCH).days * DAY_S))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def _to_local_timestamp(timestamp: ColumnOrName, zone: Column | str) -> Column:
    resolved_zone = input_zone = F.lit(zone)
    for name, alias in TIMEZONE_ALIASES.items():
        resolved_zone = F.when(input_zone == name, alias).otherwise(resolved_zone)
    return F.from_utc_timestamp(timestamp, resolved_zone)


def to_local_epoch_seconds(timestamp: ColumnOrName, zone: Column | str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as seconds since 1970-01-01 00:00."""
    return F.unix_seconds(_to_local_timestamp(timestamp, zone))


def to_timestamp_ntz(seconds: ColumnOrName) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a timestamp without time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + as_column(seconds).cast(
        "interval second"
    )


def local_time(timestamp: ColumnOrName, zone: Column | str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``."""
    return to_timestamp_ntz(to_local_epoch_seconds(timestamp, zone))


def local_date(timestamp: ColumnOrName, zone: Column | str) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(_to_local_timestamp(timestamp, zone))


def format_duration(seconds: ColumnOrName) -> Column:
    """Format a duration as ``HH:MM:SS``. Hours do not wrap at 24."""
    seconds = as_column(seconds)
    return F.format_string(
        "%02d:%02d:%02d",
        bucket_index(seconds, HOUR_S),
        bucket_index(seconds % HOUR_S, 60),
        seconds % 60,
    )
