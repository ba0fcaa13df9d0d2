"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    extract,
    floor,
    lit,
    make_timestamp,
    pmod,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_FULL_TIME = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z$"
)


def parse_time(text: Column) -> Column:
    """Parse timestamps like ``2024-01-31T23:59:59.999Z`` (fraction optional); null for other input."""
    return when(text.rlike(_FULL_TIME), text.try_cast("timestamp"))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(day(timestamp), "month")


def month_label(date: Column | str) -> Column:
    """Format a date's month as ``YYYY-MM``."""
    return date_format(date, "yyyy-MM")


def month(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC month as ``YYYY-MM``."""
    return month_label(month_start(timestamp))


def to_wall_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def from_wall_time(wall_time: Column | str) -> Column:
    """Convert UTC wall-clock time to a timestamp. The inverse of ``to_wall_time``."""
    units = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
    return make_timestamp(
        *(extract(lit(unit), wall_time) for unit in units), lit("UTC")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds elapsed from ``start`` to ``end``."""
    return call_function("div", micros_between(start, end), lit(1_000))


def months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
