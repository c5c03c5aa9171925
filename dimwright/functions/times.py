"""Date and time arithmetic on ``timestamp_ntz`` columns that hold UTC values.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert their input to the session time zone,
which shifts results and loses the hour skipped by daylight saving. These helpers do not depend on that time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    floor,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    to_date,
    try_subtract,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Date formats for daily and monthly partition values.
DAY_FORMAT = "yyyyMMdd"
MONTH_FORMAT = "yyyyMM"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(UTC))


def day_bounds(day: date) -> tuple[int, int]:
    """Return the first and last epoch second of a UTC day."""
    day_start = (day - EPOCH.date()).days * SECONDS_PER_DAY
    return day_start, day_start + SECONDS_PER_DAY - 1


def midnight_after(day: date) -> datetime:
    """Return the start of the next day, when this day's changes take effect, capped at ``datetime.max``."""
    return (
        datetime.max
        if day == date.max
        else datetime(day.year, day.month, day.day) + timedelta(days=1)
    )


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal with six places."""
    return try_subtract(end, start).cast("decimal(18,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), time)


def epoch_second(time: Column | str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounding down even before 1970."""
    return floor(seconds_between(timestamp_literal(EPOCH), time)).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def format_day_partition(time: Column | str) -> Column:
    """Format a timestamp as a daily partition value."""
    return date_format(to_date(time), DAY_FORMAT)


def format_month_partition(time: Column | str) -> Column:
    """Format a timestamp as a monthly partition value."""
    return date_format(to_date(time), MONTH_FORMAT)


def parse_day_partition(stamp: Column | str) -> Column:
    """Parse a daily partition value as a date, returning null if it is invalid."""
    digits = regexp_extract(stamp, r"^(?!0000)[0-9]{8}\z", 0)
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
