"""Date arithmetic that does not depend on the session's time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers count from the Unix epoch (1970-01-01), which is three days after a Monday.
_DAYS_SINCE_MONDAY = 3


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` alone would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) < 5


def weekday_number(day: Column | str) -> Column:
    """Map weekdays to consecutive integers, so that Monday directly follows the previous Friday."""
    weeks = F.floor((F.unix_date(day) + _DAYS_SINCE_MONDAY) / 7)
    return (weeks * 5 + F.weekday(day)).cast("int")


def weekday_from_number(number: Column) -> Column:
    """Convert a :func:`weekday_number` back to its date."""
    epoch_days = F.floor(number / 5) * 7 + F.pmod(number, F.lit(5)) - _DAYS_SINCE_MONDAY
    return F.date_from_unix_date(epoch_days.cast("int"))
