"""Conversions between timestamps and exchange-local dates and times.

They use epoch offsets, so results are independent of the session and system time zones.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    split,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from marketlake.settings import UTC_OFFSET

MICROSECOND = timedelta(microseconds=1)

_DAY_SECONDS = 86_400
_OFFSET_SECONDS = int(UTC_OFFSET.total_seconds())


def today() -> date:
    """Return the current date in the exchange's time zone."""
    return datetime.now(timezone(UTC_OFFSET)).date()


def calendar_days(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def week_bounds(day: date) -> tuple[date, date]:
    """Return the Monday and Sunday of the week containing ``day``."""
    monday = day - timedelta(days=day.weekday())
    return monday, monday + timedelta(days=6)


def date_literal(day: date) -> Column:
    """Build a date literal column. Unlike ``lit``, this supports ``date.min``."""
    return lit(day.isoformat()).cast("date")


def date_array(days: Iterable[date]) -> Column:
    """Build an array of one or more dates from a single literal, avoiding a Spark call per date."""
    return split(lit(" ".join(map(date.isoformat, days))), " ").cast("array<date>")


def local_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to the exchange-local date."""
    epoch_days = floor((unix_seconds(timestamp) + _OFFSET_SECONDS) / _DAY_SECONDS)
    return date_from_unix_date(epoch_days.cast("int"))


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert microseconds since the epoch to ``TIMESTAMP_NTZ``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros


def local_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to exchange-local time as ``TIMESTAMP_NTZ``."""
    return micros_to_timestamp_ntz(_local_micros(timestamp))


def is_local_midnight(timestamp: Column | str) -> Column:
    """Check whether a timestamp is exchange-local midnight, the time used for closing bars."""
    return _local_micros(timestamp) % (timedelta(days=1) // MICROSECOND) == 0


def day_start(day: Column | date) -> Column:
    """Return the timestamp at which ``day`` starts in the exchange's time zone."""
    seconds = unix_date(lit(day)).cast("long") * _DAY_SECONDS
    return timestamp_seconds(seconds - _OFFSET_SECONDS)


def on_or_after(timestamp_col: str, day: Column | date) -> Column:
    """Check whether a timestamp is on or after ``day``. Supports Parquet predicate pushdown."""
    return col(timestamp_col) >= day_start(day)


def on_or_before(timestamp_col: str, day: Column | date) -> Column:
    """Check whether a timestamp is on or before ``day``. Supports Parquet predicate pushdown."""
    return col(timestamp_col) < day_start(date_add(lit(day), 1))


def time_slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def date_parts(day: Column | str) -> dict[str, Column]:
    """Extract the integer ``year``, ``month`` and ``day`` of a date."""
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def month_label(date_col: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return col(date_col).cast("string").substr(1, 7)


def year_label(date_col: str) -> Column:
    """Format a date as ``YYYY``."""
    return col(date_col).cast("string").substr(1, 4)


def is_on_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether a date or ``TIMESTAMP_NTZ`` column falls on one of ``days``."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"CAST(`{column}` AS DATE) IN ({literals})") if literals else lit(False)


def _local_micros(timestamp: Column | str) -> Column:
    return unix_micros(timestamp) + UTC_OFFSET // MICROSECOND
