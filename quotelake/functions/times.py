"""Helpers for timestamps, intervals and calendar columns, all in UTC."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def next_month_start(year: int, month: int) -> date:
    """Return the first day of the next month."""
    return date(year + month // 12, month % 12 + 1, 1)


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp with an optional offset, returning null for any other input.

    The regex rejects partial values that a plain cast accepts, such as a year or a time alone. The common
    ``+00:00`` offset matches the session time zone, so it is stripped to avoid an expensive zone lookup.
    """
    without_utc_offset = F.replace(col_name, F.lit("+00:00"))
    return F.when(
        F.col(col_name).rlike(_ISO_TIMESTAMP_PATTERN),
        without_utc_offset.try_cast("timestamp"),
    )


def format_iso_timestamp(col_name: str) -> Column:
    """Format a timestamp as ISO 8601 with microseconds and offset."""
    return F.date_format(col_name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def micros_between(start_col: str, end_col: str) -> Column:
    return F.unix_micros(end_col) - F.unix_micros(start_col)


def period_start(col_name: str, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned tumbling window."""
    epoch_micros = F.unix_micros(col_name)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def iso_year(col_name: str) -> Column:
    """Return the ISO week-numbering year, e.g. 2026 for both 2025-12-29 and 2027-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), col_name)


def calendar_columns(col_name: str = "timestamp") -> dict[str, Column]:
    """Return the date parts of a timestamp. Weeks are ISO weeks, and Sunday is day 1."""
    day = F.col(col_name).cast("date")
    return {
        "date": day,
        "year": F.year(day),
        "month": F.month(day),
        "week_of_year": F.weekofyear(day),
        "day_of_week": F.dayofweek(day),
        "hour": F.hour(col_name),
    }
