"""Date cleaning and arithmetic. Nothing here depends on the session's time zone."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    hour,
    lit,
    minute,
    second,
    unix_date,
    when,
)

from rosterline.codes import (
    OPEN_END_PLACEHOLDERS,
    MIN_PLAUSIBLE_DATE,
    MAX_PLAUSIBLE_DATE,
)
from rosterline.functions import ColumnOrName, as_column

# Inclusive lower and upper bounds for valid dates.
type Bounds = tuple[date, date]
PLAUSIBLE_DATE_BOUNDS: Bounds = (MIN_PLAUSIBLE_DATE, MAX_PLAUSIBLE_DATE)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the date's month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_starts(day: date, months: int) -> list[date]:
    """Return ``months`` consecutive month starts, beginning with the date's month."""
    return [month_start(day, offset) for offset in range(months)]


def year_before(day: date) -> date:
    """Return the same date one year earlier; February 29 maps to March 1."""
    return month_start(day, -12) + timedelta(days=day.day - 1)


def midnight(day: date) -> datetime:
    """Return the datetime at the start of the day."""
    return datetime.combine(day, time.min)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, matching the type used by the source and the run log."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def cast_to_date(column: ColumnOrName) -> Column:
    """Cast to a date, dropping the time of day."""
    return as_column(column).cast("date")


def is_plausible(
    column: ColumnOrName, bounds: Bounds = PLAUSIBLE_DATE_BOUNDS
) -> Column:
    """Check that a date or timestamp is within bounds (not a placeholder); null for null input."""
    return as_column(column).between(*bounds)


def null_implausible_dates(column: ColumnOrName) -> Column:
    """Return the date of a plausible timestamp, else null. Bounds are checked before the cast."""
    return when(is_plausible(column), cast_to_date(column))


def null_listed_dates(
    column: ColumnOrName, placeholders: Collection[date] = OPEN_END_PLACEHOLDERS
) -> Column:
    """Return the timestamp's date, or null if it is one of the given placeholders."""
    day = cast_to_date(column)
    return when(~day.isin(*placeholders), day)


def ceil_to_date(column: ColumnOrName) -> Column:
    """Round a timestamp up to the first date that begins at or after it."""
    day = cast_to_date(column)
    return when(day.cast("timestamp_ntz") == as_column(column), day).otherwise(
        date_add(day, 1)
    )


def lookback_start(day: Column, count: int | None, unit: str | None) -> Column:
    """Subtract ``count`` of DAY, MONTH or YEAR; null without a count. Other units are a no-op."""
    offset = lit(count).cast("int")
    match unit:
        case "DAY":
            return date_sub(day, offset)
        case "MONTH":
            return add_months(day, -offset)
        case "YEAR":
            return add_months(day, offset * -12)
    return day


def inclusive_end(column: ColumnOrName) -> Column:
    """Convert an exclusive end date to an inclusive one; an open end stays null."""
    return date_sub(column, 1)


def interval_contains_day(
    start: ColumnOrName, end: ColumnOrName, day: Column | date
) -> Column:
    """Check whether the day falls in ``[start, end)``. A null end means open-ended."""
    end = as_column(end)
    return (as_column(start) <= day) & (end.isNull() | (end > day))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed between two ``timestamp_ntz`` values."""

    def to_epoch_seconds(column: ColumnOrName) -> Column:
        hours = unix_date(cast_to_date(column)).cast("long") * 24 + hour(column)
        return (hours * 60 + minute(column)) * 60 + second(column)

    return to_epoch_seconds(end) - to_epoch_seconds(start)
