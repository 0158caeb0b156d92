"""Date and time expressions for ``TIMESTAMP_NTZ`` columns.

This module avoids ``date_format`` and ``date_trunc``: they convert ``TIMESTAMP_NTZ`` values through
the session time zone, which shifts timestamps that fall in a daylight saving gap.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofyear,
    expr,
    hour,
    isnull,
    lit,
    make_dt_interval,
    month,
    substring_index,
    trunc,
    weekday,
)


def date_of(timestamp_col: str = "timestamp") -> Column:
    """Cast the timestamp to a date."""
    return col(timestamp_col).cast("date")


def month_start(timestamp_col: str = "timestamp") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(date_of(timestamp_col), "month")


def hour_start(timestamp_col: str = "timestamp") -> Column:
    """Truncate the timestamp to the hour."""
    midnight = date_of(timestamp_col).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp_col))


def time_of_day(timestamp_col: str = "timestamp") -> Column:
    """Format the time as ``HH:mm:ss``, dropping fractional seconds."""
    time_str = substring_index(col(timestamp_col).cast("string"), " ", -1)
    return substring_index(time_str, ".", 1)


def calendar_columns(timestamp_col: str = "timestamp") -> dict[str, Column]:
    """Return date, time, hour, month, day of year and day of week (Monday is 0) for ``withColumns``."""
    return {
        "date": date_of(timestamp_col),
        "time": time_of_day(timestamp_col),
        "hour": hour(timestamp_col),
        "month": month(timestamp_col),
        "dayofyear": dayofyear(timestamp_col),
        "dayofweek": weekday(timestamp_col),
    }


def is_in_dates(date_col: str, dates: Collection[date | None]) -> Column:
    """Return a predicate that is true where the column is in ``dates``; ``None`` matches null."""
    # Use SQL text because PySpark cannot create a literal from a sentinel date such as 0001-01-01.
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    matches = expr(f"{date_col} IN ({date_literals})") if date_literals else lit(False)
    return matches | isnull(date_col) if None in dates else matches
