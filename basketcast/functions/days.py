"""Day numbers, dates and date filters.

Source files use 1-based day numbers. Everything downstream uses calendar dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The date of day number 1.
EPOCH = date(2018, 1, 1)

# Sentinel for the latest day when no row has a date. Any window ending on it is empty.
BEFORE_ALL_DATA = date(1900, 1, 1)

# Raw file readers keep the original day number in this column, alongside the date in ``day``.
DAY_NUMBER_COLUMN = "_day_number"


def add_days(day: date, days: int) -> date:
    return day + timedelta(days=days)


def to_day_number(day: date) -> int:
    return (day - EPOCH).days + 1


def date_sql(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def from_day_number(day_number: Column, epoch: date = EPOCH) -> Column:
    """Convert an integer day number to a date."""
    return F.date_add(F.lit(add_days(epoch, -1)), day_number)


def period_end(period_days: int, day: str = "day") -> Column:
    """Return the first date on or after ``day`` whose day number is a multiple of ``period_days``."""
    return F.expr(
        f"date_add({day}, pmod(-1 - datediff({day}, {date_sql(EPOCH)}), {period_days}))"
    )


def last_period_end(period_days: int, day: date) -> date:
    """Return the last date on or before ``day`` whose day number is a multiple of ``period_days``."""
    return add_days(day, -(to_day_number(day) % period_days))


def is_day_column(name: str) -> bool:
    """Check for the case-insensitive "day" suffix that marks a day-number column."""
    return name.lower().endswith("day")


def convert_days(df: DataFrame, epoch: date = EPOCH) -> DataFrame:
    """Convert all day-number columns to dates. Invalid day numbers become null."""
    min_day, max_day = ((limit - epoch).days + 1 for limit in (date.min, date.max))
    converted = {}
    for name, dtype in df.dtypes:
        if is_day_column(name) and dtype != "date":
            day_number = f"`{name}`"
            if dtype != "int":
                day_number = (
                    f"try_cast(try_cast(STRING({day_number}) AS DOUBLE) AS INT)"
                )
            in_range = f"{day_number} BETWEEN {min_day} AND {max_day}"
            converted[name] = from_day_number(
                F.expr(f"IF({in_range}, {day_number}, NULL)"), epoch
            )
    return df.withColumns(converted) if converted else df


def utc_date_sql(timestamp_col: str) -> str:
    """Return SQL for the UTC date of a timestamp column, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"


def utc_date(timestamp_col: str) -> Column:
    return F.expr(utc_date_sql(timestamp_col))


def is_late() -> Column:
    """Return a predicate for lines received more than one day after the purchase date."""
    return F.datediff(utc_date("received_at"), "day") > 1


def days_before(as_of: date, day: Column | str = "day") -> Column:
    return F.datediff(F.lit(as_of), day)


def day_between(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> Column:
    """Return a predicate for ``day`` between ``first`` and ``last``; both bounds are optional.

    Spark cannot push a filter through the day-number-to-date conversion, so the original day
    number is compared when ``df`` still has it. Either way, the filter is pushed down to the scan.
    """
    has_day_number = DAY_NUMBER_COLUMN in df.columns
    day = F.col(DAY_NUMBER_COLUMN if has_day_number else "day")
    condition = day.isNotNull()
    if first is not None:
        condition &= day >= (to_day_number(first) if has_day_number else first)
    if last is not None:
        condition &= day <= (to_day_number(last) if has_day_number else last)
    return condition


def filter_date_range(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the rows dated from ``first`` to ``last``, inclusive."""
    return df.filter(day_between(df, first, last))


def aggregate_date_range(df: DataFrame) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date``, both null if no row has a date."""
    return df.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))


def collect_date_bounds(df: DataFrame) -> tuple[date | None, date | None]:
    """Collect :func:`aggregate_date_range` so that later filters can use the bounds as literals."""
    first, last = aggregate_date_range(df).collect()[0]
    return first, last


def latest_day(df: DataFrame) -> date:
    return collect_date_bounds(df)[1] or BEFORE_ALL_DATA
