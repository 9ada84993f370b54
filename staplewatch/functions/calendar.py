"""Month arithmetic on dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the month of the year, from 1 to 12."""
    return F.month(date).cast("long")


def calendar_year(date: Column | str) -> Column:
    """Return the year of the date."""
    return F.year(date).cast("long")


def month_index(date: Column | str) -> Column:
    """Return a sequential index in which consecutive calendar months differ by one."""
    return calendar_year(date) * 12 + F.month(date)


def months_apart(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``."""
    return month_index(end_date) - month_index(start_date)
