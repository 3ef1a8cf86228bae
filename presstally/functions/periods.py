"""Date helpers for reporting periods and title ages."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from presstally.functions.columns import as_column

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
DAYS_PER_MONTH = 30.436875  # Average Gregorian month length.
DAYS_PER_YEAR = 365  # Run rates use this in leap years too.


class YearProgress(NamedTuple):
    """Year-to-date progress. `annualizer` is None on 1 January."""

    year: int
    first_day: date
    days_elapsed: int
    annualizer: float | None


def year_progress(as_of: date) -> YearProgress:
    """Return the days elapsed since 1 January and the annualization factor."""
    first_day = date(as_of.year, 1, 1)
    days = (as_of - first_day).days
    return YearProgress(
        as_of.year, first_day, days, DAYS_PER_YEAR / days if days else None
    )


def parse_year(label: Column | str = "report_year") -> Column:
    """Parse a four-digit year label. Return null for anything else, such as `2020 (1)`."""
    label = as_column(label)
    return F.when(label.rlike(r"^[0-9]{4}\z"), label.try_cast("int"))


def leading_year(label: Column | str = "report_year") -> Column:
    """Extract a label's year prefix: `2020 (1)` and `2020uk` both return 2020."""
    return parse_year(F.substring(label, 1, 4))


def month_start(
    month: Column | str = "report_month", year: Column | str = "report_year"
) -> Column:
    """Return the first day of the month, or null if either input is invalid.

    Expects a full English month name (case-insensitive) and a four-digit year.
    """
    year = as_column(year)
    map_args = ", ".join(
        f"'{name}', {number}" for number, name in enumerate(MONTH_NAMES, start=1)
    )
    number = F.try_element_at(F.expr(f"map({map_args})"), F.lower(month))
    first_day = F.make_date(year.try_cast("int"), number, F.lit(1))
    return F.when(year.rlike(r"^(?!0000)[0-9]{4}\z"), first_day)


def month_index(date_col: Column | str) -> Column:
    """Return a calendar month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_sequence(start: date, end: date) -> Column:
    """Return an array with the first day of each month from `start` to `end`, inclusive."""
    return F.sequence(
        F.lit(start.replace(day=1)), F.lit(end), F.expr("INTERVAL 1 MONTH")
    )


def months_in_print(pub_date: Column | str, as_of: date) -> Column:
    """Return title age in average-length months, to two decimals; negative before publication."""
    return F.rint(F.datediff(F.lit(as_of), pub_date) / DAYS_PER_MONTH * 100) / 100
