"""Yearly print units per edition, used as model input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.functions.periods import parse_year
from presstally.operators.reshape import drop_null_rows


def aggregate_edition_years(print_sales: DataFrame) -> DataFrame:
    """Sum net `units` by non-null ISBN and four-digit `year`."""
    return (
        drop_null_rows(print_sales, "isbn_13")
        .groupBy("isbn_13", parse_year().alias("year"))
        .agg(*sum_columns(units="net_quantity"))
        .filter("year IS NOT NULL")
    )


def unit_histories(edition_years: DataFrame) -> DataFrame:
    """Collect `aggregate_edition_years` output into one row per ISBN.

    The `history` column maps each year to its units, floored at 0.
    """
    entries_sql = "collect_list(struct(year, greatest(units, 0)))"
    return edition_years.groupBy("isbn_13").agg(
        F.expr(f"map_from_entries({entries_sql}) AS history")
    )


def units_in_year_sql(year_sql: str) -> str:
    """Return SQL that looks up a year's units in `history`, defaulting to 0."""
    return f"coalesce(try_element_at(history, {year_sql}), 0)"
