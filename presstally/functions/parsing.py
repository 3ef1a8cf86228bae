"""Parse cell text into typed values. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from presstally.functions.money import AMOUNT

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_amount(text: Column, data_type: str = AMOUNT) -> Column:
    """Parse a plain decimal such as `-12.5`. Whitespace, separators and exponents are rejected."""
    return F.when(text.rlike(rf"^{_DECIMAL}\z"), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse a plain decimal and truncate toward zero: `3.0` and `3.9` both become 3."""
    zero_prefixed = F.regexp_replace(text, r"^([+-]?)\.", "$10.")
    return F.when(
        text.rlike(rf"^{_DECIMAL}\z"),
        F.coalesce(
            text.try_cast("bigint"),
            F.substring_index(zero_prefixed, ".", 1).try_cast("bigint"),
        ),
    )


def parse_rate(text: Column) -> Column:
    """Parse a finite double without rounding. Scientific notation is accepted."""
    is_number = text.rlike(rf"^\s*{_DECIMAL}(?:[eE][+-]?[0-9]+)?\s*\z")
    return finite_or_null(F.when(is_number, text.try_cast("double")))


def parse_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings `TRUE` and `FALSE`."""
    return F.when(text.isin("TRUE", "FALSE"), text == "TRUE")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in `yyyy-MM-dd` format."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_date(text: Column) -> Column:
    """Parse a date in `yyyy-MM-dd` or `M/d/yyyy` format."""
    us_date_pattern = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
    us_date = F.regexp_replace(text, us_date_pattern, "$3-$1-$2").try_cast("date")
    return F.when(text.rlike(us_date_pattern), us_date).otherwise(parse_iso_date(text))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)
