"""Money arithmetic.

Amounts are multiplied and divided as doubles, rounded to cents, and added as decimals. Sums are
therefore exact, and do not depend on how rows are partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from presstally.functions.columns import as_column, as_double, quoted

# All amounts use scale 4. In a union of high-precision decimals with different scales, Spark
# reduces the scale to preserve the integer digits; using one scale throughout prevents that.
AMOUNT = "decimal(18,4)"
USD = "decimal(25,4)"
_CENT = Decimal("0.0100")


def to_cents(value: Column | str) -> Column:
    """Convert `value` to integer cents: multiply by 100 as a double and round half to even.

    Spark's `round` and `bround` use the decimal representation of a double instead, so they give
    different results for values such as 1.015.
    """
    return F.rint(as_double(value) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return cents * F.lit(_CENT)


def round_cents(value: Column | str) -> Column:
    """Round `value` to the cent as in `to_cents`, returning a decimal."""
    return from_cents(to_cents(value))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 if there are no non-null values."""
    if where is not None:
        value = F.when(where, as_column(value))
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str, **aliases: str) -> list[Column]:
    """Return the `total` of each column, under its own name or aliased with `new_name="column"`."""
    source_cols = {**{name: name for name in names}, **aliases}
    return [total(source_col).alias(name) for name, source_col in source_cols.items()]


def line_count(df: DataFrame) -> Column:
    """Count line items, summing the `lines` column if `df` is pre-aggregated."""
    return (total("lines") if "lines" in df.columns else F.count("*")).alias("lines")


def total_usd(df: DataFrame, where: Column | None = None) -> Column:
    """Return the `total` of `usd`, using `usd_cents` if present as integer sums are much faster."""
    if "usd_cents" in df.columns:
        return from_cents(total("usd_cents", where)).alias("usd")
    return total("usd", where).alias("usd")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is null or zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def monthly_average(
    usd: Column | str, months: Column | str = "months_in_print"
) -> Column:
    """Return revenue per month in print, rounded to the cent; null if `months` is null or zero."""
    return round_cents(safe_divide(usd, months))


def royalty_due(usd: Column | str, rate: float) -> Column:
    """Return the author's share of net revenue, rounded to the cent; negative for a loss."""
    return round_cents(as_double(usd) * rate)


def format_money(usd: Column | str, decimals: int = 0) -> Column:
    """Format a dollar amount, rounding half to even: `$12,346`, or `$-1,235` for a loss."""
    return F.concat(F.lit("$"), F.format_number(F.bround(usd, decimals), decimals))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Call this only after the final aggregation."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: as_double(quoted(name)) for name in decimal_cols})
