"""Convert sales to USD and measure the effect of exchange rates on revenue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import as_double
from presstally.functions.money import (
    USD,
    from_cents,
    line_count,
    round_cents,
    to_cents,
    sum_columns,
)
from presstally.functions.parsing import finite_or_null
from presstally.functions.periods import leading_year, month_start
from presstally.operators.joins import salted_join
from presstally.sources.schemas import RATE_CURRENCIES

KNOWN_CURRENCIES = ("USD", *RATE_CURRENCIES)


def unpivot_rates(fx_rates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Unpivot rates to `rate_month`, `currency` and `usd_rate`; non-finite rates become null."""
    stack_args = ", ".join(f"'{code}', {code.lower()}" for code in RATE_CURRENCIES)
    return fx_rates.selectExpr(
        *per,
        "rate_month",
        f"stack({len(RATE_CURRENCIES)}, {stack_args}) AS (currency, usd_rate)",
    ).withColumn("usd_rate", finite_or_null(F.col("usd_rate")))


def monthly_rates(fx_rates: DataFrame) -> DataFrame:
    """Return valid rates by `month_start` and `currency`, with a broadcast hint.

    `fx_rates` is keyed by `rate_month`, and only valid report months are kept. This bounds the
    result at 96 rows per year and under a million in total, regardless of sales volume.
    """
    return F.broadcast(_usable_rates(fx_rates))


def convert_at_spot(
    print_sales: DataFrame, spot_rates: Mapping[str, float]
) -> DataFrame:
    """Add `usd` at `spot_rates`, rounded to cents; other currencies pass through unconverted."""
    usd = F.col("amount").cast(USD)
    for code, rate in spot_rates.items():
        converted = round_cents(as_double("amount") * rate)
        usd = F.when(F.col("currency") == code, converted).otherwise(usd)
    return print_sales.withColumn("usd", usd)


def convert_at_monthly_rate(
    digital_sales: DataFrame,
    fx_rates: DataFrame,
    strict: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Convert to USD, adding `month_start`, `usd_rate`, `usd`, `usd_cents` and `fx_status`.

    `fx_status` is `converted`, `unknown_currency` (`usd` is 0) or `no_rate` (`usd` is null, or
    the job fails if `strict`). There is no fallback to another month's rate.
    """
    # Formatting the few rate months as strings is far cheaper than parsing a date on every line.
    rates = (
        _usable_rates(fx_rates, per) if per else monthly_rates(fx_rates)
    ).selectExpr(
        *per,
        "lower(date_format(month_start, 'MMMM')) AS month_name",
        "date_format(month_start, 'yyyy') AS report_year",
        "currency",
        "usd_rate",
    )
    month_name = F.expr("if(currency = 'USD', NULL, lower(report_month))")
    is_known = F.col("currency").isin(*KNOWN_CURRENCIES)
    has_rate = F.isnotnull("usd_rate")
    cents = F.when(
        is_known, to_cents(as_double("amount") * F.col("usd_rate"))
    ).otherwise(0)
    if strict:
        error_message = F.format_string(
            "No %s rate for %s %s", "currency", "report_month", "report_year"
        )
        cents = F.when(is_known & ~has_rate, F.raise_error(error_message)).otherwise(
            cents
        )
    status = (
        F.when(has_rate, "converted")
        .when(is_known, "no_rate")
        .otherwise("unknown_currency")
    )
    lines = digital_sales.withColumn("month_name", month_name)
    join_keys = [*per, "month_name", "report_year", "currency"]
    # Per-business rates are unbounded in size, and a large business's month is a hot key.
    joined = (
        salted_join(lines, rates, join_keys)
        if per
        else lines.join(rates, join_keys, "left")
    )
    return joined.select(
        *digital_sales.drop("month_start").columns,
        month_start().alias("month_start"),
        F.expr("if(currency = 'USD', 1D, usd_rate) AS usd_rate"),
    ).withColumns({"usd": from_cents(cents), "usd_cents": cents, "fx_status": status})


def find_missing_rates(converted: DataFrame) -> DataFrame:
    """Return line counts and amounts for each month and currency with no exchange rate."""
    return (
        converted.filter("fx_status = 'no_rate'")
        .groupBy("month_start", "currency")
        .agg(line_count(converted), *sum_columns("amount"))
    )


def unconverted_revenue(
    print_sales: DataFrame, converted: DataFrame, spot_rates: Mapping[str, float]
) -> DataFrame:
    """Sum the unconverted revenue that reports misstate or omit, in its original currency."""
    is_converted = F.coalesce(F.col("currency").isin("USD", *spot_rates), F.lit(False))
    unconverted_print = print_sales.filter(~is_converted).selectExpr(
        "'print' AS channel", "'taken_as_usd' AS reason", "currency", "amount"
    )
    unconverted_digital = converted.filter("fx_status <> 'converted'").selectExpr(
        "'digital' AS channel", "fx_status AS reason", "currency", "amount"
    )
    return (
        unconverted_print.unionByName(unconverted_digital)
        .groupBy("channel", "reason", "currency")
        .agg(F.count("*").alias("lines"), *sum_columns("amount"))
    )


def restate_print_revenue(
    print_sales: DataFrame, fx_rates: DataFrame, spot_rates: Mapping[str, float]
) -> DataFrame:
    """Compute print revenue per year and currency, as reported and at the year's average rate."""
    yearly_rates = (
        unpivot_rates(fx_rates)
        .groupBy(F.year("rate_month").alias("sale_year"), "currency")
        .agg(F.avg("usd_rate").alias("year_rate"))
    )
    return (
        convert_at_spot(print_sales, spot_rates)
        .groupBy(leading_year().alias("sale_year"), "currency")
        .agg(*sum_columns("amount", reported_usd="usd"))
        .filter("sale_year IS NOT NULL")
        .join(yearly_rates, ["sale_year", "currency"], "left")
        .withColumn("year_rate", F.expr("if(currency = 'USD', 1D, year_rate)"))
        .withColumn("restated_usd", as_double("amount") * F.col("year_rate"))
    )


def constant_currency_revenue(
    digital_sales: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compute non-USD digital revenue per year and currency at actual and prior-year rates."""
    rates = monthly_rates(fx_rates)
    prior_year_rates = rates.selectExpr(
        "add_months(month_start, 12) AS month_start",
        "currency",
        "usd_rate AS earlier_rate",
    )
    return (
        digital_sales.filter(F.col("currency").isin(*RATE_CURRENCIES))
        .groupBy("report_month", "report_year", "currency")
        .agg(F.count("*").alias("lines"), *sum_columns("amount"))
        .withColumn("month_start", month_start())
        .join(rates, ["month_start", "currency"])
        .join(prior_year_rates, ["month_start", "currency"])
        .groupBy(F.year("month_start").alias("sale_year"), "currency")
        .agg(
            *sum_columns("lines", "amount"),
            F.sum(as_double("amount") * F.col("usd_rate")).alias("actual_usd"),
            F.sum(as_double("amount") * F.col("earlier_rate")).alias("constant_usd"),
        )
    )


def _usable_rates(fx_rates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    valid_months = fx_rates.filter(
        "day(rate_month) = 1 AND year(rate_month) BETWEEN 1 AND 9999"
    )
    rates = unpivot_rates(valid_months, per).filter("usd_rate IS NOT NULL")
    return rates.withColumnRenamed("rate_month", "month_start")
