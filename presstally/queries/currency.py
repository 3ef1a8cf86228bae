"""Queries on exchange rates and their impact on revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presstally.jobs import loading, rates
from presstally.jobs.publishing import sort_report
from presstally.plans import currency
from presstally.queries.inputs import DEFAULT_SETTINGS, Inputs, query
from presstally.sources.schemas import DIGITAL_LINE_KEY


@query
def convert_digital_sales(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Convert digital sales to USD at monthly rates and save them with a list of missing rates."""
    converted_sales = Inputs(spark, data_dir, settings).converted
    return loading.save_converted_sales(converted_sales, outputs).select(
        *DIGITAL_LINE_KEY,
        "report_year",
        "month_start",
        "currency",
        "amount",
        "net_units",
        "usd_rate",
        "usd",
        "fx_status",
    )


@query
def missing_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months and currencies that have digital sales but no exchange rate."""
    return sort_report(
        "missing_fx_rates",
        currency.find_missing_rates(Inputs(spark, data_dir).converted),
    )


@query
def unconverted_revenue(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the unconverted revenue that the reports misstate or omit, with the reason."""
    inputs = Inputs(spark, data_dir)
    return currency.unconverted_revenue(
        inputs["print_sales"], inputs.converted, settings.spot_rates
    )


@query
def print_fx_restatement(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Restate print revenue at yearly average rates, alongside the reported spot-rate amount."""
    inputs = Inputs(spark, data_dir)
    return currency.restate_print_revenue(
        inputs["print_sales"], inputs["fx_rates"], settings.spot_rates
    )


@query
def constant_currency_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate non-USD digital revenue at prior-year rates to separate growth from FX effects."""
    inputs = Inputs(spark, data_dir)
    return currency.constant_currency_revenue(
        inputs["digital_sales"], inputs["fx_rates"]
    )


@query
def build_fx_table(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Build monthly rates from daily quotes through the statement year and export a rate file."""
    date_range = date(settings.first_year, 1, 1), date(settings.statement_year, 12, 1)
    quotes = Inputs(spark, data_dir)["fx_quotes"]
    return rates.export_fx_table(quotes, *date_range, outputs)


@query
def update_fx_table(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Extend the stored rates to the as-of date and backfill gaps, recording each rate's source."""
    inputs = Inputs(spark, data_dir)
    date_range = date(settings.first_year, 1, 1), settings.as_of
    return rates.update_fx_table(
        inputs["fx_rates"], inputs["fx_quotes"], *date_range, outputs
    )
