"""Queries on revenue across all three channels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presstally.plans import dashboard, pivots, revenue, titles
from presstally.queries.inputs import DEFAULT_SETTINGS, Inputs, query
from presstally.storage import materialize


@query
def revenue_dashboard(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return YTD revenue, run rate, gap to goal and the number of new titles needed to close it."""
    return _build_dashboard(Inputs(spark, data_dir, settings))


@query
def dashboard_text(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Format the revenue dashboard as one labeled row per metric, with dollar-formatted amounts."""
    return dashboard.dashboard_text(_build_dashboard(Inputs(spark, data_dir, settings)))


@query
def account_run_rate(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return YTD revenue, monthly run rate and gap to goal for each account."""
    inputs = Inputs(spark, data_dir, settings)
    return dashboard.compute_account_run_rate(
        inputs.sales, inputs.converted, inputs["direct_sales"], settings
    )


@query
def unified_sales_ledger(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Union print, digital and direct sales into a USD ledger and save it partitioned by year."""
    ledger = revenue.sales_ledger(
        *_get_channel_inputs(Inputs(spark, data_dir, settings))
    )
    return outputs.save_table("sales_ledger", ledger, ["sale_year"])


@query
def channel_year_revenue(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue by channel and year, with each channel's share and year-over-year ratio."""
    return revenue.channel_year_revenue(
        *_get_channel_inputs(Inputs(spark, data_dir, settings))
    )


@query
def monthly_revenue_trend(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly digital and direct revenue per account, with a trailing 12-month total."""
    inputs = Inputs(spark, data_dir, settings)
    month_bounds = date(settings.first_year, 1, 1), settings.last_reported_month
    return revenue.monthly_revenue_trend(
        inputs.converted, inputs["direct_sales"], *month_bounds
    )


@query
def edition_net_earnings(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return each edition's revenue across all channels, before and after author royalties."""
    inputs = Inputs(spark, data_dir, settings)
    return revenue.edition_net_earnings(
        *_get_channel_inputs(inputs),
        inputs.entries,
        inputs["authors"],
        settings.royalty_rate
    )


def _get_channel_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs.uncleaned_sales, inputs.converted, inputs["direct_sales"]


def _build_dashboard(inputs: Inputs) -> DataFrame:
    settings = inputs.settings
    aggregated_sales = materialize(titles.aggregate_sales(inputs.sales))
    title_revenue = pivots.compute_title_revenue(aggregated_sales, inputs.entries)
    title_years = titles.title_year_sales(aggregated_sales, inputs.catalog)
    frontlist = materialize(titles.filter_frontlist(title_years))
    ytd = dashboard.ytd_revenue(
        title_revenue,
        inputs.converted,
        inputs["direct_sales"],
        settings.as_of,
        settings.print_year,
    )
    return dashboard.revenue_dashboard(
        ytd, titles.frontlist_summary(titles.frontlist_report(frontlist)), settings
    )
