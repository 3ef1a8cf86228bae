"""Queries on digital sales from the online store."""

from pyspark.sql import DataFrame, SparkSession

from presstally.jobs.loading import load_pages_read
from presstally.jobs.publishing import sort_report
from presstally.models.elasticity import price_elasticity
from presstally.models.seasonality import demand_index
from presstally.plans import demand, digital
from presstally.plans.currency import convert_at_monthly_rate
from presstally.queries.inputs import DEFAULT_SETTINGS, Inputs, query


@query
def digital_title_totals(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return lifetime digital units and USD revenue per title, sorted by units descending."""
    title_totals = digital.digital_title_totals(
        Inputs(spark, data_dir, settings).converted
    )
    return sort_report("digital_title_totals", title_totals)


@query
def top_digital_titles(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten digital titles by lifetime revenue."""
    return digital.top_digital_titles(Inputs(spark, data_dir, settings).converted)


@query
def digital_lines_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count digital sales lines per month name, sorted by count descending.

    Useful for spotting seasonality and malformed report banners.
    """
    monthly_counts = digital.count_lines_per_month(
        Inputs(spark, data_dir)["digital_sales"]
    )
    return sort_report("digital_lines_per_month", monthly_counts)


@query
def digital_dashboard(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return lifetime digital revenue, product counts and units in a single row."""
    return digital.digital_dashboard(Inputs(spark, data_dir, settings).converted)


@query
def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per year and marketplace, with subtotals."""
    return digital.estimate_distinct_products(Inputs(spark, data_dir)["digital_sales"])


@query
def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.1% of a year's units sold, to within 0.025% of the total."""
    return digital.estimate_bestsellers(Inputs(spark, data_dir)["digital_sales"])


@query
def launch_cohort_curves(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compare publication-year cohorts by units sold in each product's first 24 months."""
    inputs = Inputs(spark, data_dir, settings)
    return demand.launch_cohort_curves(
        inputs["digital_sales"], inputs.entries, settings.years
    )


@query
def refund_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where a product's refund rate exceeds three times its prior six-month rate."""
    return demand.refund_spikes(Inputs(spark, data_dir)["digital_sales"])


@query
def same_title_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly digital demand index that controls for new and discontinued titles."""
    return demand_index(Inputs(spark, data_dir)["digital_sales"])


@query
def pages_read_revenue(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Compute pages-read revenue, which statements exclude, per account, month and product."""
    inputs = Inputs(spark, data_dir, settings)
    pages_read = load_pages_read(inputs["royalty_workbooks"], outputs)
    converted = convert_at_monthly_rate(
        pages_read, inputs["fx_rates"], settings.strict_rates
    )
    return digital.pages_read_revenue(converted, inputs.entries)


@query
def ebook_price_elasticity(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate e-book price elasticity per product line from within-product price variation."""
    inputs = Inputs(spark, data_dir, settings)
    return price_elasticity(inputs["digital_sales"], inputs.entries)
