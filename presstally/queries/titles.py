"""Queries on yearly sales of print editions."""

from pyspark.sql import DataFrame, SparkSession

from presstally.jobs.publishing import Publisher, sort_report, publish_jumbo
from presstally.models import curves, decay, forecast
from presstally.operators.statistics import column_profile
from presstally.plans import titles
from presstally.queries.inputs import (
    DEFAULT_SETTINGS,
    Inputs,
    materialize_and_export,
    query,
)
from presstally.storage import materialize


@query
def title_year_sales(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Export and return units, revenue and revenue per month in print by edition and year."""
    return materialize_and_export(
        "title_year_sales", Inputs(spark, data_dir, settings).title_years, outputs
    )


@query
def top_title_years(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten title-years by revenue per month in print."""
    return titles.top_title_years(Inputs(spark, data_dir, settings).title_years)


@query
def title_year_statistics(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact summary statistics for all title-years and for the frontlist."""
    metrics = Inputs(spark, data_dir, settings).title_years.select(
        *titles.NUMERIC_COLUMNS
    )
    return titles.title_year_statistics(materialize(metrics))


@query
def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate revenue percentiles for all title-years and for the frontlist in a single pass."""
    return titles.estimate_revenue_quantiles(
        Inputs(spark, data_dir, settings).title_years
    )


@query
def frontlist_report(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Export and return frontlist title-years, flagging those in the p5-p95 revenue band."""
    report = _build_full_frontlist_report(Inputs(spark, data_dir, settings))
    return materialize_and_export(
        "frontlist_report", report.select(*titles.FRONTLIST_COLUMNS), outputs
    )


@query
def frontlist_summary(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize monthly frontlist revenue in one row: count, total and trimmed mean."""
    return titles.frontlist_summary(
        _build_full_frontlist_report(Inputs(spark, data_dir, settings))
    )


@query
def typical_frontlist_statistics(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute statistics, including the median, for frontlist rows in the p5-p95 revenue band."""
    report = _build_full_frontlist_report(Inputs(spark, data_dir, settings))
    return titles.compute_in_band_statistics(materialize(report))


@query
def product_line_totals(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Export and return print units, revenue and monthly contribution per product line."""
    totals = titles.product_line_totals(Inputs(spark, data_dir, settings).title_years)
    return materialize_and_export("product_line_totals", totals, outputs)


@query
def jumbo_report(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Rank very long or high-priced books by sales and export the report with its statistics."""
    jumbo = materialize(
        titles.jumbo_report(Inputs(spark, data_dir, settings).title_years)
    )
    with Publisher(outputs) as publisher:
        publish_jumbo(publisher, jumbo)
    return sort_report("jumbo_report", jumbo)


@query
def jumbo_statistics(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles of the jumbo report's metrics."""
    jumbo = titles.jumbo_report(Inputs(spark, data_dir, settings).title_years)
    return titles.jumbo_statistics(materialize(jumbo))


@query
def jumbo_column_profile(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data type and non-null count of each column in the jumbo report."""
    return column_profile(
        titles.jumbo_report(Inputs(spark, data_dir, settings).title_years)
    )


@query
def top_editions_per_line(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top three editions by revenue per product line and year, with revenue share."""
    inputs = Inputs(spark, data_dir, settings)
    return titles.top_editions_per_line(inputs.uncleaned_sales, inputs.entries)


@query
def revenue_concentration(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Rank editions by lifetime revenue, flagging those that make up the top 80% of revenue."""
    return titles.revenue_concentration(
        Inputs(spark, data_dir, settings).uncleaned_sales
    )


@query
def sales_decay_fit(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the decay of print sales with edition age per product line, using complete years only."""
    inputs = Inputs(spark, data_dir, settings)
    return decay.fit_sales_decay(
        inputs["print_sales"], inputs.entries, settings.years[:-1]
    )


@query
def forecast_edition_units(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each edition's statement-year units from prior years, alongside the actuals."""
    inputs = Inputs(spark, data_dir, settings)
    return forecast.forecast_edition_units(
        inputs["print_sales"],
        inputs.entries,
        settings.statement_year,
        settings.first_year,
    )


@query
def cluster_sales_curves(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster editions by the shape of their sales curve over their first four years of sales."""
    print_sales = Inputs(spark, data_dir)["print_sales"]
    return curves.cluster_sales_curves(
        curves.sales_curves(print_sales, settings.as_of.year - 1)
    )


def _build_full_frontlist_report(inputs: Inputs) -> DataFrame:
    """Build the frontlist report with all its columns."""
    return titles.frontlist_report(
        materialize(titles.filter_frontlist(inputs.title_years))
    )
