"""Queries on the lifetime print revenue of titles and products."""

from pyspark.sql import DataFrame, SparkSession

from presstally.jobs import publishing
from presstally.jobs.publishing import Publisher, sort_report
from presstally.plans import pivots, products
from presstally.queries.inputs import (
    DEFAULT_SETTINGS,
    Inputs,
    materialize_and_export,
    query,
)
from presstally.storage import materialize


@query
def title_year_pivot(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Pivot USD print revenue by title and year with row, column and grand totals; export it."""
    pivot = pivots.title_year_pivot(
        _compute_title_revenue(Inputs(spark, data_dir, settings)), settings.years
    )
    return materialize_and_export("title_year_pivot", pivot, outputs)


@query
def print_year_totals(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the title pivot's totals row: USD print revenue per year across all titles."""
    pivot = pivots.title_year_pivot(
        _compute_title_revenue(Inputs(spark, data_dir, settings)), settings.years
    )
    _, totals_row = pivots.split_pivot_margins(pivot)
    return totals_row.drop("title")


@query
def sales_by_life_year(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Compute each title's revenue by year of its sales lifecycle and export it as a crosstab."""
    revenue = _compute_title_revenue(Inputs(spark, data_dir, settings))
    life_years = materialize(pivots.align_life_years(revenue))
    with Publisher(outputs) as publisher:
        publishing.publish_life_year_crosstab(publisher, life_years)
    return life_years


@query
def product_year_pivot(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Sum USD print revenue by product and year label with marginal totals; export a crosstab."""
    inputs = Inputs(spark, data_dir, settings)
    revenue = pivots.compute_product_revenue(inputs.sales, inputs.entries)
    pivot = materialize(pivots.product_year_pivot(revenue))
    with Publisher(outputs) as publisher:
        publisher.report("product_year_crosstab", pivots.product_year_crosstab(pivot))
    return pivot


@query
def public_domain_report(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Save and export lifetime and monthly revenue per product, with its public-domain flag."""
    performance = _compute_product_performance(Inputs(spark, data_dir, settings))
    with Publisher(outputs) as publisher:
        return products.public_domain_report(
            publishing.publish_public_domain(publisher, performance)
        )


@query
def royaltied_report(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Save and export lifetime and monthly revenue per product, with its royalty flag."""
    performance = _compute_product_performance(Inputs(spark, data_dir, settings))
    with Publisher(outputs) as publisher:
        return products.royaltied_report(
            publishing.publish_royaltied(publisher, performance)
        )


@query
def product_statistics(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics of product age, lifetime revenue and monthly revenue."""
    metrics = _compute_product_performance(Inputs(spark, data_dir, settings)).select(
        *products.METRIC_COLUMNS
    )
    return products.compute_performance_statistics(materialize(metrics))


@query
def product_line_performance(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate product performance by product line, sorted by monthly revenue descending."""
    performance = _compute_product_performance(Inputs(spark, data_dir, settings))
    return sort_report(
        "product_line_performance",
        products.aggregate_by_product_line(performance, settings.years),
    )


@query
def public_domain_editions(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Return public-domain editions sorted by monthly revenue.

    Also exports them, sorted by lifetime revenue.
    """
    inputs = Inputs(spark, data_dir, settings)
    editions = products.public_domain_editions(
        inputs.sales, inputs.catalog, settings.years
    )
    report = editions.select(
        "row_ord", "isbn_13", "title", "product_line", *products.METRIC_COLUMNS
    )
    return sort_report(
        "public_domain_editions",
        materialize_and_export("public_domain_editions_by_total", report, outputs),
    )


@query
def public_domain_lines(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate public-domain editions by product line, sorted by monthly revenue descending."""
    inputs = Inputs(spark, data_dir, settings)
    editions = products.public_domain_editions(
        inputs.sales, inputs.catalog, settings.years
    )
    return sort_report(
        "public_domain_lines",
        products.aggregate_by_product_line(editions, settings.years),
    )


def _compute_title_revenue(inputs: Inputs) -> DataFrame:
    return pivots.compute_title_revenue(inputs.sales, inputs.entries)


def _compute_product_performance(inputs: Inputs) -> DataFrame:
    return products.compute_product_performance(
        inputs.sales, inputs.catalog, inputs.settings.years
    )
