"""Lifetime print performance of the products in the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from presstally.functions.money import monthly_average, sum_columns
from presstally.operators.joins import salted_join
from presstally.operators.reshape import drop_null_rows
from presstally.operators.statistics import describe_measures
from presstally.plans.pivots import (
    compute_product_revenue,
    year_agg_columns,
    year_column_names,
)

METRIC_COLUMNS = ("months_in_print", "total_usd", "monthly_avg")


def compute_product_performance(
    sales: DataFrame,
    catalog: DataFrame,
    years: Sequence[int],
    key: str = "product_id",
    per: Sequence[str] = (),
) -> DataFrame:
    """Join product revenue to the prepared `catalog`, dropping products without sales.

    Products are identified by `key`. Revenue is reported per year, as `total_usd`, and per month
    in print as `monthly_avg`. Entries that share a product each show its full revenue.
    """
    revenue = compute_product_revenue(sales, catalog, key, per)
    product_metrics = revenue.groupBy(*per, key).agg(*year_agg_columns(years))
    return join_catalog(product_metrics, catalog, *per, key).withColumn(
        "monthly_avg", monthly_average("total_usd")
    )


def join_catalog(
    product_metrics: DataFrame, catalog: DataFrame, *key: str
) -> DataFrame:
    """Inner-join metrics with one row per catalog `key` to every matching catalog entry."""
    metric_columns = product_metrics.drop(*key).columns
    return salted_join(catalog, product_metrics, key, "inner").select(
        *catalog.columns, *metric_columns
    )


def filter_by_flag(df: DataFrame, flag: str) -> DataFrame:
    """Keep the rows where `flag` is true, treating null as false."""
    return df.filter(flag)


def public_domain_report(
    performance: DataFrame, only_flagged: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Report product performance with the public-domain flag, optionally filtering on it."""
    return _build_flag_report(performance, "public_domain", only_flagged, per)


def royaltied_report(
    performance: DataFrame, only_flagged: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Report product performance with the royalty-bearing flag, optionally filtering on it."""
    return _build_flag_report(performance, "royaltied", only_flagged, per)


def public_domain_editions(
    sales: DataFrame, catalog: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute product performance by ISBN for public-domain entries only."""
    return filter_by_flag(
        compute_product_performance(sales, catalog, years, "isbn_13"), "public_domain"
    )


def aggregate_by_product_line(
    performance: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Sum `compute_product_performance` output by product line."""
    return (
        drop_null_rows(performance, "product_line")
        .groupBy("product_line")
        .agg(*sum_columns(*year_column_names(years), "monthly_avg"))
    )


def compute_performance_statistics(performance: DataFrame) -> DataFrame:
    """Compute summary statistics for months in print, lifetime revenue and revenue per month."""
    return describe_measures(performance, METRIC_COLUMNS).drop("scope")


def _build_flag_report(
    performance: DataFrame, flag: str, only_flagged: bool, per: Sequence[str]
) -> DataFrame:
    report = filter_by_flag(performance, flag) if only_flagged else performance
    return report.select(*per, "row_ord", "product_id", "title", flag, *METRIC_COLUMNS)
