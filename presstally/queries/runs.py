"""Entry points for the end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from presstally.jobs import publishers, refresh, reporting, reviews
from presstally.queries.inputs import DEFAULT_SETTINGS, query
from presstally.sources.files import Deliveries
from presstally.sources.tables import read_table, read_tables


@query
def run_all_reports(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Write every table, report and statement from the loaded sales; return control totals."""
    return reporting.run_reports_from_tables(data_dir, outputs, settings)


@query
def run_reports_from_files(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Write every table, report and statement from the source files; return control totals."""
    inputs = Deliveries.from_tables(spark, data_dir), read_table(
        spark, data_dir, "fx_rates"
    )
    return reporting.run_reports_from_files(*inputs, outputs, settings)


@query
def run_print_digital_review(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Build title exports and a goal dashboard with a fixed run rate from the source files."""
    inputs = Deliveries.from_tables(spark, data_dir), read_table(
        spark, data_dir, "fx_rates"
    )
    return reviews.review_print_and_digital(*inputs, outputs, settings)


@query
def run_digital_review(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Compute lifetime e-book revenue, product count and units from the store's workbooks."""
    tables = read_tables(spark, data_dir, "royalty_workbooks", "fx_rates")
    return reviews.review_digital(*tables, outputs, settings.strict_rates)


@query
def run_publisher_reports(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Run all reports on each account's own files and rates; return control totals per account."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    return publishers.run_publisher_reports(deliveries, outputs, settings)


@query
def run_delivery_refresh(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Ingest new deliveries and reissue changed statements; return one row per author."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    return refresh.refresh_from_deliveries(data_dir, deliveries, outputs, settings)
