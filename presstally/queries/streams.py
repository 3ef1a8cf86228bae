"""Entry points that run the streaming jobs on all currently available data.

When rerun with the same `outputs`, each job processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.plans.digital import filter_dated_lines
from presstally.queries.inputs import DEFAULT_SETTINGS, Inputs, query
from presstally.sources.tables import read_table, stream_table
from presstally.streaming import accruals, direct, store


@query
def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, *, outputs=None
) -> DataFrame:
    """Ingest new workbooks exactly once; return line counts and net units per ingested sheet."""
    workbook_stream = stream_table(spark, data_dir, "royalty_workbooks")
    ingested_lines = store.ingest_workbooks(workbook_stream, outputs).finish()
    return (
        filter_dated_lines(ingested_lines)
        .groupBy("file_path", "sheet", "month_start")
        .agg(F.count("*").alias("lines"), *sum_columns(net_units="net_units_sold"))
    )


@query
def stream_digital_month_totals(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Update digital revenue per month and marketplace, deduplicating redelivered lines."""
    sales_stream = stream_table(spark, data_dir, "digital_sales")
    fx_rates = read_table(spark, data_dir, "fx_rates")
    return store.month_totals(
        sales_stream, fx_rates, outputs, strict_rates=settings.strict_rates
    ).finish()


@query
def stream_latest_workbooks(
    spark: SparkSession, data_dir: str, *, outputs=None
) -> DataFrame:
    """Update each account's monthly digital units from the latest version of each workbook."""
    sales_stream = stream_table(spark, data_dir, "digital_sales")
    return store.latest_workbooks(sales_stream, outputs).finish()


@query
def stream_direct_daily_revenue(
    spark: SparkSession, data_dir: str, *, outputs=None
) -> DataFrame:
    """Update daily direct revenue, including records that arrive months late."""
    sales_stream = stream_table(spark, data_dir, "direct_sales")
    return direct.daily_revenue(sales_stream, outputs).finish()


@query
def stream_author_accruals(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Accrue royalties per author and year from the print and digital sales streams."""
    sales_streams = [
        stream_table(spark, data_dir, name) for name in ("print_sales", "digital_sales")
    ]
    inputs = Inputs(spark, data_dir, settings)
    lookups = inputs.entries, inputs["fx_rates"]
    return accruals.author_accruals(
        *sales_streams, *lookups, outputs, settings
    ).finish()
