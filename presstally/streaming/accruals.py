"""Streaming royalty accruals from the print and store feeds."""

from pyspark.sql import DataFrame

from presstally.functions.money import royalty_due, sum_columns
from presstally.functions.periods import leading_year
from presstally.operators.reshape import union_reports
from presstally.plans.currency import convert_at_monthly_rate
from presstally.plans.royalties import compute_yearly_revenue
from presstally.plans.titles import print_in_dollars
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sinks.rolling import RollingTable
from presstally.storage import cached
from presstally.streaming.runner import LiveTable, start


def author_accruals(
    print_sales_df: DataFrame,
    store_sales_df: DataFrame,
    catalog_df: DataFrame,
    fx_rates_df: DataFrame,
    outputs: Outputs,
    settings: Settings,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain `author_accruals`: line count, USD and `accrued` royalty per author and report year.

    Joining the stream directly to the catalog would skew all of a bestseller's rows onto one task.
    Instead, each micro-batch is pre-aggregated by product, as in the yearly job, and merged into
    the table.
    """
    print_usd_df = print_in_dollars(print_sales_df, settings.spot_rates)
    store_usd_df = convert_at_monthly_rate(
        store_sales_df, fx_rates_df, settings.strict_rates
    )
    stream_df = union_reports(
        print_usd_df.select("isbn_13", "report_year", "usd"),
        store_usd_df.select("asin", "report_year", "usd"),
    )

    def aggregate_revenue(sales_df: DataFrame) -> DataFrame:
        print_df = sales_df.filter("isbn_13 IS NOT NULL")
        store_df = sales_df.filter("asin IS NOT NULL")
        return compute_yearly_revenue(print_df, store_df, catalog_df).withColumn(
            "sale_year", leading_year()
        )

    def compute_accruals(revenue_df: DataFrame) -> DataFrame:
        return (
            revenue_df.groupBy("author_id", "report_year", "sale_year")
            .agg(*sum_columns("lines", "usd"))
            .withColumn("accrued", royalty_due("usd", settings.royalty_rate))
        )

    table = RollingTable(
        outputs,
        "author_accruals",
        compute_accruals(aggregate_revenue(stream_df)).schema,
        "sale_year",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(aggregate_revenue(batch_df)) as updates_df:
            table.apply(
                batch_id,
                lambda current_df: compute_accruals(
                    union_reports(current_df, updates_df)
                ),
                updates_df,
            )

    query = start(stream_df, table.name, outputs, merge_batch, trigger_interval)
    return LiveTable([query], lambda: table.read().drop("sale_year"))
