"""Streaming aggregation of manually entered direct sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.sinks.outputs import Outputs
from presstally.sinks.rolling import RollingTable
from presstally.streaming.runner import BatchTable, LiveTable, consumed, start

LATE_AFTER_DAYS = 30


def compute_daily_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate entry count, units, USD revenue and late entry count by sale date."""
    is_late = F.datediff("entered_at", "sale_date") > LATE_AFTER_DAYS
    return (
        sales_df.filter("sale_date IS NOT NULL")
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("entries"),
            *sum_columns(units="quantity", usd="usd_revenue"),
            F.count_if(is_late).alias("late_entries"),
        )
    )


def daily_revenue(
    sales_df: DataFrame, outputs: Outputs, trigger_interval: str | None = None
) -> LiveTable:
    """Keep `direct_daily_revenue`; entries without a sale date go to `undated_direct_sales`.

    State and table hold one row per calendar day, so each batch can simply replace the table.
    """
    daily_totals_df = compute_daily_totals(sales_df)
    table = RollingTable(outputs, "direct_daily_revenue", daily_totals_df.schema)
    undated_table = BatchTable(outputs, "undated_direct_sales", sales_df.schema)

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        with consumed(batch_df):
            table.apply(batch_id, lambda _: batch_df)

    queries = [
        start(
            daily_totals_df,
            table.name,
            outputs,
            overwrite_table,
            trigger_interval,
            "complete",
        ),
        start(
            sales_df.filter("sale_date IS NULL"),
            undated_table.name,
            outputs,
            undated_table.append,
            trigger_interval,
        ),
    ]
    return LiveTable(queries, table.read)
