"""Streaming jobs for online store workbooks and their sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.operators.reshape import union_reports
from presstally.plans import merging
from presstally.plans.currency import convert_at_monthly_rate
from presstally.plans.digital import filter_dated_lines
from presstally.plans.quality import ACCOUNT_MONTH, WORKBOOK
from presstally.sinks.outputs import Outputs
from presstally.sinks.rolling import RollingTable
from presstally.sources import workbooks
from presstally.sources.schemas import DIGITAL_LINE_KEY
from presstally.storage import cached
from presstally.streaming.runner import (
    BatchTable,
    LiveTable,
    consumed,
    deduplicate_stream,
    large_state,
    start,
)


def ingest_workbooks(
    files: DataFrame, outputs: Outputs, trigger_interval: str | None = None
) -> LiveTable:
    """Append new workbooks to `streamed_digital_sales`, or to `streamed_rejected_workbooks`."""
    template_df = workbooks.open_workbooks(files)
    sales_table = BatchTable(
        outputs, "streamed_digital_sales", workbooks.workbook_lines(template_df).schema
    )
    rejected_table = BatchTable(
        outputs,
        "streamed_rejected_workbooks",
        workbooks.rejected_workbooks(template_df).schema,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(workbooks.open_workbooks(batch_df)) as parsed_df:
            sales_table.append(workbooks.workbook_lines(parsed_df), batch_id)
            rejected_table.append(workbooks.rejected_workbooks(parsed_df), batch_id)

    return LiveTable(
        [start(files, sales_table.name, outputs, append_batch, trigger_interval)],
        sales_table.read,
    )


def month_totals(
    lines: DataFrame,
    fx_rates: DataFrame,
    outputs: Outputs,
    trigger_interval: str | None = None,
    strict_rates: bool = False,
) -> LiveTable:
    """Maintain `digital_month_totals`: line count, units and USD per month and marketplace.

    Duplicate lines are dropped regardless of how late they arrive.
    """
    group_keys = ["month_start", "marketplace"]
    required_columns = (
        "report_month",
        "report_year",
        "marketplace",
        "net_units_sold",
        "currency",
        "amount",
    )
    deduplicated_df = deduplicate_stream(
        lines.select(*DIGITAL_LINE_KEY, *required_columns)
    )

    def aggregate_by_month(batch_df: DataFrame) -> DataFrame:
        return (
            convert_at_monthly_rate(batch_df, fx_rates, strict_rates)
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("lines"),
                *sum_columns(net_units="net_units_sold", usd="usd")
            )
        )

    table = RollingTable(
        outputs, "digital_month_totals", aggregate_by_month(lines).schema
    )

    def merge_totals(*dfs: DataFrame) -> DataFrame:
        return (
            union_reports(*dfs)
            .groupBy(*group_keys)
            .agg(*sum_columns("lines", "net_units", "usd"))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with consumed(aggregate_by_month(batch_df)) as batch_totals:
            table.apply(
                batch_id, lambda current_df: merge_totals(current_df, batch_totals)
            )

    with large_state(outputs.spark):
        return LiveTable(
            [
                start(
                    deduplicated_df,
                    table.name,
                    outputs,
                    merge_batch,
                    trigger_interval,
                    "update",
                )
            ],
            table.read,
        )


def latest_workbooks(
    lines: DataFrame, outputs: Outputs, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain `latest_workbooks`: units of the latest workbook received per account and month.

    Late-arriving lines can make a superseded workbook the latest again, so totals for every
    version are also stored in `workbook_versions`. A batch rewrites only the affected year partitions.
    """
    required_columns = (
        *ACCOUNT_MONTH,
        *DIGITAL_LINE_KEY,
        "received_at",
        "net_units_sold",
    )
    dated_df = filter_dated_lines(lines).select(*required_columns)

    def with_sale_year(df: DataFrame) -> DataFrame:
        return df.withColumn("sale_year", F.year("month_start"))

    template_df = merging.compute_workbook_totals(dated_df)
    versions_table = RollingTable(
        outputs, "workbook_versions", with_sale_year(template_df).schema, "sale_year"
    )
    latest_table = RollingTable(
        outputs,
        "latest_workbooks",
        with_sale_year(merging.latest_workbooks(template_df)).schema,
        "sale_year",
    )

    def merge_totals(*dfs: DataFrame) -> DataFrame:
        aggregations = [
            F.max("received_at").alias("received_at"),
            *sum_columns("lines", "net_units"),
        ]
        return union_reports(*dfs).groupBy(*WORKBOOK, "sale_year").agg(*aggregations)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with consumed(
            with_sale_year(merging.compute_workbook_totals(batch_df))
        ) as batch_totals:
            versions_table.apply(
                batch_id,
                lambda current_df: merge_totals(current_df, batch_totals),
                touched_by=batch_totals,
            )
            latest_df = with_sale_year(
                merging.latest_workbooks(versions_table.read(batch_totals))
            )
            latest_table.apply(batch_id, lambda _: latest_df, touched_by=batch_totals)

    with large_state(outputs.spark):
        query = start(
            deduplicate_stream(dated_df),
            latest_table.name,
            outputs,
            merge_batch,
            trigger_interval,
            "update",
        )
    return LiveTable([query], lambda: latest_table.read().drop("sale_year"))
