"""Incrementally merge new deliveries into stored tables.

Each job maintains its own target table, seeded from the input table, which is never modified. Later
runs with the same outputs continue from the target table and overwrite only the affected year
partitions. Runs are idempotent and resumable. Rejected records stay in quarantine until the same
file path is redelivered.

Computing a job's summary requires a full scan of its target table. With `summarise=False`, the job
writes the same tables and returns an empty DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.periods import leading_year, month_start
from presstally.jobs import loading
from presstally.jobs.publishing import Publisher
from presstally.operators.ranking import add_ordered_id
from presstally.operators.reshape import literal_rows, union_reports
from presstally.plans import merging
from presstally.plans.digital import filter_dated_lines
from presstally.plans.quality import WORKBOOK
from presstally.sinks.outputs import Outputs
from presstally.sinks.rolling import RollingTable
from presstally.sources import office
from presstally.sources.print_reports import period_from_filename
from presstally.storage import frees_scratch, materialize


@frees_scratch
def merge_print_reports(
    print_sales: DataFrame, files: DataFrame, outputs: Outputs, summarise: bool = True
) -> DataFrame:
    """Let each delivered report replace its older copy, in the table `merged_print_sales`.

    Returns one row per file of the table, with what happened to it.
    """
    # Derive the year from the path so that all versions of a report land in the same partition.
    year = leading_year(period_from_filename("file_path"))
    with Publisher(outputs) as publisher:
        accepted = loading.accept_print_reports(files, publisher, cumulative=True)
        incoming = accepted.withColumn("sale_year", year)
        seed = print_sales.withColumn("sale_year", year)
        table = _init_yearly_table(outputs, "merged_print_sales", seed, incoming)
        step = table.next_step()
        changes = merging.summarize_report_changes(table.read(), incoming)
        changes = materialize(changes) if summarise else _empty_like(changes)
        table.apply(
            step, lambda existing: merging.replace_reports(existing, incoming), incoming
        )
    return changes


@frees_scratch
def merge_workbooks(
    digital_sales: DataFrame, files: DataFrame, outputs: Outputs, summarise: bool = True
) -> DataFrame:
    """Leave each account and month one workbook, in the table `merged_digital_sales`.

    Stored lines without a valid month go to `undated_digital_sales`, and unusable files to
    `rejected_workbooks`. Returns the workbook that stands for each account and month.
    """
    with Publisher(outputs) as publisher:
        publisher.table(
            "undated_digital_sales", digital_sales.filter(month_start().isNull())
        )
        loaded = loading.load_workbooks(
            files, outputs, "delivered_digital_sales", cumulative=True
        )
        incoming = filter_dated_lines(loaded)
        seed = filter_dated_lines(digital_sales).withColumn(
            "sale_year", F.year("month_start")
        )
        table = _init_yearly_table(outputs, "merged_digital_sales", seed, incoming)
        step = table.next_step()
        latest_workbooks = materialize(
            merging.select_latest_workbooks(table.read(), incoming)
        )

        def merge_incoming(existing: DataFrame) -> DataFrame:
            # Only the seed data can contain duplicates; the target table never does.
            existing = merging.deduplicate_lines(existing) if step == 0 else existing
            return merging.merge_workbook_lines(existing, incoming, latest_workbooks)

        table.apply(step, merge_incoming, touched_by=incoming)
    totals = latest_workbooks.join(
        merging.compute_workbook_totals(table.read()), list(WORKBOOK)
    )
    summary = totals.select(*WORKBOOK, "action", "lines", "net_units")
    return summary if summarise else _empty_like(summary)


@frees_scratch
def upsert_catalog(
    title_catalog: DataFrame, files: DataFrame, outputs: Outputs, summarise: bool = True
) -> DataFrame:
    """Apply resubmitted CSV catalogs, in the table `merged_title_catalog`.

    Submitted rows without an ISBN go to `catalog_rows_without_isbn`. Returns every entry with its
    `action`. New entries have no `row_ord` there; in the table they follow all others, by file
    and row.
    """
    incoming = loading.load_office_files(
        files, office.CATALOG.only(".csv"), outputs, cumulative=True
    )
    with Publisher(outputs) as publisher:
        rejected = "catalog_rows_without_isbn", incoming.filter("isbn_13 IS NULL")
        publisher.start(loading.quarantine, outputs, *rejected, files, True)
        table = RollingTable(
            outputs, "merged_title_catalog", title_catalog.schema, seed=title_catalog
        )
        step = table.next_step()
        merged = materialize(merging.upsert_catalog(table.read(), incoming))
        table.apply(step, lambda _: _assign_new_entry_order(merged))
    return merged if summarise else _empty_like(merged)


def _empty_like(df: DataFrame) -> DataFrame:
    return literal_rows(df.sparkSession, [], df.schema)


def _init_yearly_table(
    outputs: Outputs, name: str, existing: DataFrame, incoming: DataFrame
) -> RollingTable:
    """Return a table seeded from `existing`, its schema extended with the columns of `incoming`."""
    seed = union_reports(existing, incoming.filter("false"))
    return RollingTable(outputs, name, seed.schema, "sale_year", seed)


def _assign_new_entry_order(merged: DataFrame) -> DataFrame:
    is_new = F.col("action") == "inserted"
    next_row_ord = merged.agg(F.expr("coalesce(max(row_ord), 0) + 1")).scalar()
    numbered = add_ordered_id(merged.filter(is_new), ["origin"], "row_ord")
    inserts = numbered.withColumn("row_ord", F.col("row_ord") + next_row_ord)
    return merged.filter(~is_new).unionByName(inserts)
