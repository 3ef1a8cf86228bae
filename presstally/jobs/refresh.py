"""Recurring job that ingests new deliveries and reissues the affected statements."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from presstally.jobs import merges, rates
from presstally.jobs.publishing import Publisher
from presstally.jobs.statements import Earnings
from presstally.plans import royalties
from presstally.plans.catalog import dedupe_catalog
from presstally.plans.digital import convert_digital_to_usd
from presstally.plans.titles import print_in_dollars
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sources.files import Deliveries
from presstally.sources.tables import read_tables
from presstally.storage import frees_scratch

# Maps each source table affected by deliveries to the copy that this job updates.
REFRESHED_TABLES = {
    "print_sales": "merged_print_sales",
    "digital_sales": "merged_digital_sales",
    "title_catalog": "merged_title_catalog",
    "fx_rates": "updated_fx_rates",
}


@frees_scratch
def refresh_from_deliveries(
    folder: str, deliveries: Deliveries, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Merge reports, workbooks, catalogs and the folder's `fx_quotes` into `REFRESHED_TABLES`.

    The source tables in `folder` are not modified and serve as the baseline for previously issued
    statements. Returns `statement_changes` against that baseline, and writes only the statements
    marked as issued or reissued. The job is idempotent: the same delivery can be reapplied, even
    after an interrupted run.
    """
    spark = outputs.spark
    *baseline, authors, quotes = read_tables(
        spark, folder, *REFRESHED_TABLES, "authors", "fx_quotes"
    )
    print_sales, digital_sales, title_catalog, fx_rates = baseline
    month_range = date(settings.first_year, 1, 1), settings.as_of
    with Publisher(outputs) as publisher:
        for merge_fn, table, files in (
            (merges.merge_workbooks, digital_sales, deliveries.workbooks),
            (merges.merge_print_reports, print_sales, deliveries.print_reports),
            (merges.upsert_catalog, title_catalog, deliveries.office_files),
        ):
            publisher.start(partial(merge_fn, table, files, outputs, summarise=False))
        publisher.start(rates.update_fx_table, fx_rates, quotes, *month_range, outputs)
        before = Earnings(
            *_prepare_royalty_inputs(baseline, settings), authors, settings
        )

    refreshed = [
        spark.table(outputs.table_name(name)) for name in REFRESHED_TABLES.values()
    ]
    print_usd, digital_usd, catalog = _prepare_royalty_inputs(refreshed, settings)
    after = Earnings(print_usd, digital_usd, catalog, authors, settings)
    changes = outputs.save_table(
        "statement_changes", royalties.statement_changes(before.index, after.index)
    )
    after.write(
        print_usd,
        digital_usd,
        outputs,
        only=changes.filter("action IN ('issued', 'reissued')"),
    )
    return changes


def _prepare_royalty_inputs(
    tables: list[DataFrame], settings: Settings
) -> tuple[DataFrame, ...]:
    print_sales, digital_sales, catalog, fx_rates = tables
    return (
        print_in_dollars(print_sales, settings.spot_rates),
        convert_digital_to_usd(digital_sales, fx_rates, settings.strict_rates),
        dedupe_catalog(catalog) if settings.dedupe_catalog else catalog,
    )
