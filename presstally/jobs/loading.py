"""Load delivered files into tables. Invalid files are quarantined and never fail a load."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.periods import leading_year
from presstally.jobs.publishing import Publisher, sort_report
from presstally.operators.ranking import add_ordered_id
from presstally.plans import quality
from presstally.plans.catalog import flags_as_text
from presstally.plans.currency import find_missing_rates
from presstally.sinks.outputs import Outputs
from presstally.sinks.rolling import RollingTable
from presstally.sources import office, print_reports, workbooks
from presstally.sources.files import Deliveries
from presstally.storage import cached, materialize


def save_sales(outputs: Outputs, name: str, lines: DataFrame) -> DataFrame:
    """Overwrite a print or store sales table, partitioned by `sale_year` (from `report_year`)."""
    return outputs.save_table(
        name, lines.withColumn("sale_year", leading_year()), ["sale_year"]
    )


def quarantine(
    outputs: Outputs, name: str, rejected: DataFrame, files: DataFrame, cumulative: bool
) -> None:
    """Write the `rejected` records from `files` to the quarantine table `name`.

    If `cumulative`, earlier rejections are retained until the same file path is redelivered.
    """
    if not cumulative:
        outputs.save_table(name, rejected)
        return

    def merge_rejections(existing: DataFrame) -> DataFrame:
        unresolved = existing.join(files.select("file_path"), "file_path", "left_anti")
        return unresolved.unionByName(rejected)

    table = RollingTable(outputs, name, rejected.schema.toNullable())
    table.apply(table.next_step(), merge_rejections)


def accept_print_reports(
    files: DataFrame,
    publisher: Publisher,
    store: Callable[[DataFrame], DataFrame] = materialize,
    cumulative: bool = False,
) -> DataFrame:
    """Parse print reports and persist their rows with `store`.

    Invalid files are recorded asynchronously in `rejected_print_reports`.
    """
    lines = store(print_reports.read_print_reports(files))
    rejected = "rejected_print_reports", print_reports.rejected_print_reports(
        files, lines
    )
    publisher.start(quarantine, publisher.outputs, *rejected, files, cumulative)
    return lines


def load_print_reports(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite `print_sales` from `files`; record invalid files in `rejected_print_reports`."""
    with Publisher(outputs) as publisher:
        return accept_print_reports(
            files, publisher, partial(save_sales, outputs, "print_sales")
        )


def load_workbooks(
    files: DataFrame,
    outputs: Outputs,
    table: str = "digital_sales",
    sheets: Mapping[int, str] = workbooks.SALES_SHEETS,
    cumulative: bool = False,
) -> DataFrame:
    """Replace `table` by the lines of the workbooks; `rejected_workbooks` lists the rest."""
    opened = workbooks.open_workbooks(files, sheets)
    with _cache_parsed_files(opened), Publisher(outputs) as publisher:
        rejected = "rejected_workbooks", workbooks.rejected_workbooks(opened)
        publisher.start(quarantine, outputs, *rejected, files, cumulative)
        return save_sales(outputs, table, workbooks.workbook_lines(opened))


def load_pages_read(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite `pages_read` from each workbook's second sheet, and write `skipped_workbooks`."""
    opened = workbooks.open_workbooks(files, workbooks.PAGES_SHEETS)
    with _cache_parsed_files(opened), Publisher(outputs) as publisher:
        publisher.table("skipped_workbooks", workbooks.rejected_workbooks(opened))
        return save_sales(outputs, "pages_read", workbooks.pages_read_lines(opened))


def load_office_files(
    files: DataFrame,
    form: office.OfficeFormat,
    outputs: Outputs,
    table: str | None = None,
    cumulative: bool = False,
) -> DataFrame:
    """Overwrite `table` (default `office_<kind>`) from `files`, with `received_at` as `entered_at`.

    Unreadable files of this kind are recorded in `rejected_office_<kind>`.
    """
    opened = office.open_office_files(files, form)
    with _cache_parsed_files(opened), Publisher(outputs) as publisher:
        rejected = f"rejected_office_{form.kind}", office.rejected_office_files(opened)
        publisher.start(quarantine, outputs, *rejected, files, cumulative)
        df = office.office_rows(opened, form).withColumnRenamed(
            "received_at", "entered_at"
        )
        return outputs.save_table(table or f"office_{form.kind}", df)


def load_list(
    files: DataFrame, form: office.OfficeFormat, outputs: Outputs, table: str
) -> DataFrame:
    """Combine manually maintained lists in `table`, assigning `row_ord` by file path, then row."""
    df = flags_as_text(load_office_files(files, form, outputs).drop("extra"))
    return outputs.save_table(
        table, add_ordered_id(df, ["file_path", "row_no"], "row_ord")
    )


def start_loads(
    deliveries: Deliveries,
    publisher: Publisher,
    also_read: Sequence[office.OfficeFormat] = (),
) -> list[Future]:
    """Start async loads. Return futures for print, store and direct sales, XLSX catalogs, rosters.

    All other files are recorded in a `rejected_*` table or, unless their format is in `also_read`,
    in `skipped_office_files`.
    """
    outputs = publisher.outputs
    office_files = deliveries.office_files
    catalog_format = office.CATALOG.only(".xlsx")
    formats = [office.LEDGER, catalog_format, office.ROSTER, *also_read]
    publisher.table(
        "skipped_office_files", office.skipped_office_files(office_files, formats)
    )
    return [
        publisher.start(accept_print_reports, deliveries.print_reports, publisher),
        publisher.start(load_workbooks, deliveries.workbooks, outputs),
        publisher.start(
            load_office_files, office_files, office.LEDGER, outputs, "direct_sales"
        ),
        publisher.start(
            load_list, office_files, catalog_format, outputs, "title_catalog"
        ),
        publisher.start(load_list, office_files, office.ROSTER, outputs, "authors"),
    ]


def save_converted_sales(converted: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite `converted_digital_sales` and export month/currency pairs with no exchange rate."""
    saved = save_sales(outputs, "converted_digital_sales", converted)
    outputs.export(
        "missing_fx_rates", sort_report("missing_fx_rates", find_missing_rates(saved))
    )
    return saved


def validate_digital_lines(digital_sales: DataFrame, outputs: Outputs) -> DataFrame:
    """Write `checked_digital_sales`, partitioned by `verdict`, and return the invalid rows.

    The two partitions are also exposed as views: `clean_digital_sales` and `faulty_digital_sales`.
    """
    flagged = quality.flag_faults(
        digital_sales, materialize(quality.repeated_lines(digital_sales))
    )
    table = "checked_digital_sales"
    verdict = F.expr("if(reasons = '', 'clean', 'faulty')")
    validated = outputs.save_table(
        table, flagged.withColumn("verdict", verdict), ["verdict"]
    )
    outputs.register_view(
        "clean_digital_sales", table, digital_sales.columns, "verdict = 'clean'"
    )
    outputs.register_view(
        "faulty_digital_sales", table, flagged.columns, "verdict = 'faulty'"
    )
    return validated.filter("verdict = 'faulty'").drop("verdict")


@contextmanager
def _cache_parsed_files(opened: DataFrame) -> Iterator[None]:
    """Eagerly cache the parsed files so that concurrent writes do not race to parse them."""
    with cached(opened):
        opened.count()
        yield
