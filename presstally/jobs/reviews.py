"""Lightweight jobs that run on delivered files, without direct sales or royalty statements."""

from pyspark.sql import DataFrame

from presstally.jobs import loading
from presstally.jobs.publishing import Publisher
from presstally.operators.reshape import combine_metrics
from presstally.plans import dashboard, digital, pivots, products, titles
from presstally.plans.catalog import dedupe_catalog, prepare_catalog
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sources import office, workbooks
from presstally.sources.files import Deliveries
from presstally.storage import frees_scratch, materialize

ASSUMED_MRR = 1_500


def review_digital(
    files: DataFrame, fx_rates: DataFrame, outputs: Outputs, strict_rates: bool = False
) -> DataFrame:
    """Summarize store workbooks as one row of lifetime e-book lines, earnings, products and units.

    Exports line counts by month name, units by title and the top ten titles. Skipped workbooks are
    listed in `rejected_workbooks`.
    """
    with Publisher(outputs) as publisher:
        ebooks = _publish_ebooks(publisher, files, fx_rates, strict_rates)
        publisher.report(
            "digital_lines_per_month", digital.count_lines_per_month(ebooks)
        )
        publisher.report(
            "units_by_title", digital.units_by_title(ebooks, "net_units_sold")
        )
        metrics = digital.compute_digital_totals(ebooks)
        review = materialize(
            metrics.select("lines", "digital_usd", "distinct_asins", "net_units")
        )
        publisher.report("digital_review", review)
    return review


@frees_scratch
def review_print_and_digital(
    deliveries: Deliveries,
    fx_rates: DataFrame,
    outputs: Outputs,
    settings: Settings,
    mrr: float = ASSUMED_MRR,
    statistics: bool = False,
) -> DataFrame:
    """Build a one-row revenue goal summary from print reports, e-book sheets and CSV catalogs.

    `mrr` is the assumed monthly run rate. Exports title-year sales grouped by `SUMMARY_KEYS`, the
    frontlist, product lines, title pivot, public-domain editions and top ten e-books. Summary
    statistics are also exported if `statistics` is true.
    """
    with Publisher(outputs) as publisher:
        ebooks_future = publisher.start(
            _publish_ebooks,
            publisher,
            deliveries.workbooks,
            fx_rates,
            settings.strict_rates,
        )
        skipped = office.skipped_office_files(deliveries.office_files, [office.CATALOG])
        publisher.table("skipped_office_files", skipped)
        catalog_args = deliveries.office_files, office.CATALOG.only(".csv")
        catalog_future = publisher.start(
            loading.load_list, *catalog_args, outputs, "title_catalog"
        )
        lines = loading.accept_print_reports(deliveries.print_reports, publisher)
        sales = materialize(
            titles.aggregate_sales(titles.print_in_dollars(lines, settings.spot_rates))
        )
        catalog = prepare_catalog(catalog_future.result(), settings.as_of)
        if settings.dedupe_catalog:
            catalog = materialize(dedupe_catalog(catalog))

        revenue = pivots.compute_title_revenue(sales, catalog)
        publisher.report(
            "title_year_pivot", pivots.title_year_pivot(revenue, settings.years)
        )
        publisher.start(
            _publish_public_domain, publisher, sales, catalog, settings, statistics
        )
        frontlist = _publish_title_years(publisher, sales, catalog, statistics)
        metrics = combine_metrics(
            dashboard.print_ytd(revenue, settings.as_of, settings.print_year),
            digital.compute_digital_totals(ebooks_future.result()),
            titles.frontlist_summary(frontlist),
        )
        review = materialize(dashboard.review_dashboard(metrics, settings, mrr))
        publisher.report("print_digital_review", review)
    return review


def _publish_title_years(
    publisher: Publisher, sales: DataFrame, catalog: DataFrame, statistics: bool
) -> DataFrame:
    """Export the title-year reports and return the frontlist report."""
    title_years = materialize(
        titles.title_year_sales(sales, catalog, titles.SUMMARY_KEYS)
    )
    publisher.report("title_year_sales", title_years)
    publisher.report("product_line_totals", titles.product_line_totals(title_years))
    frontlist = materialize(
        titles.frontlist_report(titles.filter_frontlist(title_years))
    )
    publisher.report("frontlist_report", frontlist.select(*titles.FRONTLIST_COLUMNS))
    if statistics:
        publisher.report(
            "title_year_statistics", titles.title_year_statistics(title_years)
        )
        publisher.report(
            "typical_frontlist_statistics", titles.compute_in_band_statistics(frontlist)
        )
    return frontlist


def _publish_public_domain(
    publisher: Publisher,
    sales: DataFrame,
    catalog: DataFrame,
    settings: Settings,
    statistics: bool,
) -> None:
    editions = products.public_domain_editions(sales, catalog, settings.years)
    if statistics:
        editions = materialize(editions)
        product_line_totals = products.aggregate_by_product_line(
            editions, settings.years
        )
        publisher.report("public_domain_lines", product_line_totals)
        publisher.report(
            "public_domain_statistics",
            products.compute_performance_statistics(editions),
        )
    publisher.report("public_domain_editions", editions)


def _publish_ebooks(
    publisher: Publisher, files: DataFrame, fx_rates: DataFrame, strict_rates: bool
) -> DataFrame:
    """Load the e-book sheets, export the top titles and return the line items in USD."""
    lines = loading.load_workbooks(
        files, publisher.outputs, "ebook_sales", workbooks.EBOOK_SHEET
    )
    ebooks = digital.convert_digital_to_usd(lines, fx_rates, strict_rates)
    publisher.report("top_digital_titles", digital.top_digital_titles(ebooks))
    return ebooks
