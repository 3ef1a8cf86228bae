"""Full reporting job that builds every table, report and statement from one set of inputs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from presstally.jobs import loading, publishing
from presstally.jobs.publishing import Publisher
from presstally.jobs.statements import Earnings
from presstally.operators.statistics import column_profile
from presstally.plans import dashboard, digital, pivots, products, royalties, titles
from presstally.plans.catalog import (
    REPORTING_COLUMNS,
    dedupe_catalog,
    enriched_profile,
    prepare_catalog,
)
from presstally.plans.currency import find_missing_rates
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sources.files import Deliveries
from presstally.sources.schemas import RATE_CURRENCIES
from presstally.sources.tables import require_columns, table_path
from presstally.storage import frees_scratch, materialize, qualify_path

REQUIRED_COLUMNS = {
    "print_sales": (*titles.SALES_KEYS, "currency", "net_quantity", "amount"),
    "digital_sales": (
        "report_month",
        "report_year",
        "title",
        "asin",
        "isbn",
        "units_sold",
        "units_refunded",
        "net_units_sold",
        "currency",
        "amount",
    ),
    "direct_sales": ("sale_date", "usd_revenue"),
    "title_catalog": REPORTING_COLUMNS,
    "authors": ("row_ord", "author_id", "last_name", "full_name"),
    "fx_rates": ("rate_month", *map(str.lower, RATE_CURRENCIES)),
}


@dataclass(frozen=True)
class SalesData:
    """Input DataFrames for a full reporting run."""

    print_sales: DataFrame
    digital_sales: DataFrame
    direct_sales: DataFrame
    title_catalog: DataFrame
    authors: DataFrame
    fx_rates: DataFrame


@frees_scratch
def run_reports(data: SalesData, outputs: Outputs, settings: Settings) -> DataFrame:
    """Write all tables, exports and statements; return control totals for the 14 main outputs.

    Nothing is written if an input is missing a required column. Every output is overwritten, so
    an interrupted run is safe to retry. The catalog is scanned once and the sales twice (to save
    and to aggregate); everything else is derived from those results.
    """
    require_columns(vars(data), REQUIRED_COLUMNS)
    catalog = prepare_catalog(data.title_catalog, settings.as_of)
    if settings.dedupe_catalog:
        catalog = dedupe_catalog(catalog)
    digital_usd = digital.convert_digital_to_usd(
        data.digital_sales, data.fx_rates, settings.strict_rates
    )

    with Publisher(outputs) as publisher:
        print_lines = publisher.controlled("print_sales", data.print_sales, "amount")
        print_future = publisher.start(
            loading.save_sales, outputs, "print_sales", print_lines
        )
        digital_lines = publisher.controlled(
            "convert_digital_sales", digital_usd, "usd"
        )
        digital_future = publisher.start(
            loading.save_sales, outputs, "converted_digital_sales", digital_lines
        )
        catalog_future = publisher.start(materialize, catalog)

        def aggregate_digital() -> DataFrame:
            years = settings.statement_year, settings.as_of.year
            return materialize(
                digital.aggregate_digital_sales(digital_future.result(), years)
            )

        # Of the digital outputs, only the statements need more detail than these aggregates.
        digital_totals_future = publisher.start(aggregate_digital)

        # All title reports are built from these aggregates rather than the line items.
        convert_to_usd = partial(
            titles.print_in_dollars, spot_rates=settings.spot_rates
        )
        print_totals = materialize(
            titles.aggregate_sales(convert_to_usd(data.print_sales))
        )
        catalog = catalog_future.result()

        def publish_royalties() -> None:
            earnings = Earnings(
                print_totals,
                digital_totals_future.result(),
                catalog,
                data.authors,
                settings,
            )
            royalties_due = earnings.index.select(
                "author_id", "full_name", *royalties.AMOUNT_COLUMNS
            )
            publisher.report("author_royalties", royalties_due, control="royalty_due")
            earnings.write(
                convert_to_usd(print_future.result()), digital_future.result(), outputs
            )

        publisher.start(publish_royalties)
        publisher.start(_publish_products, publisher, print_totals, catalog, settings)
        revenue_future = publisher.start(
            _publish_pivots, publisher, print_totals, catalog, settings
        )
        frontlist_future = publisher.start(
            _publish_title_years, publisher, print_totals, catalog
        )
        publisher.report("prepare_catalog", catalog, control="list_price")
        profile = enriched_profile(convert_to_usd(print_future.result()), catalog)
        publisher.report("enriched_column_profile", profile)
        publisher.start(
            _publish_store_titles, publisher, digital_totals_future.result()
        )

        ytd = dashboard.ytd_revenue(
            revenue_future.result(),
            digital_totals_future.result(),
            data.direct_sales,
            settings.as_of,
            settings.print_year,
        )
        summary = titles.frontlist_summary(frontlist_future.result())
        metrics = materialize(dashboard.revenue_dashboard(ytd, summary, settings))
        publisher.report("revenue_dashboard", metrics, control="ytd_usd")
        publisher.report("dashboard_text", dashboard.dashboard_text(metrics))
    return publisher.control_totals()


def run_reports_from_tables(
    folder: str, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Call `run_reports` on the tables stored in `folder`."""
    spark = outputs.spark
    if qualify_path(spark, folder) == qualify_path(spark, outputs.tables):
        raise ValueError(
            f"The run would overwrite its input in {folder}; choose other outputs"
        )
    # Infer the schema from the files: an explicit schema would hide missing columns.
    tables = {
        name: spark.read.parquet(table_path(folder, name)) for name in REQUIRED_COLUMNS
    }
    return run_reports(SalesData(**tables), outputs, settings)


@frees_scratch
def run_reports_from_files(
    deliveries: Deliveries, fx_rates: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Call `run_reports` on delivered files, combining all accounts and using the XLSX catalogs.

    Each file is parsed once, and unusable files are listed in the `rejected_*` tables and in
    `skipped_office_files`. After the run, `outputs.tables` contains every table that the reports
    need.
    """
    require_columns({"fx_rates": fx_rates}, {"fx_rates": REQUIRED_COLUMNS["fx_rates"]})
    with Publisher(outputs) as publisher:
        futures = loading.start_loads(deliveries, publisher)
        # Materialize first: the rates may have been read from the table being overwritten.
        futures.append(publisher.table("fx_rates", materialize(fx_rates)))
    return run_reports(
        SalesData(*[future.result() for future in futures]), outputs, settings
    )


def _publish_store_titles(publisher: Publisher, converted: DataFrame) -> None:
    publisher.report("missing_fx_rates", find_missing_rates(converted))
    title_totals = materialize(digital.digital_title_totals(converted))
    publisher.report("digital_title_totals", title_totals)
    publisher.report(
        "top_digital_titles", digital.rank_titles(title_totals), control="usd"
    )


def _publish_title_years(
    publisher: Publisher, sales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Export the title-year reports and return the frontlist report."""
    title_years = materialize(titles.title_year_sales(sales, catalog, is_summed=True))
    publisher.report("title_year_sales", title_years, control="usd")
    publisher.report(
        "product_line_totals", titles.product_line_totals(title_years), control="usd"
    )
    publisher.report("top_title_years", titles.top_title_years(title_years))
    publisher.report("title_year_statistics", titles.title_year_statistics(title_years))
    jumbo = materialize(titles.jumbo_report(title_years))
    publishing.publish_jumbo(publisher, jumbo)
    publisher.report("jumbo_profile", column_profile(jumbo))
    new_titles = materialize(titles.filter_frontlist(title_years))
    frontlist = materialize(titles.frontlist_report(new_titles))
    publisher.report(
        "frontlist_report", frontlist.select(*titles.FRONTLIST_COLUMNS), control="usd"
    )
    return frontlist


def _publish_pivots(
    publisher: Publisher, sales: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Export the per-title crosstabs and return revenue by title and year."""
    life_years = materialize(
        pivots.align_life_years(pivots.compute_title_revenue(sales, catalog))
    )
    pivot = pivots.title_year_pivot(life_years, settings.years)
    publisher.report("title_year_pivot", pivot, control="total_usd")
    publisher.report("sales_by_life_year", life_years, control="usd")
    publishing.publish_life_year_crosstab(publisher, life_years)
    return life_years


def _publish_products(
    publisher: Publisher, sales: DataFrame, catalog: DataFrame, settings: Settings
) -> None:
    performance = products.compute_product_performance(sales, catalog, settings.years)
    saved_df = publishing.publish_public_domain(publisher, performance)
    publisher.report(
        "product_line_performance",
        products.aggregate_by_product_line(saved_df, settings.years),
    )
    publisher.report("products_by_total", products.public_domain_report(saved_df))
    publishing.publish_royaltied(publisher, saved_df)
