"""Multi-tenant reporting pipeline that processes many independent publishers in one run.

Each account is a publisher with its own sales, catalog, roster and exchange rates. `account_id` is
part of every join key and grouping key, so the number of Spark jobs does not grow with the number
of publishers, and a large account is distributed across tasks like any other data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import safe_divide, total
from presstally.jobs import loading
from presstally.jobs.publishing import EXPORT_EXCLUDED_COLUMNS, Publisher, sort_keys
from presstally.jobs.reporting import SalesData
from presstally.jobs.statements import issue_statements
from presstally.operators.reshape import union_reports
from presstally.operators.statistics import column_profile
from presstally.plans import dashboard, digital, pivots, products, royalties, titles
from presstally.plans.catalog import dedupe_catalog, enriched_profile, prepare_catalog
from presstally.plans.rates import build_account_rates
from presstally.settings import Settings
from presstally.sinks.folders import SortOrder, export_by_key, save_table_by_key
from presstally.sinks.outputs import Outputs
from presstally.sources import office
from presstally.sources.files import Deliveries
from presstally.storage import frees_scratch, materialize

ACCOUNT_KEY = ("account_id",)
LINE_ORDER = ("file_path", "row_no")

# Maps each output to the column summed for its control total.
CONTROL_COLUMNS = {
    "print_sales": "amount",
    "convert_digital_sales": "usd",
    "prepare_catalog": "list_price",
    "enriched_column_profile": "non_null",
    "title_year_sales": "usd",
    "frontlist_report": "usd",
    "product_line_totals": "usd",
    "jumbo_report": "usd",
    "jumbo_profile": "non_null",
    "title_year_pivot": "total_usd",
    "sales_by_life_year": "usd",
    "public_domain_report": "total_usd",
    "products_by_total": "total_usd",
    "royaltied_report": "total_usd",
    "digital_title_totals": "net_units",
    "top_digital_titles": "usd",
    "author_royalties": "royalty_due",
    "revenue_dashboard": "ytd_usd",
}


@frees_scratch
def run_publisher_reports(
    deliveries: Deliveries, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Write each account's tables, exports and statements using only that account's files.

    Tables and exports have an `account_id=N` partition for each account with rows. Returns
    `row_count` and `control_total` per account and output, including empty outputs. Rejected and
    skipped files are recorded with a reason. Existing outputs are overwritten.
    """
    with Publisher(outputs) as loader:
        load_futures = loading.start_loads(deliveries, loader, also_read=[office.RATES])
        rates = loading.load_office_files(
            deliveries.office_files, office.RATES, outputs
        )
        fx_rates = outputs.save_table("account_fx_rates", build_account_rates(rates))
        account_dfs = [
            files.select(*ACCOUNT_KEY) for files in vars(deliveries).values()
        ]
        accounts = materialize(union_reports(*account_dfs).distinct())
    data = SalesData(*[future.result() for future in load_futures], fx_rates)

    with Publisher(outputs) as publisher:
        run = _PipelineRun(publisher, settings, accounts)
        run.prepare(data)
    account_outputs = accounts.withColumn(
        "output", F.explode(F.lit(list(CONTROL_COLUMNS)))
    )
    control_totals = materialize(
        union_reports(account_outputs, *run.controls)
        .groupBy(*ACCOUNT_KEY, "output")
        .agg(
            total("row_count").alias("row_count"),
            total("control").alias("control_total"),
        )
    )
    # Partitioned writes run last: the row counts show which outputs have a skewed account to split.
    top_shares = _largest_account_shares(control_totals)
    with Publisher(outputs) as publisher:
        for output_name, write in run.writes:
            publisher.start(partial(write, top_share=top_shares.get(output_name, 0)))
    return control_totals


def _largest_account_shares(control_totals: DataFrame) -> dict[str, float]:
    """Return the largest account's fraction of the rows in each non-empty output."""
    share = safe_divide(F.max("row_count"), F.sum("row_count"))
    return dict(
        control_totals.filter("row_count > 0").groupBy("output").agg(share).collect()
    )


class _PipelineRun:
    """Computes the outputs and writes the royalty statements.

    Attributes:
        controls: One DataFrame per output, with a count and a control value for each row.
        writes: Deferred table and export writes, each paired with its `CONTROL_COLUMNS` key.
    """

    def __init__(self, publisher: Publisher, settings: Settings, accounts: DataFrame):
        self._start = publisher.start
        self._outputs = publisher.outputs
        self._settings = settings
        self._accounts = accounts
        self.controls: list[DataFrame] = []
        self.writes: list[tuple[str, Callable]] = []

    def prepare(self, data: SalesData) -> None:
        settings = self._settings
        catalog = prepare_catalog(data.title_catalog, settings.as_of, ACCOUNT_KEY)
        if settings.dedupe_catalog:
            catalog = dedupe_catalog(catalog, ACCOUNT_KEY)
        converted_future = self._start(self._store_sales, data)
        self._table("print_sales", data.print_sales, LINE_ORDER, "print_sales")
        self._control("print_sales", data.print_sales)
        catalog = self._report("prepare_catalog", catalog)
        sales = titles.print_in_dollars(data.print_sales, settings.spot_rates)
        profile = enriched_profile(sales, catalog, self._accounts)
        self._start(self._report, "enriched_column_profile", profile)

        sales_agg = materialize(
            titles.aggregate_sales(sales, [*ACCOUNT_KEY, *titles.SALES_KEYS])
        )
        self._start(self._products, sales_agg, catalog)
        frontlist_future = self._start(self._title_years, sales_agg, catalog)
        life_years_future = self._start(self._pivots, sales_agg, catalog)
        self._start(
            self._statements, sales, converted_future.result(), catalog, data.authors
        )

        channels = (
            life_years_future.result(),
            converted_future.result(),
            data.direct_sales,
        )
        ytd = dashboard.ytd_revenue(
            *channels, settings.as_of, settings.print_year, ACCOUNT_KEY
        )
        summary = titles.frontlist_summary(frontlist_future.result(), ACCOUNT_KEY)
        # Ensure that accounts with no sales still get a dashboard row.
        summary = union_reports(summary, self._accounts)
        metrics = dashboard.revenue_dashboard(ytd, summary, settings, ACCOUNT_KEY)
        self._report("revenue_dashboard", metrics)

    def _store_sales(self, data: SalesData) -> DataFrame:
        strict = self._settings.strict_rates
        converted = digital.convert_digital_to_usd(
            data.digital_sales, data.fx_rates, strict, ACCOUNT_KEY
        )
        # Materialize so reports read a few large files instead of many small per-account files.
        converted = materialize(converted)
        self._table(
            "converted_digital_sales", converted, LINE_ORDER, "convert_digital_sales"
        )
        self._control("convert_digital_sales", converted)
        totals = self._report(
            "digital_title_totals", digital.digital_title_totals(converted, ACCOUNT_KEY)
        )
        self._start(
            self._report,
            "top_digital_titles",
            digital.rank_titles(totals, per=ACCOUNT_KEY),
        )
        return converted

    def _title_years(self, sales: DataFrame, catalog: DataFrame) -> DataFrame:
        yearly_sales = self._report(
            "title_year_sales",
            titles.title_year_sales(sales, catalog, per=ACCOUNT_KEY, is_summed=True),
        )
        self._start(
            self._report,
            "product_line_totals",
            titles.product_line_totals(yearly_sales, ACCOUNT_KEY),
        )
        jumbo = self._report(
            "jumbo_report", titles.jumbo_report(yearly_sales, per=ACCOUNT_KEY)
        )
        self._start(
            self._report, "jumbo_profile", column_profile(jumbo, self._accounts)
        )
        new_titles = titles.filter_frontlist(yearly_sales)
        frontlist = materialize(titles.frontlist_report(new_titles, per=ACCOUNT_KEY))
        self._export(
            "frontlist_report",
            frontlist.select(*ACCOUNT_KEY, *titles.FRONTLIST_COLUMNS),
        )
        return frontlist

    def _pivots(self, sales: DataFrame, catalog: DataFrame) -> DataFrame:
        revenue = pivots.compute_title_revenue(sales, catalog, ACCOUNT_KEY)
        life_years = self._report(
            "sales_by_life_year", pivots.align_life_years(revenue, ACCOUNT_KEY)
        )
        pivot = pivots.title_year_pivot(life_years, self._settings.years, ACCOUNT_KEY)
        self._start(self._report, "title_year_pivot", pivot)
        return life_years

    def _products(self, sales: DataFrame, catalog: DataFrame) -> None:
        years = self._settings.years
        performance = materialize(
            products.compute_product_performance(sales, catalog, years, per=ACCOUNT_KEY)
        )
        for table in ("public_domain", "royaltied"):
            self._table(table, performance, ["row_ord"], f"{table}_report")
        for name in ("public_domain_report", "products_by_total"):
            self._export(
                name, products.public_domain_report(performance, per=ACCOUNT_KEY)
            )
        self._export(
            "royaltied_report", products.royaltied_report(performance, per=ACCOUNT_KEY)
        )

    def _statements(self, *sources: DataFrame) -> None:
        index = issue_statements(*sources, self._outputs, self._settings, ACCOUNT_KEY)
        amounts_due = index.select(
            *ACCOUNT_KEY, "author_id", "full_name", *royalties.AMOUNT_COLUMNS
        )
        self._export("author_royalties", amounts_due)

    def _table(
        self, name: str, df: DataFrame, order: SortOrder, output_name: str
    ) -> None:
        write = partial(save_table_by_key, self._outputs, name, df, *ACCOUNT_KEY, order)
        self.writes.append((output_name, write))

    def _report(self, name: str, df: DataFrame) -> DataFrame:
        df = materialize(df)
        self._export(name, df)
        return df

    def _export(self, name: str, df: DataFrame) -> None:
        order = sort_keys(name)
        excluded_cols = EXPORT_EXCLUDED_COLUMNS.get(name, ())
        write = partial(
            export_by_key, self._outputs, name, df, *ACCOUNT_KEY, order, excluded_cols
        )
        self.writes.append((name, write))
        self._control(name, df)

    def _control(self, name: str, df: DataFrame) -> None:
        control_expr = f"CAST({CONTROL_COLUMNS[name]} AS decimal(38,4)) AS control"
        self.controls.append(
            df.selectExpr(
                *ACCOUNT_KEY, f"'{name}' AS output", "1 AS row_count", control_expr
            )
        )
