"""Worked-example tests on four books and eleven sales records, with hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from presstally.operators.reshape import literal_rows
from presstally.plans import catalog, currency, dashboard, pivots, products, titles
from presstally.queries import digital, revenue, royalties
from presstally.queries import titles as title_queries
from presstally.queries.inputs import Inputs
from presstally.settings import Settings
from tests.helpers import table, collect_tuples, values, write_tables

EXAMPLE_SETTINGS = Settings(
    date(2020, 12, 1), statement_year=2020, spot_rates={"GBP": 1.25}, first_year=2019
)


def rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        title_catalog=rows(
            "isbn_13 asin product_id title product_line pub_date royaltied public_domain"
            " author_id list_price",
            (
                1,
                "B1",
                "P1",
                "Alpha",
                "History",
                date(2018, 12, 1),
                "TRUE",
                "FALSE",
                1,
                20,
            ),
            (
                2,
                "B2",
                "P2",
                "Beta",
                "History",
                date(2020, 6, 1),
                "FALSE",
                "TRUE",
                2,
                99,
            ),
            (
                3,
                None,
                "P3",
                "Gamma",
                "Science",
                date(2020, 3, 1),
                "FALSE",
                "TRUE",
                None,
                15,
            ),
            (4, "B1", "P4", "Delta", "Science", date(2019, 12, 1), "TRUE", None, 3, 10),
        ),
        print_sales=rows(
            "report_year isbn_13 title author page_count currency net_quantity amount",
            ("2019", 1, "Alpha", "A", 200, "USD", 10, 100),
            ("2020", 1, "Alpha", "A", 200, "USD", 15, 150),
            ("2020", 1, "Alpha", "A", 200, "GBP", 4, 40),
            ("2020", 2, "Beta", "B", 300, "AUD", None, 60),
            ("2020", 3, "Gamma", "C", 900, "USD", 9, 90),
            ("2020", 9, "Orphan", "D", 100, "USD", 5, 45),
        ),
        digital_sales=rows(
            "currency amount units_sold units_refunded net_units_sold",
            ("GBP", 10, 5, 1, 4),
            ("JPY", 1000, 3, 0, 3),
            ("XXX", 7, 1, 0, 1),
        ),
        direct_sales=rows(
            "sale_date usd_revenue", (date(2019, 5, 5), 11), (date(2020, 5, 5), 30)
        ),
        authors=rows("author_id full_name", (1, "One"), (2, "Two"), (3, "Three")),
        fx_rates=rows("rate_month gbp jpy", (date(2020, 3, 1), 1.2866, 0.009197)),
    )


@pytest.fixture
def inputs(spark, example) -> Inputs:
    return Inputs(spark, example, EXAMPLE_SETTINGS)


def test_months_in_print_and_usd_conversion(inputs):
    assert values(inputs.catalog, "months_in_print") == [24.02, 6.01, 9.04, 12.02]
    assert values(inputs.sales, "usd") == [100, 150, 50, 60, 90, 45]
    assert values(inputs.converted, "usd") == [12.87, 9.20, 0]


def test_converts_all_currencies_with_spot_rates(inputs):
    converted_df = currency.convert_at_spot(
        inputs["print_sales"], {"GBP": 2, "AUD": 0.5}
    )
    assert values(converted_df, "usd") == [100, 150, 80, 30, 90, 45]


def test_strict_conversion_raises_only_for_known_currency_with_missing_rate(
    spark, inputs
):
    def convert_strict(*currency_codes):
        sales_df = table(
            spark,
            "digital_sales",
            *[dict(currency=c, report_month="May") for c in currency_codes],
        )
        return values(
            currency.convert_at_monthly_rate(sales_df, inputs["fx_rates"], strict=True),
            "usd",
        )

    assert convert_strict("USD", "XXX") == [10, 0]
    with pytest.raises(SparkRuntimeException, match="No GBP rate for May 2020"):
        convert_strict("GBP")


def test_catalog_joins(inputs):
    enriched_df = catalog.enrich_with_catalog(inputs.sales, inputs.catalog)
    title_pairs = collect_tuples(enriched_df, "title", "catalog_title")
    assert len(title_pairs) == 7 and {("Orphan", None), (None, "Delta")} < set(
        title_pairs
    )
    attributed_df = catalog.attribute_authors(inputs["digital_sales"], inputs.catalog)
    assert values(attributed_df, "author_id") == [1, 1, 1]


def test_title_year_sales_and_product_line_totals(inputs):
    assert sorted(
        collect_tuples(inputs.title_years, "title", "report_year", *titles.MEASURES)
    ) == [
        ("Alpha", "2019", 10, 100, 4.16),
        ("Alpha", "2020", 19, 200, 8.33),
        ("Beta", "2020", 0, 60, 9.98),
    ]
    assert collect_tuples(titles.product_line_totals(inputs.title_years)) == [
        ("History", 29, 360, 22.47)
    ]


def test_grouping_by_fewer_keys_or_keeping_null_keys_retains_more_titles(inputs):
    def get_reported_titles(**options):
        return set(
            values(
                titles.title_year_sales(inputs.sales, inputs.catalog, **options),
                "title",
            )
        )

    assert get_reported_titles(keys=titles.SUMMARY_KEYS) == {"Alpha", "Beta", "Gamma"}
    assert get_reported_titles(keep_null_keys=True) == {
        "Alpha",
        "Beta",
        "Gamma",
        "Orphan",
    }


def test_duplicate_isbn_double_counts_sales_unless_catalog_is_deduplicated(
    spark, inputs
):
    raw_catalog_df = table(
        spark, "title_catalog", dict(isbn_13=1), dict(isbn_13=1), {}, {}
    )
    duplicated_df = catalog.prepare_catalog(raw_catalog_df, EXAMPLE_SETTINGS.as_of)
    deduped_df = catalog.dedupe_catalog(duplicated_df)
    assert sorted(values(deduped_df, "row_ord")) == [1, 3, 4]
    assert (
        sum(values(titles.title_year_sales(inputs.sales, duplicated_df), "usd")) == 600
    )
    assert sum(values(titles.title_year_sales(inputs.sales, deduped_df), "usd")) == 300


def test_title_year_pivot_and_life_year_crosstab(inputs):
    revenue_df = pivots.compute_title_revenue(inputs.sales, inputs.catalog)
    detail_df, totals_df = pivots.split_pivot_margins(
        pivots.title_year_pivot(revenue_df, EXAMPLE_SETTINGS.years)
    )
    assert collect_tuples(totals_df) == [(None, 100, 395, None, 495)]
    assert sorted(collect_tuples(detail_df)) == [
        ("Alpha", 100, 200, None, 300),
        ("Beta", None, 60, None, 60),
        ("Gamma", None, 90, None, 90),
        ("Orphan", None, 45, None, 45),
    ]
    assert sorted(
        collect_tuples(pivots.life_year_crosstab(pivots.align_life_years(revenue_df)))
    ) == [
        ("Alpha", 100, 200, 300),
        ("Beta", 60, None, 60),
        ("Gamma", 90, None, 90),
        ("Orphan", 45, None, 45),
    ]


def test_product_reports_filter_by_flag_only_when_requested(inputs):
    performance_df = products.compute_product_performance(
        inputs.sales, inputs.catalog, EXAMPLE_SETTINGS.years
    )
    report_df = products.public_domain_report(performance_df)
    assert sorted(collect_tuples(report_df, "title", "total_usd", "monthly_avg")) == [
        ("Alpha", 300, 12.49),
        ("Beta", 60, 9.98),
        ("Gamma", 90, 9.96),
    ]
    flagged_df = products.public_domain_report(performance_df, only_flagged=True)
    assert sorted(values(flagged_df, "title")) == ["Beta", "Gamma"]
    assert values(
        products.royaltied_report(performance_df, only_flagged=True), "title"
    ) == ["Alpha"]


def test_frontlist_and_jumbo_reports(spark, example, inputs):
    summary_df = title_queries.frontlist_summary(
        spark, example, settings=EXAMPLE_SETTINGS
    )
    assert collect_tuples(summary_df) == [(1, 9.98, 60, 60, 0, None)]
    assert values(titles.jumbo_report(inputs.title_years), "title") == ["Beta"]
    profile_df = title_queries.jumbo_column_profile(
        spark, example, settings=EXAMPLE_SETTINGS
    )
    columns = ("title", "label", *titles.MEASURES)
    assert collect_tuples(profile_df, "column_name", "row_count", "non_null") == [
        (c, 1, 1) for c in columns
    ]


@pytest.mark.parametrize(("exact", "bounds"), [(True, (12, 808)), (False, (10, 1000))])
def test_trimmed_mean_excludes_revenue_outliers(spark, exact, bounds):
    records = zip([10, 20, 30, 40, 1000], [1, 2, 3, 4, 100])
    report_df = titles.frontlist_report(
        literal_rows(spark, records, "usd int, monthly_avg int"), exact
    )
    assert collect_tuples(titles.frontlist_summary(report_df)) == [
        (5, 110, *bounds, 3, 3)
    ]


def test_royalties_require_both_channels_unless_set_to_any(spark, example):
    def collect_royalties(**overrides):
        return sorted(
            collect_tuples(
                royalties.author_royalties(
                    spark, example, settings=replace(EXAMPLE_SETTINGS, **overrides)
                )
            )
        )

    both_channels_row = (1, "One", 200, 22.07, 222.07, 66.62)
    assert collect_royalties() == [both_channels_row]
    assert collect_royalties(require_channels="any") == [
        both_channels_row,
        (2, "Two", 60, 0, 60, 18),
    ]
    assert collect_royalties(
        require_channels="any", statement_year=2019, royalty_rate=0.5
    ) == [(1, "One", 100, 0, 100, 50)]


def test_dashboards(spark, example):
    assert collect_tuples(digital.digital_dashboard(spark, example)) == [
        (22.07, "$22", 1, 1, 8)
    ]
    metrics = revenue.revenue_dashboard(
        spark, example, settings=EXAMPLE_SETTINGS
    ).first()
    assert metrics[:8] == pytest.approx(
        (10_000, 40.59, 9959.41, 395, 22.07, 30, 447.07, 487.11), abs=0.005
    )
    assert metrics[8:] == (1, 8, 1, 9.98, None, None)
    formatted = values(
        revenue.dashboard_text(spark, example, settings=EXAMPLE_SETTINGS), "value"
    )
    assert formatted == [
        *"$10,000 $41 $9,959 $395 $22 $30 $447 $487 1 8 1 $9.98".split(),
        None,
        None,
    ]


def test_january_first_has_null_run_rate_and_latest_mode_uses_prior_year(
    spark, example, inputs
):
    new_year_settings = replace(EXAMPLE_SETTINGS, as_of=date(2021, 1, 1))
    metrics_df = revenue.revenue_dashboard(spark, example, settings=new_year_settings)
    assert collect_tuples(metrics_df, "print_ytd_usd", "mrr_usd", "gap_usd") == [
        (0, None, None)
    ]
    revenue_df = pivots.compute_title_revenue(inputs.sales, inputs.catalog)
    assert collect_tuples(
        dashboard.print_ytd(revenue_df, new_year_settings.as_of, "latest")
    ) == [(395,)]
