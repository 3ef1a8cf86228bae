"""Small test cases that can be verified by hand, one per business rule."""

import math
from datetime import date, datetime

import pytest

from presstally.cli import available_queries
from tests.files import xlsx
from tests.helpers import collect_tuples, write_tables

SINGLE_BOOK_TABLES = dict(
    authors=[dict(author_id=1)], title_catalog=[dict(isbn_13=1, asin="B1")]
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns sorted rows."""

    def run_query(query_name: str, **tables) -> list[tuple]:
        result_df = available_queries()[query_name](
            spark, write_tables(tmp_path / "in", **tables)
        )
        return sorted(
            collect_tuples(result_df), key=lambda row: [(v is not None, v) for v in row]
        )

    return run_query


def make_yearly_sales(amounts: dict[int, float]) -> list[dict]:
    return [
        dict(report_year=str(year), amount=amount) for year, amount in amounts.items()
    ]


def test_loss_crossing_escalator_threshold_reverses_higher_rate(run):
    sales = make_yearly_sales({2018: 6_000, 2019: -2_000, 2020: 22_000})
    assert run("royalty_escalators", **SINGLE_BOOK_TABLES, print_sales=sales) == [
        (1, "2018", 6_000, 6_000, 1_800 + 50),
        (1, "2019", -2_000, 4_000, -600 - 50),
        (1, "2020", 22_000, 26_000, 6_600 + 1_050 + 50),
    ]


def test_balance_equal_to_minimum_payout_is_paid(run):
    sales = make_yearly_sales({2017: -10, 2018: 93.3, 2019: 0.04, 2020: 10})
    assert run("royalty_carry_forward", **SINGLE_BOOK_TABLES, print_sales=sales) == [
        (1, "2017", -3, 0, 0, -3),
        (1, "2018", 27.99, -3, 0, 24.99),
        (1, "2019", 0.01, 24.99, 25, 0),
        (1, "2020", 3, 0, 0, 3),
    ]


def test_report_received_on_february_first_is_late(run):
    on_time = dict(amount=10, received_at=datetime(2021, 1, 31, 23, 59, 59))
    late = dict(amount=20, received_at=datetime(2021, 2, 1))
    tables = dict(print_sales=[dict(amount=100)], digital_sales=[on_time, late])
    assert run("late_royalty_adjustments", **SINGLE_BOOK_TABLES, **tables) == [
        (1, 33, 39, 6)
    ]


def test_royalty_history_includes_single_channel_years(run):
    sales = [
        *make_yearly_sales({2019: -10}),
        dict(report_year="2020 (1)", currency="GBP", amount=80),
    ]
    assert run(
        "author_royalty_history",
        **SINGLE_BOOK_TABLES,
        print_sales=sales,
        digital_sales=[{}],
    ) == [
        (1, 2019, "print", -10, 0, -3),
        (1, 2020, "both", 100, 10, 33),
    ]


def test_digital_attribution_uses_first_matching_outcome(run):
    catalog = [
        dict(asin=asin, author_id=n)
        for asin, n in (("A", None), ("A", 1), ("B", 2), ("C", 1))
    ]
    sales = [
        dict(asin=asin, amount=2**n)
        for n, asin in enumerate([None, "a", "A", "B", "C"])
    ]
    tables = dict(
        authors=[dict(author_id=1)] * 2, title_catalog=catalog, digital_sales=sales
    )
    assert [row[1:] for row in run("unattributed_digital_revenue", **tables)] == [
        ("attributed", 1, 16),
        ("no_asin", 1, 1),
        ("no_author", 1, 4),
        ("not_rostered", 1, 8),
        ("uncatalogued", 1, 2),
    ]


def test_refund_spike_must_exceed_triple_the_prior_six_month_rate(run):
    def make_sales(asin: str, refunds: dict[str, int]) -> list[dict]:
        return [
            dict(asin=asin, report_month=month, units_sold=100, units_refunded=count)
            for month, count in refunds.items()
        ]

    spike = make_sales("A", {"January": 90, "February": 2, "August": 7})
    at_threshold = make_sales("B", {"February": 2, "August": 6})
    below_min_refunds = make_sales("C", {"February": 0, "August": 4})
    assert run(
        "refund_spikes", digital_sales=spike + at_threshold + below_min_refunds
    ) == [("A", date(2020, 8, 1), 100, 7, 100, 2)]


def test_cohort_includes_unsold_products_and_excludes_preorders(run):
    catalog = [dict(asin=asin, pub_date=date(2020, 3, 31)) for asin in ("B1", "B2")]
    units_by_month = {"February": 50, "March": 4, "May": 6}
    sales = [
        dict(report_month=month, net_units_sold=n)
        for month, n in units_by_month.items()
    ]
    curve = run("launch_cohort_curves", title_catalog=catalog, digital_sales=sales)
    assert curve[:3] == [
        (2020, 0, 2, 4, 4, 2),
        (2020, 1, 2, 0, 4, 2),
        (2020, 2, 2, 6, 10, 5),
    ]
    assert curve[-1] == (2020, 23, 2, 0, 10, 5)


def test_demand_index_compares_same_titles_across_months(run):
    monthly_units = [
        ("A", "March", 1),
        ("A", "April", 3),
        ("B", "March", 10),
        ("B", "April", 30),
    ]
    sales = [
        dict(asin=asin, report_month=month, units_sold=n)
        for asin, month, n in monthly_units
    ]
    assert run("same_title_demand_index", digital_sales=sales) == [
        (date(2020, 3, 1), 2, 11, pytest.approx(0.5)),
        (date(2020, 4, 1), 2, 33, pytest.approx(1.5)),
    ]


def test_decay_fit_recovers_annual_halving(run):
    units_by_year = {"2018": 999, "2019": 80, "2020": 40, "2021": 1}
    sales = [
        dict(report_year=year, net_quantity=n) for year, n in units_by_year.items()
    ]
    ((product_line, *fit),) = run(
        "sales_decay_fit", **SINGLE_BOOK_TABLES, print_sales=sales
    )
    assert product_line == "History" and fit == pytest.approx(
        [2, math.log(160), math.log(0.5), 0.5]
    )


def test_channel_shares_and_growth(run):
    direct_sales = [dict(sale_date=date(2020, 12, 31), usd_revenue=50)]
    tables = dict(
        print_sales=make_yearly_sales({2019: 100, 2020: 150}), direct_sales=direct_sales
    )
    assert run("channel_year_revenue", **tables) == [
        ("all", 2019, 1, 100, 1, None),
        ("all", 2020, 2, 200, 1, 2),
        ("direct", 2020, 1, 50, 0.25, None),
        ("print", 2019, 1, 100, 1, None),
        ("print", 2020, 1, 150, 0.75, 1.5),
    ]


def test_trailing_total_uses_twelve_month_window(run):
    direct_sales = [dict(sale_date=date(2021, 2, 28), usd_revenue=5)]
    trend = run("monthly_revenue_trend", digital_sales=[{}], direct_sales=direct_sales)
    by_month = {month: metrics for _, month, *metrics in trend}
    assert len(by_month) == 78 and by_month[date(2015, 11, 1)] == [0, 0, None]
    assert by_month[date(2020, 3, 1)] == [10, 0, 10]
    assert (by_month[date(2021, 2, 1)], by_month[date(2021, 3, 1)]) == (
        [0, 5, 15],
        [0, 0, 5],
    )


def test_constant_currency_requires_current_and_prior_year_rates(run):
    gbp_rates = {date(2019, 3, 1): 1.5, date(2020, 3, 1): 1.25, date(2020, 4, 1): 9.0}
    rates = [dict(rate_month=month, gbp=rate) for month, rate in gbp_rates.items()]
    sales = [dict(currency="GBP"), dict(currency="GBP", report_month="April"), {}]
    assert run("constant_currency_revenue", fx_rates=rates, digital_sales=sales) == [
        (2020, "GBP", 1, 10, 12.5, 15)
    ]


def test_direct_sales_count_toward_edition_revenue_but_not_royalties(run):
    catalog = [
        dict(isbn_13=12, asin="B1"),
        dict(isbn_13=12),
        dict(isbn_13=3, author_id=2),
    ]
    assert run(
        "edition_net_earnings",
        authors=[dict(author_id=1)] * 2,
        title_catalog=catalog,
        print_sales=[dict(isbn_13=n, amount=100) for n in (12, 3, None)],
        digital_sales=[dict(isbn="3"), dict(asin="unknown", isbn="1-2", amount=0.05)],
        direct_sales=[dict(isbn_13=12, usd_revenue=7)],
    ) == [
        (None, None, 100, 0, 0, 100, 0, 100),
        (1, "Alpha", 100, 10.05, 7, 117.05, 33.015, 84.035),
        (2, "Alpha", 0, 0, 0, 0, 0, 0),
        (3, "Alpha", 100, 0, 0, 100, 0, 100),
    ]


def test_price_elasticity_when_units_quadruple_at_half_price(run):
    observations = [
        ("B1", 8, 1),
        ("B1", 4, 4),
        ("B1", 2, 16),
        ("X", 1, 5),
        ("X", 2, 5),
        ("Y", 3, 1),
    ]
    sales = [
        dict(asin=asin, offer_price=price, units_sold=n)
        for asin, price, n in observations
    ]
    assert run("ebook_price_elasticity", **SINGLE_BOOK_TABLES, digital_sales=sales) == [
        (None, 1, 2, 0, None),
        ("History", 1, 3, pytest.approx(-2), pytest.approx(0, abs=1e-12)),
    ]


def test_pages_read_revenue_is_converted_per_row(run):
    page_rows = [
        ["B1", 10.9, "GBP", 0.01],
        ["B1", "N/A", "GBP", 0.01],
        [None, 5, "SEK", 9],
    ]
    pages_sheet = [[], ["ASIN", "Pages Read", "Currency", "Royalty"], *page_rows]
    workbooks = [
        dict(file_path=f"{n}.xlsx", content=xlsx([["Period", period]], pages_sheet))
        for n, period in enumerate(["March 2020", "March 2020", "Mar. 2020"])
    ]
    march = date(2020, 3, 1)
    tables = dict(
        royalty_workbooks=workbooks, fx_rates=[dict(rate_month=march, gbp=1.4)]
    )
    assert run("pages_read_revenue", **SINGLE_BOOK_TABLES, **tables) == [
        (1, march, None, None, 2, 10, 0),
        (1, march, "B1", 1, 4, 20, 0.04),
    ]
