"""Tests that run settings and input validation also apply to individual queries."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from presstally.queries import digital, products, royalties, runs
from presstally.queries.inputs import DEFAULT_SETTINGS
from presstally.sources.tables import MissingColumnsError, read_table
from tests.files import STORE_HEADER, make_print_report, xlsx
from tests.helpers import table, values, write_tables

DEDUPED = replace(DEFAULT_SETTINGS, dedupe_catalog=True)
STRICT = replace(DEFAULT_SETTINGS, strict_rates=True)


@pytest.fixture
def data(spark, tmp_path) -> str:
    """Write tables with a duplicate catalog entry and a digital sale in a month with no FX rate."""
    workbook = xlsx(
        [["Period", "May 2020"], STORE_HEADER, ["Alpha", "B1", 1, 0, 1, "GBP", 2]]
    )
    report = make_print_report("isbn_13|title|YTD_pub_comp", "1|Alpha|100", "||100")
    return write_tables(
        tmp_path / "in",
        authors=[dict(author_id=1)],
        title_catalog=[dict(isbn_13=1, asin="B1")] * 2,
        print_sales=[dict(amount=100)],
        digital_sales=[dict(amount=10), dict(currency="GBP")],
        print_report_files=[dict(file_path="2021.xls", content=report)],
        royalty_workbooks=[dict(file_path="a.xlsx", content=workbook)],
        office_files=[
            dict(file_path="titles.csv", kind="catalog", content=b"isbn_13\n1\n1")
        ],
    )


@pytest.mark.parametrize(
    ("query", "column", "doubled", "single"),
    [
        (royalties.author_royalties, "royalty_due", 63, 33),
        (products.print_year_totals, "total_usd", 200, 100),
        (runs.run_print_digital_review, "print_ytd_usd", 200, 100),
    ],
)
def test_dedupe_catalog_prevents_double_counting(
    spark, data, query, column, doubled, single
):
    assert values(query(spark, data), column) == [doubled]
    assert values(query(spark, data, settings=DEDUPED), column) == [single]


@pytest.mark.parametrize(
    "query",
    [royalties.author_royalties, digital.top_digital_titles, runs.run_digital_review],
)
def test_strict_rates_raises_on_missing_rate(spark, data, query):
    with pytest.raises(Exception, match="No GBP rate"):
        query(spark, data, settings=STRICT).collect()


def test_missing_column_raises_instead_of_returning_zero(spark, data):
    path = f"{data}/print_sales.parquet"
    pq.write_table(pq.read_table(path).drop_columns("amount"), path)
    with pytest.raises(MissingColumnsError, match="print_sales.amount"):
        royalties.author_royalties(spark, data)


def test_required_column_can_be_partition_column(spark, tmp_path):
    table(spark, "print_sales", {}).write.partitionBy("currency").parquet(
        f"{tmp_path}/print_sales.parquet"
    )
    assert values(read_table(spark, str(tmp_path), "print_sales"), "currency") == [
        "USD"
    ]
