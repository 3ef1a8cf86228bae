"""Tests for per-publisher report runs and the refresh from new deliveries."""

from datetime import date
from pathlib import Path

import pytest

from presstally.queries import catalog_sql, digital_sql, runs, runs_sql
from tests import files
from tests.helpers import (
    assert_same_rows,
    read_export,
    run_sql,
    read_stored_rows,
    collect_tuples,
    write_tables,
)


def expected_control_totals(
    folder: Path, deliveries: dict[str, list[dict]]
) -> list[dict]:
    """Compute the 18 control totals for one publisher's files using plain Python and SQL."""
    raw_dir = write_tables(folder / "files", **deliveries)
    rates = {}
    for file in deliveries["office_files"]:
        if file["kind"] == "rates":
            (_, *currency_codes), *records = files.parse_csv_records(file["content"])
            for month, *cells in filter(None, records):
                row = {
                    code.lower(): float(cell)
                    for code, cell in zip(currency_codes, cells)
                    if cell
                }
                rates.setdefault(month, row | dict(rate_month=files.day(month)))
    loaded_dir = write_tables(
        folder / "loaded",
        print_sales=files.expected_print_lines(raw_dir),
        digital_sales=files.expected_store_lines(raw_dir),
        direct_sales=files.stored_office_rows(raw_dir, "direct"),
        title_catalog=files.stored_office_rows(raw_dir, "catalog", ".xlsx"),
        authors=files.stored_office_rows(raw_dir, "authors"),
        fx_rates=rates.values(),
    )
    totals_subquery = f"({runs_sql.RUN_ALL_REPORTS})"
    sql = f"""FROM {totals_subquery}
        UNION ALL SELECT 'products_by_total', row_count, control_total FROM {totals_subquery}
            WHERE output = 'public_domain_report'
        UNION ALL SELECT 'jumbo_profile', 5, 5 * row_count FROM {totals_subquery}
            WHERE output = 'jumbo_report'
        UNION ALL SELECT 'digital_title_totals', count(*), coalesce(sum(net_units), 0)
            FROM ({digital_sql.DIGITAL_TITLE_TOTALS})
        UNION ALL SELECT 'enriched_column_profile', count(*), sum(non_null)
            FROM ({catalog_sql.ENRICHED_COLUMN_PROFILE})"""
    return run_sql(loaded_dir, sql).to_pylist()


def test_per_publisher_results_match_isolated_runs(spark, sample, tmp_path, outputs):
    def copy_account_files(
        source_id: int, target_id: int, *excluded: str
    ) -> dict[str, list[dict]]:
        return {
            name: [
                file
                | dict(
                    account_id=target_id, file_path=f"{target_id}/{file['file_path']}"
                )
                for file in read_stored_rows(sample, name)
                if file["account_id"] == source_id
                and file.get("kind", name) not in excluded
            ]
            for name in files.FILE_TABLES
        }

    # Accounts 3 to 5 share all ISBNs, ASINs and authors with account 1, but lack some of its files.
    accounts = {
        1: copy_account_files(1, 1),
        2: copy_account_files(2, 2),
        3: copy_account_files(1, 3, "rates"),
        4: copy_account_files(1, 4, "catalog", "royalty_workbooks"),
        5: copy_account_files(
            1, 5, "catalog", "direct", "print_report_files", "royalty_workbooks"
        ),
    }
    combined_tables = {
        name: sum((tables[name] for tables in accounts.values()), [])
        for name in files.FILE_TABLES
    }
    data_dir = write_tables(tmp_path / "in", **combined_tables)
    expected = [
        row | dict(account_id=account_id)
        for account_id, tables in accounts.items()
        for row in expected_control_totals(tmp_path / str(account_id), tables)
    ]
    assert len(expected) == 5 * 18
    assert_same_rows(
        runs.run_publisher_reports(spark, data_dir, outputs=outputs), expected
    )

    counts = {
        row["output"]: row["row_count"] for row in expected if row["account_id"] == 3
    }
    product_rows = read_export(outputs.root, "products_by_total/account_id=3")
    totals = [float(row["total_usd"]) for row in product_rows]
    assert len(totals) == counts["products_by_total"] > 1 and totals == sorted(
        totals, reverse=True
    )
    statements = list(Path(outputs.root).glob("statements/2020/texts/account_id=3/*"))
    assert len(statements) == counts["author_royalties"] > 0
    partition_df = spark.read.parquet(
        outputs.table_path("converted_digital_sales") + "/account_id=3"
    )
    assert partition_df.count() == counts["convert_digital_sales"]


def test_refresh_reissues_only_changed_statements(spark, tmp_path, outputs):
    # Author 1 is unchanged, 2 gains an FX rate, 3 loses their print sale, and 4 is assigned the
    # first of two new catalog entries for the same ASIN.
    catalog_csv = b"isbn_13,ASIN,royaltied_author_id\n9,B4,4\n8,B4,1"
    report = files.make_print_report("isbn_13|YTD_pub_comp", "9|90", "|90")
    data_dir = write_tables(
        tmp_path / "in",
        authors=[dict(author_id=n) for n in (1, 2, 3, 4)],
        title_catalog=[dict(isbn_13=n, asin=f"B{n}", author_id=n) for n in (1, 2, 3)],
        print_sales=[
            dict(isbn_13=1),
            dict(isbn_13=2),
            dict(isbn_13=3, file_path="2020UK.xls"),
        ],
        digital_sales=[
            dict(asin=f"B{n}", currency="EUR" if n == 2 else "USD")
            for n in (1, 2, 3, 4)
        ],
        fx_quotes=[dict(quote_date=date(2020, 2, 28), currency="EUR", usd_rate=1.1)],
        print_report_files=[dict(file_path="2020UK.xls", content=report)],
        office_files=[
            dict(file_path="titles.csv", kind="catalog", content=catalog_csv)
        ],
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(runs.run_delivery_refresh(spark, data_dir, outputs=outputs))
        ) == [
            (1, "unchanged", 2, 2, 6, 6, 0),
            (2, "reissued", 2, 2, 3, 6.3, pytest.approx(3.3)),
            (3, "withdrawn", 2, 0, 6, 0, -6),
            (4, "issued", 0, 2, 0, 30, 30),
        ]
        statement_files = Path(outputs.statements_path(2020)).glob("texts/*/*.txt")
        assert sorted(file.parent.name for file in statement_files) == ["2", "4"]
