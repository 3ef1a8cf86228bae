import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from presstally.jobs import merges, rates
from presstally.sinks.outputs import Outputs
from tests import files
from tests.files import make_deliveries_df, make_print_report, make_store_workbook
from tests.helpers import table, collect_tuples, values


def group_rows(rows, *keys) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def sum_column(rows, column):
    return sum(row[column] or 0 for row in rows)


def make_report_with_amounts(*amounts) -> bytes:
    return make_print_report(
        "isbn_13|YTD_pub_comp", *[f"1|{amount}" for amount in amounts], "|0"
    )


def test_catalog_upsert_appends_new_entry_with_all_columns(spark, outputs):
    stored_df = table(
        spark, "title_catalog", dict(row_ord=40, isbn_13=1), dict(isbn_13=1), {}
    )
    content = b"isbn_13,title,ASIN,royaltied\n1,New,B1,FALSE\n1,Second,,\n2,,B2,FALSE\n,Nameless,,"
    merges.upsert_catalog(
        stored_df, make_deliveries_df(spark, {"titles.csv": content}), outputs
    )
    merged_df = spark.table("presstally.merged_title_catalog").orderBy("row_ord")
    assert collect_tuples(merged_df, "isbn_13", "title", "asin", "royaltied") == [
        (1, "New", None, "TRUE"),
        (None, "Alpha", None, "TRUE"),
        (1, "New", None, "TRUE"),
        (2, None, "B2", "FALSE"),
    ]


def test_incoming_workbook_replaces_newer_stored_workbook_with_same_path(
    spark, outputs
):
    sale = dict(
        file_path="a.xlsx", received_at=datetime(2030, 1, 1), net_units_sold=100
    )
    stored_df = table(spark, "digital_sales", sale, sale, dict(report_month="Mar."))
    contents = {"a.xlsx": make_store_workbook("March 2020", 7), "b.xlsx": b""}
    result_df = merges.merge_workbooks(
        stored_df, make_deliveries_df(spark, contents), outputs
    )
    assert collect_tuples(result_df) == [
        (1, date(2020, 3, 1), "a.xlsx", "replaced", 1, 7)
    ]
    assert values(spark.table("presstally.merged_digital_sales"), "net_units_sold") == [
        7
    ]
    assert values(spark.table("presstally.undated_digital_sales"), "report_month") == [
        "Mar."
    ]
    assert values(spark.table("presstally.rejected_workbooks"), "file_path") == [
        "b.xlsx"
    ]


def test_incremental_merge_rewrites_only_affected_year_partitions(spark, outputs):
    stored_df = table(
        spark, "print_sales", dict(file_path="2019.xls"), dict(file_path="x.xls")
    )
    merges.merge_print_reports(
        stored_df,
        make_deliveries_df(spark, {"2020.xls": make_report_with_amounts(1)}),
        outputs,
    )
    partition_dir = Path(outputs.table_path("merged_print_sales"), "sale_year=2019")
    original_files = set(partition_dir.iterdir())
    second_batch_df = make_deliveries_df(
        spark,
        {
            "2020UK.xls": make_report_with_amounts(2),
            "y.xls": make_report_with_amounts(3),
            "2019.xls": b"",
        },
    )
    merges.merge_print_reports(stored_df, second_batch_df, outputs)
    assert sorted(values(spark.table("presstally.merged_print_sales"), "amount")) == [
        1,
        2,
        3,
        10,
        10,
    ]
    assert set(partition_dir.iterdir()) == original_files


@pytest.mark.parametrize("next_path", ["2020UK.xls", "2018.xls"])
def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, outputs, monkeypatch, next_path
):
    stored_df = table(spark, "print_sales", dict(file_path="2020.xls"))

    def merge(path: str, amount: int):
        merges.merge_print_reports(
            stored_df,
            make_deliveries_df(spark, {path: make_report_with_amounts(amount)}),
            outputs,
        )

    def delete_partition_and_fail(self, name, *_):
        shutil.rmtree(Path(self.table_path(name), "sale_year=2020"))
        raise InterruptedError

    merge("2020GC.xls", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Outputs, "replace_partitions", delete_partition_and_fail)
        merge("2020UK.xls", 2)
    merge(next_path, 2)
    expected = {"2020.xls": 10, "2020GC.xls": 1, "2020UK.xls": 2, next_path: 2}
    merged_rows = collect_tuples(
        spark.table("presstally.merged_print_sales"), "file_path", "amount"
    )
    assert sorted(merged_rows) == sorted(expected.items())


def test_corrected_quote_does_not_overwrite_stored_fx_rate(spark, outputs):
    march, april = date(2020, 3, 1), date(2020, 4, 1)
    stored_df = table(spark, "fx_rates", dict(rate_month=march, gbp=1.3))
    for rate, sources in ((1.1, ["stored", "quote"]), (9.9, ["stored", "stored"])):
        quotes_df = table(
            spark,
            "fx_quotes",
            dict(quote_date=date(2020, 2, 28), currency="GBP", usd_rate=rate),
        )
        updated_df = rates.update_fx_table(stored_df, quotes_df, march, april, outputs)
        assert (
            values(
                updated_df.filter("currency = 'GBP'").orderBy("rate_month"), "source"
            )
            == sources
        )
        wide_rows = collect_tuples(
            spark.table("presstally.updated_fx_rates"), "rate_month", "gbp", "eur"
        )
        assert sorted(wide_rows) == [(march, 1.3, None), (april, 1.1, None)]


def test_rejected_file_stays_quarantined_until_valid_redelivery(spark, outputs):
    valid_contents = {
        "xlsx": make_store_workbook("March 2020", 7),
        "xls": make_report_with_amounts(1),
        "csv": b"isbn_13\n1",
    }
    for extension, merge, stored_table, quarantine_table in (
        ("xlsx", merges.merge_workbooks, "digital_sales", "rejected_workbooks"),
        ("xls", merges.merge_print_reports, "print_sales", "rejected_print_reports"),
        ("csv", merges.upsert_catalog, "title_catalog", "catalog_rows_without_isbn"),
    ):
        # Synthetic content: invalid as a workbook or report, and missing ISBNs as a catalog.
        invalid_content = b"title\nNameless"
        for delivery in (
            {"a": invalid_content, "b": invalid_content},
            {"b": valid_contents[extension], "c": invalid_content},
        ):
            contents = {
                f"{name}.{extension}": content for name, content in delivery.items()
            }
            merge(
                table(spark, stored_table, {}),
                make_deliveries_df(spark, contents),
                outputs,
            )
        quarantined_paths = sorted(
            values(spark.table(f"presstally.{quarantine_table}"), "file_path")
        )
        assert quarantined_paths == [f"a.{extension}", f"c.{extension}"]
