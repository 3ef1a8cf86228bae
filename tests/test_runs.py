"""End-to-end tests for the jobs exposed through the CLI."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from presstally import cli
from presstally.jobs import rates
from presstally.jobs.publishing import Publisher
from presstally.queries import (
    currency_sql,
    digital_sql,
    products,
    products_sql,
    revenue,
    revenue_sql,
    royalties,
    royalties_sql,
    runs,
    runs_sql,
)
from presstally.sources.tables import MissingColumnsError
from tests import files
from tests.helpers import (
    assert_same_rows,
    configured,
    read_export,
    run_sql,
    read_stored_rows,
    write_tables,
)
from tests.plan_checks import get_physical_plan

COMMON_ARGS = ["--as-of", "2021-08-01", "--spot-rate", "GBP=1.25"]
TABLES = {
    "print_sales": "print_sales",
    "convert_digital_sales": "converted_digital_sales",
    "public_domain_report": "public_domain",
    "royaltied_report": "royaltied",
}


@pytest.fixture(scope="module")
def inbox(sample, tmp_path_factory) -> str:
    return files.unpack_deliveries(sample, tmp_path_factory.mktemp("inbox"))


@pytest.fixture(scope="module")
def loaded(spark, sample, tmp_path_factory) -> str:
    """Load the sample files into reference tables using plain Python."""
    return write_tables(
        tmp_path_factory.mktemp("loaded"),
        print_sales=files.expected_print_lines(sample),
        digital_sales=files.expected_store_lines(sample),
        direct_sales=files.stored_office_rows(sample, "direct"),
        title_catalog=files.stored_office_rows(sample, "catalog", ".xlsx"),
        authors=files.stored_office_rows(sample, "authors"),
        fx_rates=read_stored_rows(sample, "fx_rates"),
    )


@pytest.fixture(scope="module")
def loaded_for_review(spark, sample, tmp_path_factory) -> str:
    """Like `loaded`, but with e-books and CSV catalogs; keys that reviews ignore are constant."""
    return write_tables(
        tmp_path_factory.mktemp("review"),
        print_sales=[
            line | dict(page_count=1) for line in files.expected_print_lines(sample)
        ],
        digital_sales=[
            line
            for line in files.expected_store_lines(sample)
            if line["sheet"] == "e-books"
        ],
        title_catalog=[
            row | dict(author_id=1, list_price=1)
            for row in files.stored_office_rows(sample, "catalog", ".csv")
        ],
        fx_rates=read_stored_rows(sample, "fx_rates"),
    )


def is_descending(rows: list[dict], column: str) -> bool:
    values = [
        float("-inf" if row[column] in ("", None) else row[column]) for row in rows
    ]
    return len(values) > 1 and values == sorted(values, reverse=True)


def assert_complete_outputs(spark, output_root: str, data_dir: str) -> None:
    counts = {
        row["output"]: row["row_count"]
        for row in run_sql(data_dir, runs_sql.RUN_ALL_REPORTS).to_pylist()
    }
    for output, table in TABLES.items():
        assert spark.table(f"presstally.{table}").count() == counts[output]
    for output in counts.keys() - {"print_sales", "convert_digital_sales"}:
        assert len(read_export(output_root, output)) == counts[output]
    statements = Path(output_root).glob("statements/2020/texts/*/part-000001.txt")
    assert len(list(statements)) == counts["author_royalties"]
    assert is_descending(read_export(output_root, "products_by_total"), "total_usd")
    assert is_descending(read_export(output_root, "digital_title_totals"), "net_units")
    assert len(read_export(output_root, "enriched_column_profile")) == 16
    assert len(read_export(output_root, "jumbo_profile")) == 5

    for report in (
        "frontlist_report",
        "product_line_totals",
        "public_domain_report",
        "royaltied_report",
        "jumbo_report",
    ):
        assert is_descending(read_export(output_root, report), "monthly_avg")
    assert is_descending(read_export(output_root, "life_year_crosstab"), "total_usd")
    pivot = read_export(output_root, "title_year_pivot")
    sort_keys = [
        ("is_total", "descending"),
        ("total_usd", "descending"),
        ("title", "ascending"),
    ]
    titles = (
        run_sql(data_dir, products_sql.TITLE_YEAR_PIVOT)
        .sort_by(sort_keys)["title"]
        .to_pylist()
    )
    assert [
        row["title"] or None for row in pivot
    ] == titles and "total_usd" not in pivot[0]


def test_rerun_overwrites_all_previous_outputs(spark, sample, data_root, outputs):
    small_sample = str(data_root / "sf0.001")
    for data_dir in (sample, small_sample):
        cli.main(
            ["reports", "--tables", data_dir, "--output", outputs.root, *COMMON_ARGS],
            spark,
        )
        assert_complete_outputs(spark, outputs.root, data_dir)


@pytest.mark.parametrize(
    "job", [runs.run_all_reports, royalties.write_royalty_statements]
)
def test_job_scans_each_sales_table_at_most_twice(spark, sample, monkeypatch, job):
    plans = []

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "collect", with_plan_capture(DataFrame.collect))
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with configured(spark, no_broadcast_conf):
        job(spark, sample)
    for table in ("print_sales", "digital_sales"):
        assert 1 <= "".join(plans).count(f"{sample}/{table}.parquet") <= 2


def test_missing_column_fails_before_writing_outputs(spark, tmp_path, outputs):
    data_dir = write_tables(tmp_path / "in")
    path = f"{data_dir}/direct_sales.parquet"
    pq.write_table(pq.read_table(path).drop_columns("usd_revenue"), path)
    with pytest.raises(MissingColumnsError, match="direct_sales.usd_revenue"):
        runs.run_all_reports(spark, data_dir, outputs=outputs)
    assert not Path(outputs.root).exists()


def test_run_refuses_to_overwrite_input(spark, outputs):
    data_dir = write_tables(Path(outputs.tables), print_sales=[{}])
    with pytest.raises(ValueError, match="overwrite its input"):
        runs.run_all_reports(spark, f"{data_dir}/", outputs=outputs)
    assert len(read_stored_rows(data_dir, "print_sales")) == 1


def test_background_write_error_fails_job(spark, outputs):
    with pytest.raises(Exception, match="disk full"), Publisher(outputs) as publisher:
        publisher.report(
            "broken", spark.range(1).selectExpr("string(raise_error('disk full')) AS x")
        )


def test_run_from_archived_files_matches_expected_control_totals(spark, sample, loaded):
    expected = run_sql(loaded, runs_sql.RUN_ALL_REPORTS).to_pylist()
    assert_same_rows(runs.run_reports_from_files(spark, sample), expected)


def test_run_from_delivery_folder(spark, sample, inbox, loaded, outputs):
    path_args = [
        "--files",
        inbox,
        "--rates",
        f"{sample}/fx_rates.parquet",
        "--output",
        outputs.root,
    ]
    cli.main(["reports-from-files", *path_args, *COMMON_ARGS], spark)
    assert_complete_outputs(spark, outputs.root, loaded)
    assert not spark.table("presstally.rejected_workbooks").isEmpty()

    # The ingested tables can be used as input to any query.
    for query, sql in (
        (revenue.revenue_dashboard, revenue_sql.REVENUE_DASHBOARD),
        (royalties.author_royalty_history, royalties_sql.AUTHOR_ROYALTY_HISTORY),
    ):
        assert_same_rows(query(spark, outputs.tables), run_sql(loaded, sql).to_pylist())


def test_print_digital_review(spark, sample, inbox, loaded_for_review, outputs):
    (revenue_metrics,) = run_sql(
        loaded_for_review, revenue_sql.REVENUE_DASHBOARD
    ).to_pylist()
    (digital_metrics,) = run_sql(
        loaded_for_review, digital_sql.DIGITAL_DASHBOARD
    ).to_pylist()
    expected = (
        revenue_metrics
        | digital_metrics
        | dict(gap_usd=8500, titles_needed=int(8500 / revenue_metrics["trimmed_mean"]))
    )
    assert_same_rows(runs.run_print_digital_review(spark, sample), [expected])

    path_args = [
        "--files",
        inbox,
        "--rates",
        f"{sample}/fx_rates.parquet",
        "--output",
        outputs.root,
    ]
    cli.main(
        ["review", *path_args, *COMMON_ARGS, "--run-rate", "4000", "--statistics"],
        spark,
    )
    assert read_export(outputs.root, "print_digital_review")[0]["gap_usd"] == "6000.0"
    assert (
        len(read_export(outputs.root, "frontlist_report"))
        == revenue_metrics["frontlist_count"]
    )
    for report in (
        "title_year_sales",
        "product_line_totals",
        "title_year_pivot",
        "public_domain_editions",
        "public_domain_lines",
        "public_domain_statistics",
        "typical_frontlist_statistics",
        "top_digital_titles",
    ):
        assert read_export(outputs.root, report)
    summary_stats = read_export(outputs.root, "title_year_statistics")
    counts = {(row["scope"], row["measure"]): int(row["n"]) for row in summary_stats}
    assert (
        len(counts) == 8
        and counts["frontlist", "usd"] == revenue_metrics["frontlist_count"]
    )


def test_digital_review(spark, sample, inbox, loaded_for_review, outputs):
    (digital_metrics,) = run_sql(
        loaded_for_review, digital_sql.DIGITAL_DASHBOARD
    ).to_pylist()
    line_count = len(read_stored_rows(loaded_for_review, "digital_sales"))
    assert_same_rows(
        runs.run_digital_review(spark, sample),
        [digital_metrics | dict(lines=line_count)],
    )

    path_args = [
        "--workbooks",
        inbox,
        "--rates",
        f"{sample}/fx_rates.parquet",
        "--output",
        outputs.root,
    ]
    cli.main(["digital-review", *path_args], spark)
    top_titles = run_sql(loaded_for_review, digital_sql.TOP_DIGITAL_TITLES).sort_by(
        "rank"
    )
    assert [
        row["title"] for row in read_export(outputs.root, "top_digital_titles")
    ] == top_titles["title"].to_pylist()
    for report, sql, key, column in (
        (
            "digital_lines_per_month",
            digital_sql.DIGITAL_LINES_PER_MONTH,
            "report_month",
            "lines",
        ),
        ("units_by_title", digital_sql.DIGITAL_TITLE_TOTALS, "title", "net_units_sold"),
    ):
        rows, expected = read_export(outputs.root, report), run_sql(
            loaded_for_review, sql
        )
        assert is_descending(rows, column)
        actual = {row[key]: int(row[column]) for row in rows}
        assert actual == {row[key]: row[column] for row in expected.to_pylist()}


def test_build_rates_export_round_trips(spark, sample, outputs):
    month_args = ["--first-month", "2015-01", "--last-month", "2020-12"]
    cli.main(
        [
            "build-rates",
            "--quotes",
            f"{sample}/fx_quotes.parquet",
            "--output",
            outputs.root,
            *month_args,
        ],
        spark,
    )
    expected = run_sql(sample, currency_sql.BUILD_FX_TABLE).to_pylist()
    (file,) = Path(outputs.export_path("fx_rates")).glob("*.csv")
    header, *records = files.parse_csv_records(file.read_bytes())
    assert header == ["", "GBP", "EUR", "JPY", "INR", "CAD", "BRL", "MXN", "AUD"]
    assert [record[0] for record in records] == sorted(
        str(row["rate_month"]) for row in expected
    )
    for path in (file, file.parent):
        assert_same_rows(rates.read_rates(spark, str(path)), expected)


def test_watch_workbooks_ingests_each_workbook_once(spark, inbox, loaded, outputs):
    store_dir = str(min(Path(inbox).glob("*/store")))
    account_id = int(Path(store_dir).parent.name.removeprefix("acct-"))
    for _ in range(2):
        cli.main(
            ["watch-workbooks", "--workbooks", store_dir, "--output", outputs.root],
            spark,
        )
    sales_df = spark.table("presstally.streamed_digital_sales").select(
        "account_id", "asin", "amount"
    )
    expected = [
        row
        for row in read_stored_rows(loaded, "digital_sales")
        if row["account_id"] == account_id
    ]
    assert_same_rows(sales_df, expected)


def test_cli_runs_single_query(spark, sample, outputs):
    args = ["--tables", sample, "--output", outputs.root, "--database", "books"]
    cli.main(["query", "royaltied_report", *args, *COMMON_ARGS], spark)
    assert (
        len(read_export(outputs.root, "royaltied_report_result"))
        == spark.table("books.royaltied").count()
    )


@pytest.mark.parametrize(
    ("name", "measure"),
    [
        ("digital_lines_per_month", "lines"),
        ("digital_title_totals", "net_units"),
        ("jumbo_report", "monthly_avg"),
        ("product_line_performance", "monthly_avg"),
        ("public_domain_editions", "monthly_avg"),
    ],
)
def test_ranked_reports_are_sorted_descending(spark, sample, name, measure):
    assert is_descending(
        cli.available_queries()[name](spark, sample).collect(), measure
    )


def test_crosstab_handles_case_collisions_and_special_characters(
    spark, tmp_path, outputs
):
    labels = ["2020", "2020UK", "2020uk", "a.b`c"]
    data_dir = write_tables(
        tmp_path / "in",
        title_catalog=[dict(isbn_13=1, product_id="P")],
        print_sales=[
            dict(report_year=label, amount=n) for n, label in enumerate(labels, 1)
        ],
    )
    products.product_year_pivot(spark, data_dir, outputs=outputs)
    total_row, product_row = read_export(outputs.root, "product_year_crosstab")
    assert (total_row.pop("is_total"), total_row.pop("product_id")) == ("true", "")
    assert product_row == total_row | dict(is_total="false", product_id="P")
    expected = {"total_usd": 10, "y2020": 1, "y2020UK": 2, "y2020uk_": 3, "ya.b`c": 4}
    assert {name: float(value) for name, value in total_row.items()} == expected


def test_sales_ledger_is_partitioned_by_year(spark, tmp_path, outputs):
    sale_dates = [date(2019, 12, 31), date(2020, 1, 1), None]
    data_dir = write_tables(
        tmp_path / "in",
        direct_sales=[dict(sale_date=d) for d in sale_dates],
        print_sales=[{}],
    )
    revenue.unified_sales_ledger(spark, data_dir, outputs=outputs)
    assert spark.table("presstally.sales_ledger").count() == 4
    assert (
        spark.read.parquet(
            outputs.table_path("sales_ledger") + "/sale_year=2020"
        ).count()
        == 2
    )
