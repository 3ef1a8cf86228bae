"""Tests for tables and exports partitioned by account. Edge cases and failures are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from presstally.jobs import loading
from presstally.jobs.publishing import sort_report, sort_keys
from presstally.queries import runs
from presstally.sinks.folders import export_by_key, save_table_by_key
from presstally.sinks.outputs import Outputs
from presstally.tasks import folder_files
from tests import files
from tests.helpers import configured, read_export, table, write_tables

SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
TITLES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r",
    "back\\",
    "#1",
    "é書",
]


def read_exports_by_folder(
    outputs: Outputs, name: str
) -> dict[str, tuple[set[bytes], bytes]]:
    """Return the distinct CSV headers and concatenated data rows of each partition folder."""
    exports = {}
    for folder in Path(outputs.export_path(name)).glob("account_id=*"):
        parts = [
            file.read_bytes().split(b"\n", 1)
            for file in sorted(folder.glob("part-*.csv"))
        ]
        exports[folder.name] = {header for header, _ in parts}, b"".join(
            body for _, body in parts
        )
    return exports


def test_run_avoids_spark_partition_commits_per_account(
    spark, tmp_path, outputs, monkeypatch
):
    committed = []
    partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        if "account_id" in columns:
            committed.extend(writer._df.select("account_id").collect())
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    report = files.make_print_report("isbn_13|YTD_pub_comp", "1|95", "|95")
    reports = [
        dict(account_id=n, file_path=f"{n}/2020.xls", content=report) for n in range(20)
    ]
    data_dir = write_tables(tmp_path / "in", print_report_files=reports)
    assert (
        runs.run_publisher_reports(spark, data_dir, outputs=outputs).count() == 20 * 18
    )
    assert not committed
    assert spark.table("presstally.print_sales").filter("account_id = 7").count() == 1
    for account_id in range(20):
        assert (
            len(read_export(outputs.root, f"revenue_dashboard/account_id={account_id}"))
            == 1
        )


def test_export_matches_spark_csv_writer_bytes_and_row_order(spark, outputs):
    records = [
        (
            [None, -2, 3][n % 3] if n < 30 else 1,
            TITLES[n % 10],
            n * 1e7,
            date(2020, 1, 1 + n % 28),
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(
        records, "account_id bigint, title string, total_usd double, day date"
    ).selectExpr(
        "*",
        "total_usd = 0 AS is_total",
        "total_usd / 3 AS share",
        "CAST(total_usd AS decimal(38,4)) AS usd",
        "title AS `a,b.c`",
    )
    name = "title_year_pivot"
    outputs.export(
        "plain", sort_report(name, df, ["account_id"]).drop("total_usd"), ["account_id"]
    )
    with configured(spark, SMALL_BATCH_CONFIG):
        export_by_key(outputs, name, df, "account_id", sort_keys(name), ["total_usd"])
    assert len(read_exports_by_folder(outputs, name)) == 4
    assert read_exports_by_folder(outputs, name) == read_exports_by_folder(
        outputs, "plain"
    )


def test_hash_partitioned_export_matches_sampled_export_for_small_accounts(
    spark, outputs
):
    records = [(n % 50 or None, TITLES[n // 50], n % 7 or None) for n in range(500)]
    df = spark.createDataFrame(
        records * 2, "account_id bigint, title string, net_units bigint"
    )
    sort_order = sort_keys("digital_title_totals")
    with configured(spark, SMALL_BATCH_CONFIG):
        export_by_key(outputs, "sampled", df, "account_id", sort_order)
        export_by_key(outputs, "hashed", df, "account_id", sort_order, top_share=0)
    assert len(read_exports_by_folder(outputs, "hashed")) == 50
    assert read_exports_by_folder(outputs, "hashed") == read_exports_by_folder(
        outputs, "sampled"
    )


def test_skewed_account_partition_is_split_across_tasks_and_readable_directly(
    spark, outputs
):
    records = [
        dict(account_id=min(n, 3), amount=n / 4, title=TITLES[n % 10])
        for n in range(400)
    ]
    df = (
        table(spark, "print_sales", *records)
        .repartition(4)
        .withColumns(
            {
                "account_id": F.expr("nullif(account_id, 0)"),
                "extra": F.expr("map('note', title)"),
            }
        )
    )
    with configured(spark, SMALL_BATCH_CONFIG):
        save_table_by_key(outputs, "own_sales", df, "account_id", ["row_no"])
    stored_df = spark.table("presstally.own_sales").select(df.columns)
    assert stored_df.orderBy("row_no").collect() == df.orderBy("row_no").collect()
    partition_df = spark.read.parquet(f"{outputs.table_path('own_sales')}/account_id=3")
    assert partition_df.dtypes == df.drop("account_id").dtypes
    assert partition_df.count() == 397 and len(partition_df.inputFiles()) > 1


def test_rerun_after_failure_leaves_no_stale_output(spark, outputs, monkeypatch):
    folder = Path(outputs.export_path("sales"))

    def export(start: int, end: int) -> None:
        df = spark.range(start, end).selectExpr("id AS account_id", "id")
        export_by_key(outputs, "sales", df, "account_id", [])

    def fail_after_header(stream, chunks, header: str) -> None:
        stream.write(header.encode())
        raise OSError("disk full")

    export(0, 3)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(folder_files, "encode_lines", fail_after_header)
        export(2, 3)
    assert not list(folder.glob("*/part-*")) and not (folder / "_SUCCESS").exists()
    export(2, 4)
    assert read_exports_by_folder(outputs, "sales") == {
        "account_id=2": ({b"id"}, b"2\n"),
        "account_id=3": ({b"id"}, b"3\n"),
    }
    assert len(list(folder.glob("*/*"))) == 2
    export(0, 0)
    assert (
        not read_exports_by_folder(outputs, "sales") and (folder / "_SUCCESS").exists()
    )


def test_parsed_workbooks_are_materialized_before_table_writes(
    spark, outputs, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    counts_at_write = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        Outputs, "save_table", lambda *_: counts_at_write.append(rows_read.value)
    )
    files_df = files.make_deliveries_df(
        spark, {"may.xlsx": files.make_store_workbook("May 2020", 1)}
    )
    loading.load_workbooks(files_df.mapInArrow(count_rows, files_df.schema), outputs)
    assert counts_at_write == [1, 1]
