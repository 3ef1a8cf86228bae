"""Tests that streaming results match batch results regardless of input chunking and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from presstally.queries import streams, streams_sql
from presstally.sources.files import stream_folder
from presstally.sources.tables import stream_table
from presstally.streaming import direct, store
from tests import files
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    configured,
    run_sql,
    read_stored_rows,
    values,
    write_tables,
)

STREAM_TABLES = ("print_sales", "digital_sales", "direct_sales", "royalty_workbooks")
NUM_CHUNKS = 3


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_chunk(
    folder: Path, tables: dict[str, list[dict]], chunk_id: int
) -> str:
    """Write a random chunk of each streaming table to `folder`, plus static tables on chunk 0."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        if name in STREAM_TABLES:
            rows = random.Random(0).sample(rows, len(rows))[chunk_id::NUM_CHUNKS]
        if name in STREAM_TABLES or chunk_id == 0:
            pq.write_table(
                make_arrow_table(name, rows),
                folder / f"{name}.parquet" / f"{chunk_id}.parquet",
            )
    return str(folder)


def delete_batch_commit(outputs, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    commits = list(Path(outputs.root).glob(f"state/*/checkpoint/commits/*{batch_id}*"))
    assert commits
    for file in commits:
        file.unlink()


def run_with_restarts(spark, query, folder: Path, tables, outputs):
    for chunk_id in range(NUM_CHUNKS):
        if chunk_id:
            delete_batch_commit(outputs, chunk_id - 1)
        result_df = query(
            spark, write_input_chunk(folder, tables, chunk_id), outputs=outputs
        )
    return result_df


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (
            streams.stream_digital_month_totals,
            streams_sql.STREAM_DIGITAL_MONTH_TOTALS,
            "digital_month_totals",
        ),
        (
            streams.stream_latest_workbooks,
            streams_sql.STREAM_LATEST_WORKBOOKS,
            "latest_workbooks",
        ),
        (
            streams.stream_direct_daily_revenue,
            streams_sql.STREAM_DIRECT_DAILY_REVENUE,
            "direct_daily_revenue",
        ),
        (
            streams.stream_author_accruals,
            streams_sql.STREAM_AUTHOR_ACCRUALS,
            "author_accruals",
        ),
    ],
    ids=["month_totals", "latest_workbooks", "daily_revenue", "accruals"],
)
def test_stream_matches_batch_with_out_of_order_input_and_replays(
    spark, tmp_path, outputs, query, sql, table
):
    tables = generate_edge_case_tables(seed=3)
    expected = run_sql(write_tables(tmp_path / "whole", **tables), sql).to_pylist()
    result_df = run_with_restarts(spark, query, tmp_path / "feed", tables, outputs)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        spark.table(f"presstally.{table}").select(result_df.columns), expected
    )


def test_each_workbook_is_loaded_or_rejected_once(spark, sample, tmp_path, outputs):
    tables = {"royalty_workbooks": read_stored_rows(sample, "royalty_workbooks")}
    result_df = run_with_restarts(
        spark, streams.stream_workbook_ingest, tmp_path / "feed", tables, outputs
    )
    sheet_totals = {}
    for line in files.expected_store_lines(sample):
        totals = sheet_totals.setdefault(
            (line["file_path"], line["sheet"]), dict(line, lines=0, net_units=0)
        )
        totals["lines"] += 1
        totals["net_units"] += line["net_units_sold"] or 0
    assert_same_rows(result_df, sheet_totals.values())
    expected_rejected = {file["file_path"] for file in tables["royalty_workbooks"]} - {
        path for path, _ in sheet_totals
    }
    rejected_df = spark.table("presstally.streamed_rejected_workbooks")
    assert sorted(values(rejected_df, "file_path")) == sorted(expected_rejected) != []


def test_running_stream_updates_outputs_after_each_batch(spark, tmp_path, outputs):
    tables = {"direct_sales": generate_edge_case_tables(seed=3)["direct_sales"]}
    folder = write_input_chunk(tmp_path / "feed", tables, 0)
    stream = direct.daily_revenue(
        stream_table(spark, folder, "direct_sales"), outputs, "1 second"
    )
    try:
        for chunk_id in range(1, NUM_CHUNKS):
            write_input_chunk(tmp_path / "staged", tables, chunk_id)
            chunk_path = f"direct_sales.parquet/{chunk_id}.parquet"
            (tmp_path / "feed" / chunk_path).hardlink_to(
                tmp_path / "staged" / chunk_path
            )
            for query in stream.queries:
                query.processAllAvailable()
            dates = [
                row["sale_date"] for row in read_stored_rows(folder, "direct_sales")
            ]
            assert spark.table(
                "presstally.undated_direct_sales"
            ).count() == dates.count(None)
            assert sum(values(stream.read(), "entries")) == len(dates) - dates.count(
                None
            )
        assert None in dates
    finally:
        for query in stream.queries:
            query.stop()


def test_ingests_new_workbooks_from_folder(spark, tmp_path, outputs):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for units in (1, 2):
        (inbox / f"royalties ({units}).xlsx").write_bytes(
            files.make_store_workbook("March 2020", units)
        )
        ingested_df = store.ingest_workbooks(
            stream_folder(spark, str(inbox)), outputs
        ).finish()
    assert sorted(values(ingested_df, "net_units_sold")) == [1, 2]
    assert sorted(values(ingested_df, "file_path")) == [
        "royalties (1).xlsx",
        "royalties (2).xlsx",
    ]
