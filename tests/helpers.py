"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presstally.sources.schemas import SCHEMAS
from tests.plan_checks import find_plan_violations

RECEIVED_AT = datetime(2021, 1, 15)

# Default values for columns that a test does not specify.
DEFAULT_ROW_VALUES = {
    "print_sales": dict(
        file_path="acct-1/print/2020.xls",
        report_year="2020",
        isbn_13=1,
        title="Alpha",
        author="A",
        page_count=200,
        currency="USD",
        net_quantity=1,
        amount=10,
    ),
    "digital_sales": dict(
        file_path="acct-1/store/a.xlsx",
        sheet="e-books",
        report_month="March",
        report_year="2020",
        title="Alpha",
        asin="B1",
        marketplace="us",
        units_sold=1,
        units_refunded=0,
        net_units_sold=1,
        currency="USD",
        amount=10,
    ),
    "title_catalog": dict(
        title="Alpha",
        product_line="History",
        pub_date=date(2018, 12, 1),
        royaltied="TRUE",
        public_domain="FALSE",
        author_id=1,
        list_price=20,
    ),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in defaults and numbering rows from 1."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    records = []
    for row_no, row in enumerate(rows, start=1):
        common_defaults = dict(
            row_no=row_no,
            row_ord=row_no,
            account_id=1,
            received_at=RECEIVED_AT,
            entered_at=RECEIVED_AT,
        )
        row = {**common_defaults, **DEFAULT_ROW_VALUES.get(table_name, {}), **row}
        records.append(
            row
            | {
                c: Decimal(str(row[c]))
                for c in decimal_columns
                if row.get(c) is not None
            }
        )
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table in `SCHEMAS` to `folder` as Parquet. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(map(_normalize_value, row)) for row in selected_df.collect()]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def assert_same_rows(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert rows match on the columns of `actual`, ignoring order and with float tolerance."""

    def normalize_and_sort(rows: Iterable[Mapping]) -> list[tuple]:
        normalized = [
            tuple(_normalize_value(row[name]) for name in actual.columns)
            for row in rows
        ]
        return sorted(normalized, key=lambda row: [_sort_key(value) for value in row])

    assert not find_plan_violations(actual)
    actual_rows = normalize_and_sort(actual.toArrow().to_pylist())
    expected_rows = normalize_and_sort(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.columns}: {actual_row} != {expected_row}"


def read_export(root: str | Path, name: str) -> list[dict]:
    """Read the rows of a CSV export in part-file order."""
    part_files = sorted(Path(root, "exports", name).glob("part-*.csv"))
    assert part_files, f"{name} was not exported"
    rows = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return a == b
