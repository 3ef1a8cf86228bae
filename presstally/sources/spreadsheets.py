"""Parse XLSX and CSV files into blocks of raw rows for `layout.apply_layout`."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from presstally.sources import delimited
from presstally.sources.files import spread
from presstally.tasks import xlsx


def read_xlsx_blocks(
    files_df: DataFrame,
    tabs: Sequence[int] = (0,),
    header_row: int = 1,
    date_headers: Collection[str] = (),
    checked_tabs: Collection[int] = (),
) -> DataFrame:
    """Parse the given `tabs` of each workbook on the executors.

    A block contains the `tab`, its `header` and a bounded chunk of its non-empty data `rows`.
    Every file produces `block` 0, even if it has no rows. Each block repeats the file-level
    metadata: the `error` if the file is unreadable, its `tab_count`, the `line_counts` of the
    requested tabs and the `top_row` of the first one. The `checked_tabs` must also be readable.
    """
    schema = StructType(
        files_df.drop("content").schema.fields
        + from_arrow_schema(xlsx.BLOCK_ARROW_SCHEMA).fields
    )
    parse_workbooks = partial(
        xlsx.unpack,
        tabs=tabs,
        header_row=header_row,
        date_headers=date_headers,
        checked_tabs=set(checked_tabs) - set(tabs),
    )
    return spread(files_df).mapInArrow(parse_workbooks, schema)


def read_csv_blocks(files_df: DataFrame) -> DataFrame:
    """Parse UTF-8 CSV files into blocks with either an `error` or a `header` and non-empty `rows`.

    Records are numbered like spreadsheet rows, with the header as row 1.
    """
    text = delimited.decode_utf8(F.col("content"))
    records_df = files_df.withColumn(
        "records", delimited.split_records(text)
    ).selectExpr(
        *files_df.drop("content").columns,
        "if(records IS NULL, 'the text is not UTF-8', NULL) AS error",
        "get(records, 0) AS header",
        "slice(records, 2, array_size(records)) AS body",
    )
    blocks_df = delimited.record_blocks(records_df, ",", first_row_no=2)
    return blocks_df.withColumn(
        "rows", F.filter("rows", lambda row: F.array_max(row.cells) != "")
    )
