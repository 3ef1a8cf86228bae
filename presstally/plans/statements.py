"""Render royalty statements as rows of text.

A statement is never collected into a single value. Each line is a row with its own sort keys.
Statements are split into numbered parts that separate tasks can write. Each part starts with a
header showing the year, the publisher and the author's name.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import format_money

COLUMN_WIDTH = 20
LINES_PER_PART = 100_000
# Columns from `author_royalties` needed to assign each sales line to a statement and part.
AUTHOR_DETAIL_COLUMNS = ("last_name", "print_lines", "digital_lines")

LETTERHEAD, HEADING, PRINT_LINES, BETWEEN_CHANNELS, DIGITAL_LINES, TOTALS = range(6)


class StatementColumn(NamedTuple):
    """A statement table column, with its minimum width and the SQL expression for its value."""

    heading: str
    width: int
    value: str
    is_number: bool = False


_USD_COLUMN = StatementColumn("USD", 14, "usd_text", is_number=True)
_CURRENCY_COLUMN = StatementColumn("Currency", 8, "currency")
_TITLE_COLUMN = StatementColumn("Title", COLUMN_WIDTH, "title")
PRINT_TABLE_COLUMNS = (
    StatementColumn("Year", 8, "report_year"),
    StatementColumn("Units", 9, "units", is_number=True),
    _USD_COLUMN,
    _TITLE_COLUMN,
    StatementColumn("Product", 12, "product"),
    _CURRENCY_COLUMN,
)
DIGITAL_TABLE_COLUMNS = (
    _CURRENCY_COLUMN,
    _TITLE_COLUMN,
    StatementColumn("ASIN", 12, "product"),
    StatementColumn("Net units", 9, "units", is_number=True),
    _USD_COLUMN,
)


def statement_key() -> Column:
    """Build the statement identifier: the author ID followed by the last name, if any."""
    return F.concat_ws("", "author_id", "last_name")


def part_count(lines_per_part: int = LINES_PER_PART) -> Column:
    """Return the number of statement parts for an `author_royalties` row."""
    return F.expr(" + ".join(_channel_part_counts_sql(lines_per_part)) + " - 1")


def render_statements(
    royalties: DataFrame,
    lines: DataFrame,
    year: int,
    publisher: str,
    lines_per_part: int = LINES_PER_PART,
    per: Sequence[str] = (),
) -> DataFrame:
    """Render each statement as `text` rows, to be sorted by `part`, `section` and `text`.

    `royalties` comes from `author_royalties`, and `lines` from `author_sales_lines` with
    `AUTHOR_DETAIL_COLUMNS`. A part holds up to about `lines_per_part` lines per channel.
    """
    author_columns = [*per, "author_id", *AUTHOR_DETAIL_COLUMNS]
    is_print = F.col("channel") == "print"
    # Show two decimal places, or more if the amount has fractions of a cent.
    usd_text = F.regexp_replace(F.col("usd").cast("string"), "0?0$", "")
    sales_rows = lines.withColumn("usd_text", usd_text).select(
        *author_columns,
        F.when(is_print, PRINT_LINES).otherwise(DIGITAL_LINES),
        F.when(is_print, _format_table_row(PRINT_TABLE_COLUMNS)).otherwise(
            _format_table_row(DIGITAL_TABLE_COLUMNS)
        ),
    )
    section_rows = royalties.select(*author_columns, F.explode(_section_text_map()))
    body = section_rows.union(sales_rows).toDF(*author_columns, "section", "text")

    num_parts = part_count(lines_per_part)
    header_rows = royalties.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    ).select(
        *author_columns,
        F.lit(LETTERHEAD),
        _format_statement_header(year, publisher, num_parts),
        "part",
    )
    statement_rows = body.withColumn("part", _assign_part(lines_per_part)).union(
        header_rows
    )
    return statement_rows.select(
        *per, "author_id", "last_name", "part", "section", "text"
    )


def _format_statement_header(year: int, publisher: str, num_parts: Column) -> Column:
    title = F.lit(f"{year} royalty statement from {publisher}")
    author_name = _to_single_line(
        F.expr("coalesce(full_name, last_name, 'Author ' || author_id)")
    )
    return F.format_string(
        "%s, part %d of %d\n%s\n", title, F.col("part") + 1, num_parts, author_name
    )


def _section_text_map() -> Column:
    """Build a map from section to the headings and totals that surround the sales lines."""

    def concat_lines(*texts: Column | str) -> Column:
        return F.concat_ws("\n", *map(F.lit, texts))

    def format_amount(label: str, column: str) -> Column:
        return F.concat(F.lit(f"{label}: "), format_money(column, 2))

    return F.create_map(
        F.lit(HEADING),
        concat_lines("Print sales", _format_table_header(PRINT_TABLE_COLUMNS)),
        F.lit(BETWEEN_CHANNELS),
        concat_lines(
            format_amount("Print subtotal", "print_usd"),
            "\nDigital sales",
            _format_table_header(DIGITAL_TABLE_COLUMNS),
        ),
        F.lit(TOTALS),
        concat_lines(
            format_amount("Digital subtotal", "digital_usd"),
            format_amount("\nTotal net revenue", "total_usd"),
            format_amount("Royalty due", "royalty_due"),
        ),
    )


def _channel_part_counts_sql(lines_per_part: int) -> list[str]:
    return [
        f"greatest(ceil({channel}_lines / {lines_per_part}), 1)"
        for channel in ("print", "digital")
    ]


def _assign_part(lines_per_part: int) -> Column:
    """Hash lines across their channel's parts. Digital lines start in the last print part."""
    print_parts, digital_parts = _channel_part_counts_sql(lines_per_part)
    hash_sql = "xxhash64(text, spark_partition_id())"
    return F.expr(f"""CASE WHEN section = {HEADING} THEN 0
            WHEN section = {PRINT_LINES} THEN pmod({hash_sql}, {print_parts})
            WHEN section = {BETWEEN_CHANNELS} THEN {print_parts} - 1
            WHEN section = {DIGITAL_LINES} THEN {print_parts} - 1 + pmod({hash_sql}, {digital_parts})
            ELSE {print_parts} + {digital_parts} - 2
        END""")


def _format_table_header(columns: Sequence[StatementColumn]) -> Column:
    return _format_table_row(
        [column._replace(value=f"'{column.heading}'") for column in columns]
    )


def _format_table_row(columns: Sequence[StatementColumn]) -> Column:
    def pad_cell(column: StatementColumn) -> Column:
        text_sql = f"coalesce(string({column.value}), '')"
        width_sql = (
            f"least(greatest(length({text_sql}), {column.width}), {COLUMN_WIDTH})"
        )
        return F.expr(
            f"{'lpad' if column.is_number else 'rpad'}({text_sql}, {width_sql})"
        )

    return F.rtrim(_to_single_line(F.concat_ws("  ", *map(pad_cell, columns))))


def _to_single_line(text: Column) -> Column:
    return F.regexp_replace(text, r"[\t\v]", " ")
