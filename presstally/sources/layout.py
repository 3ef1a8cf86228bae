"""Declarative file layouts that resolve columns by header name rather than position."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.parsing import parse_date


class Field(NamedTuple):
    """A column mapping: output name, exact source header and optional parser for the raw text."""

    name: str
    header: str
    parse: Callable[[Column], Column] | None = None


Layout = Sequence[Field]


def date_headers(layout: Layout) -> set[str]:
    """Return the headers of columns whose numeric spreadsheet values represent dates."""
    return {field.header for field in layout if field.parse is parse_date}


def apply_layout(
    blocks_df: DataFrame, layout: Layout, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode blocks of raw rows into typed rows.

    A block has a `header` (array of strings) and `rows` (array of `row_no` and `cells`). The result
    contains `passthrough_cols`, `row_no`, the layout's fields, and `extra`, a map of all remaining
    columns keyed by header. Missing columns and empty cells are null, and duplicate headers resolve
    to the first occurrence. Headers are looked up once per block, and no shuffle is needed.
    """
    headers = F.lit([field.header for field in layout])
    extra_headers = F.array_except(F.array_compact("header"), headers)

    def get_header_indices(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position("header", name) - 1).cast("int")
        )

    indexed_df = blocks_df.select(
        *passthrough_cols,
        "rows",
        get_header_indices(headers).alias("at"),
        extra_headers.alias("further"),
        get_header_indices(extra_headers).alias("further_at"),
    )
    raw_df = (
        # `inline_outer` keeps Spark from evaluating `rows` twice more to check that it is non-empty.
        indexed_df.selectExpr(
            *passthrough_cols, "at", "further", "further_at", "inline_outer(rows)"
        )
        .filter("row_no IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "row_no",
            *[
                f"nullif(get(cells, at[{i}]), '') AS {field.name}"
                for i, field in enumerate(layout)
            ],
            "map_from_arrays(further, transform(further_at, i -> nullif(get(cells, i), '')))"
            " AS extra",
        )
    )
    return raw_df.withColumns(
        {f.name: f.parse(F.col(f.name)) for f in layout if f.parse}
    )
