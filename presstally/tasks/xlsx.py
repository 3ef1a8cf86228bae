"""Extract XLSX cells as text. Header mapping, type casting and validation are done in Spark."""

import io
import pickle
import posixpath
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Collection, Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from itertools import batched
from string import ascii_uppercase, digits
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_BLOCK = 2_000

_STRING_LIST_TYPE = pa.list_(pa.string())
BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "error": pa.string(),
        "tab_count": pa.int32(),
        "line_counts": pa.list_(pa.int64()),
        "top_row": _STRING_LIST_TYPE,
        "tab": pa.int32(),
        "header": _STRING_LIST_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int64(), "cells": _STRING_LIST_TYPE})),
    }
)

# Errors raised by corrupt, encrypted or non-XLSX archives. MemoryError is excluded.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_PLAIN_NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]{0,3}[1-9])?")
_ESCAPED_CHAR_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")


def unpack(
    batches: Iterator[pa.RecordBatch],
    tabs: Sequence[int],
    header_row: int,
    date_headers: Collection[str],
    checked_tabs: Collection[int] = (),
) -> Iterator[pa.RecordBatch]:
    """Parse each file's `content` into one or more `BLOCK_ARROW_SCHEMA` rows.

    Other input columns are repeated on each row. The `checked_tabs` are validated without
    emitting rows: if any fails to parse, the whole file is reported as unreadable.
    """
    for batch in batches:
        file_metadata = batch.drop_columns("content")
        file_indices, blocks, row_count = [], [], 0
        for file_index, content in enumerate(batch["content"]):
            try:
                workbook = _Workbook(content.as_py() or b"")
                workbook.check(checked_tabs)
                file_blocks = _read_blocks(workbook, tabs, header_row, date_headers)
            except _READ_ERRORS as error:
                file_blocks = [
                    {
                        "error": f"{type(error).__name__}: {error}",
                        "rows": _compress_rows(()),
                    }
                ]
            for block_index, block in enumerate(file_blocks):
                file_indices.append(file_index)
                blocks.append(
                    {
                        **block,
                        "block": block_index,
                        "rows": _decompress_rows(block["rows"]),
                    }
                )
                row_count += len(blocks[-1]["rows"])
                if row_count >= ROWS_PER_BLOCK:
                    yield _attach_file_columns(file_metadata.take(file_indices), blocks)
                    file_indices, blocks, row_count = [], [], 0
        if blocks:
            yield _attach_file_columns(file_metadata.take(file_indices), blocks)


def _attach_file_columns(
    file_metadata: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    columns = (
        file_metadata.columns
        + pa.RecordBatch.from_pylist(blocks, BLOCK_ARROW_SCHEMA).columns
    )
    return pa.record_batch(
        columns, names=file_metadata.schema.names + BLOCK_ARROW_SCHEMA.names
    )


def _read_blocks(
    workbook: "_Workbook",
    tabs: Sequence[int],
    header_row: int,
    date_headers: Collection[str],
) -> list[dict]:
    summary = {
        "tab_count": len(workbook.tab_members),
        "line_counts": [],
        "top_row": None,
    }
    blocks = []
    for tab in tabs:
        rows = (
            workbook.rows(tab, header_row, date_headers)
            if tab < len(workbook.tab_members)
            else ()
        )
        header_rows, compressed_chunks, row_count = {}, [], 0
        for chunk in batched(rows, ROWS_PER_BLOCK):
            header_rows.update(row for row in chunk if row[0] <= header_row)
            if data_rows := [row for row in chunk if row[0] > header_row]:
                compressed_chunks.append(_compress_rows(data_rows))
                row_count += len(data_rows)
        summary["line_counts"].append(row_count)
        if tab == 0:
            summary["top_row"] = header_rows.get(1)
        header = header_rows.get(header_row, [])
        blocks += [
            {"tab": tab, "header": header, "rows": compressed}
            for compressed in compressed_chunks
        ]
    return [{**summary, **block} for block in blocks or [{"rows": _compress_rows(())}]]


def _compress_rows(rows: Sequence) -> bytes:
    """Compress rows for buffering, since none can be emitted until the whole file has parsed."""
    return zlib.compress(pickle.dumps(rows), 1)


def _decompress_rows(compressed: bytes) -> Sequence:
    return pickle.loads(zlib.decompress(compressed))


class _Workbook:
    """XLSX reader that indexes tabs in display order, regardless of their archive member names."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._parse("xl/workbook.xml")
        self.namespace = workbook.tag.removesuffix("workbook")
        members_by_id, self.shared_strings = {}, []
        for relationship in self._parse("xl/_rels/workbook.xml.rels"):
            member = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            )[1:]
            members_by_id[relationship.attrib["Id"]] = member
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                self.shared_strings = [
                    self._string(item) for item in self._parse(member)
                ]
        self.tab_members = [
            members_by_id[value]
            for sheet in workbook.iter(self.namespace + "sheet")
            for name, value in sheet.items()
            if name.endswith("}id")
        ]
        if not self.tab_members:
            raise ValueError("the workbook has no tabs")
        properties = workbook.find(self.namespace + "workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def check(self, tabs: Collection[int]) -> None:
        """Validate that `tabs` can be parsed, discarding their rows and skipping missing tabs."""
        for tab in tabs:
            if tab < len(self.tab_members):
                deque(self.rows(tab, 0, ()), maxlen=0)

    def rows(self, tab: int, header_row: int, date_headers: Collection[str]):
        """Yield (row number, cells) per non-empty row. Numbers under `date_headers` become dates."""
        row_no = 0
        date_columns = set()
        row_tag = self.namespace + "row"
        for _, row in ElementTree.iterparse(self.archive.open(self.tab_members[tab])):
            if row.tag != row_tag:
                continue
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, -1
            for cell in row:
                letters = cell.get("r", "").rstrip(digits)
                column = _column_index(letters) if letters else column + 1
                if text := self._cell(cell, is_date=column in date_columns):
                    cells[column] = text
            row.clear()
            if row_no == header_row:
                date_columns = {
                    column for column, name in cells.items() if name in date_headers
                }
            if cells:
                yield row_no, [cells.get(column) for column in range(max(cells) + 1)]

    def _cell(self, cell: ElementTree.Element, is_date: bool) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(self.namespace + "is")))
        value = cell.findtext(self.namespace + "v")
        if not value:
            return None
        if cell_type == "s":
            return self.shared_strings[int(value)]
        if cell_type == "n":
            return self._date(value) if is_date else _normalize_number(value)
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        return value.partition("T")[0] if cell_type == "d" else value

    def _string(self, element: ElementTree.Element) -> str:
        runs = [element, *element.findall(self.namespace + "r")]
        text = "".join([run.findtext(self.namespace + "t", "") for run in runs])
        return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)

    def _date(self, serial: str) -> str:
        try:
            return (self.day_zero + timedelta(days=float(serial) // 1)).isoformat()
        except (OverflowError, ValueError):
            return serial

    def _parse(self, member: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(member))


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. `A` to 0 and `AB` to 27."""
    if len(letters) == 1:
        return ascii_uppercase.index(letters)
    if len(letters) > 3:
        raise ValueError(f"no sheet has a column {letters}")
    return (_column_index(letters[:-1]) + 1) * 26 + _column_index(letters[-1])


def _normalize_number(value: str) -> str:
    """Return the shortest plain decimal form, e.g. `16.99` for `1.6989999999999998E+1`."""
    if _PLAIN_NUMBER_PATTERN.fullmatch(value):
        return value
    try:
        return format(Decimal(repr(float(value))), "f").removesuffix(".0")
    except ValueError:
        return value
