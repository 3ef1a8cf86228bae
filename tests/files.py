"""Input file builders and pure-Python reference parsers for testing the Spark readers."""

import csv
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path, PurePosixPath
from xml.dom import minidom
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import read_stored_rows, table

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STORE_HEADER = [
    "Title",
    "ASIN",
    "Units Sold",
    "Units Refunded",
    "Net Units Sold",
    "Currency",
    "Royalty",
]
FILE_TABLES = ("print_report_files", "royalty_workbooks", "office_files")


def xlsx(
    *tabs: Sequence[Sequence] | str, shared: Sequence[str] = (), options: str = ""
) -> bytes:
    """Build an XLSX workbook whose worksheet files are numbered in reverse tab order.

    Each tab is a list of rows or raw row XML. `shared` holds the XML of each shared string.
    """

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{value:d}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no: int, cells: Sequence) -> str:
        cells_xml = "".join(
            render_cell(f"{chr(65 + i)}{row_no}", value)
            for i, value in enumerate(cells)
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    members, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for index, tab in enumerate(tabs):
        target = f"worksheets/sheet{len(tabs) - index}.xml"
        rows_xml = (
            tab
            if isinstance(tab, str)
            else "".join(render_row(n, r) for n, r in enumerate(tab, 1))
        )
        members[target] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name="Tab {index}" sheetId="{index + 1}" r:id="t{index}"/>'
        )
        rels_xml += f'<Relationship Id="t{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
    namespaces = f'xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"'
    strings_xml = "".join(f"<si>{item}</si>" for item in shared)
    members["workbook.xml"] = (
        f"<workbook {namespaces}>{options}<sheets>{sheets_xml}</sheets></workbook>"
    )
    members["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    members["sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, member_xml in members.items():
            archive.writestr(
                zipfile.ZipInfo(f"xl/{name}"), member_xml, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def make_store_workbook(banner: str | None, *units: int) -> bytes:
    """Build a workbook with one e-book line per value in `units` and no paperback lines."""
    lines = [["Alpha", "B1", n, 0, n, "USD", 2.5] for n in units]
    return xlsx([["Period", banner], STORE_HEADER, *lines], [], [])


def make_print_report(*records: str, line_end: str = "\r") -> bytes:
    """Build a tab-delimited distributor report from `|`-delimited records."""
    return "".join(record.replace("|", "\t") + line_end for record in records).encode(
        "cp1252"
    )


def make_deliveries_df(spark: SparkSession, contents: Mapping[str, bytes]) -> DataFrame:
    files = [
        dict(file_path=path, content=content) for path, content in contents.items()
    ]
    return table(spark, "royalty_workbooks", *files)


def unpack_deliveries(data_dir: str, folder: Path) -> str:
    """Extract the files stored in `FILE_TABLES` to a delivery directory."""
    for table_name in FILE_TABLES:
        for file in read_stored_rows(data_dir, table_name):
            path = folder / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"])
    return str(folder)


def text(cell) -> str | None:
    return (
        str(int(cell))
        if isinstance(cell, float) and cell.is_integer()
        else cell or None
    )


def number(cell) -> Decimal | None:
    is_number = isinstance(cell, float) or re.fullmatch(r"-?\d+(\.\d+)?", str(cell))
    return Decimal(str(cell)) if is_number else None


def whole(cell) -> int | None:
    return None if number(cell) is None else int(number(cell))


def flag(cell) -> bool | None:
    return cell if isinstance(cell, bool) else {"TRUE": True, "FALSE": False}.get(cell)


def day(cell, patterns=("%Y-%m-%d", "%m/%d/%Y")) -> date | None:
    if isinstance(cell, float):
        return date(1899, 12, 30) + timedelta(int(cell))
    for pattern in patterns:
        try:
            return datetime.strptime(cell or "", pattern).date()
        except ValueError:
            continue
    return None


PRINT_COLUMNS = dict(
    isbn_13=("isbn_13", whole),
    title=("title", text),
    author=("author", text),
    page_count=("page_count", whole),
    currency=("reporting_currency_code", text),
    net_quantity=("YTD_net_quantity", whole),
    amount=("YTD_pub_comp", number),
)
STORE_COLUMNS = dict(
    title=("Title", text),
    asin=("ASIN", text),
    isbn=("ISBN", text),
    units_sold=("Units Sold", whole),
    units_refunded=("Units Refunded", whole),
    net_units_sold=("Net Units Sold", whole),
    currency=("Currency", text),
    amount=("Royalty", number),
)
OFFICE_COLUMNS = {
    "catalog": dict(
        isbn_13=("isbn_13", whole),
        asin=("ASIN", text),
        product_id=("product_id", text),
        title=("title", text),
        product_line=("product_line", text),
        pub_date=("Pub Date", day),
        royaltied=("royaltied", flag),
        public_domain=("public_domain_work", flag),
        author_id=("royaltied_author_id", whole),
        list_price=("US Listprice", number),
    ),
    "direct": dict(
        sale_date=("Sale date", day), usd_revenue=("USDeq_pub_comp", number)
    ),
    "authors": dict(
        author_id=("royaltied_author_id", whole),
        last_name=("Last name", text),
        full_name=("Real author full name", text),
    ),
}


def read_tabs(content: bytes) -> list[dict[int, dict[str, object]]] | None:
    """Return each tab as {row number: {column letter: value}}, or None for a corrupt archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(member: str, tag: str):
        exists = f"xl/{member}" in archive.namelist()
        return (
            minidom.parse(archive.open(f"xl/{member}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def extract_text(node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(extract_text, node.childNodes))
        )

    shared_strings = [
        extract_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    parsers = {
        "s": lambda v: shared_strings[int(v)],
        "inlineStr": str,
        "b": lambda v: v == "1",
        "": float,
    }
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    tabs = []
    for sheet in find_elements("workbook.xml", "sheet"):
        tabs.append({})
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            column, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
            tabs[-1].setdefault(int(row), {})[column] = parsers[cell.getAttribute("t")](
                extract_text(cell)
            )
    return tabs


def parse_banner_words(tabs: list[dict]) -> list[str]:
    return str(tabs[0].get(1, {}).get("B", "")).split()[:2]


def parse_banner_month(tabs: list[dict]) -> date | None:
    return day(" ".join(parse_banner_words(tabs)), ["%B %Y"])


def parse_print_records(content: bytes) -> list[list[str]]:
    records = [r.removeprefix("\n") for r in content.decode("cp1252").split("\r") if r]
    return list(csv.reader(records, delimiter="\t"))


def expected_print_lines(data_dir: str) -> list[dict]:
    lines = []
    for file in read_stored_rows(data_dir, "print_report_files"):
        path = PurePosixPath(file["file_path"])
        if path.suffix == ".xls":
            year = path.stem[:-2] if path.stem.endswith(("UK", "GC")) else path.stem
            records = enumerate(parse_print_records(file["content"])[:-1])
            rows = {n: dict(enumerate(fields)) for n, fields in records}
            lines += _parse_typed_rows(
                file | dict(report_year=year), rows, 0, PRINT_COLUMNS
            )
    return lines


def expected_store_lines(data_dir: str) -> list[dict]:
    lines = []
    for file in read_stored_rows(data_dir, "royalty_workbooks"):
        tabs = read_tabs(file["content"])
        if file["file_path"].endswith(".xlsx") and tabs and parse_banner_month(tabs):
            month, year = parse_banner_words(tabs)
            file_with_period = file | dict(
                report_month=month,
                report_year=year,
                month_start=parse_banner_month(tabs),
            )
            for sheet, rows in zip(("e-books", "paperbacks"), tabs[::2]):
                lines += _parse_typed_rows(
                    file_with_period | dict(sheet=sheet), rows, 2, STORE_COLUMNS
                )
    return lines


def expected_office_rows(data_dir: str, kind: str, ending: str = "") -> list[dict]:
    lines = []
    for file in sorted(
        read_stored_rows(data_dir, "office_files"), key=lambda file: file["file_path"]
    ):
        if file["kind"] == kind and file["file_path"].endswith(ending):
            if file["file_path"].endswith(".csv"):
                rows = {
                    n: dict(enumerate(r))
                    for n, r in enumerate(parse_csv_records(file["content"]), 1)
                }
            else:
                rows = (read_tabs(file["content"]) or [{}])[0]
            lines += _parse_typed_rows(file, rows, 1, OFFICE_COLUMNS[kind])
    return lines


def stored_office_rows(data_dir: str, kind: str, ending: str = "") -> list[dict]:
    """Return office file rows with booleans as strings, matching the stored table schemas."""
    return [
        {
            name: str(cell).upper() if isinstance(cell, bool) else cell
            for name, cell in row.items()
        }
        for row in expected_office_rows(data_dir, kind, ending)
    ]


def parse_csv_records(content: bytes) -> list[list[str]]:
    return list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))


def _parse_typed_rows(
    file: dict, rows: dict[int, dict], header_row: int, column_specs: dict
) -> list[dict]:
    column_by_header = {
        header: column for column, header in rows.get(header_row, {}).items()
    }
    return [
        file
        | dict(row_no=row_no)
        | {
            name: parse(cells.get(column_by_header.get(header)))
            for name, (header, parse) in column_specs.items()
        }
        for row_no, cells in rows.items()
        if row_no > header_row
    ]
