import csv
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest

from presstally.plans import royalties
from presstally.plans.statements import (
    AUTHOR_DETAIL_COLUMNS,
    LETTERHEAD,
    render_statements,
)
from presstally.queries.inputs import DEFAULT_SETTINGS, Inputs
from presstally.queries.royalties import write_royalty_statements
from presstally.tasks import text_files
from tests.helpers import collect_tuples, write_tables


def read_statements(outputs, year=2020) -> dict[str, list[str]]:
    """Map each statement key to its text parts, using only the index to locate the files."""
    folder = Path(outputs.statements_path(year))
    assert (folder / "texts" / "_SUCCESS").exists()
    statements = {}
    for index_path in folder.glob("*.csv"):
        with index_path.open(newline="", encoding="utf-8") as index_file:
            for row in csv.DictReader(index_file):
                names = [
                    f"part-{number + 1:06d}.txt" for number in range(int(row["parts"]))
                ]
                parts = [
                    (folder / row["folder"] / name).read_text("utf-8") for name in names
                ]
                statements[row["folder"].removeprefix("texts/")] = parts
    assert sum(map(len, statements.values())) == len(list(folder.rglob("*.txt")))
    return statements


def write_one_book_per_author(
    folder: Path, last_names: dict[int, str | None], years=("2020",)
) -> str:
    return write_tables(
        folder,
        authors=[
            dict(author_id=n, last_name=name, full_name=f"Author {n}")
            for n, name in last_names.items()
        ],
        title_catalog=[dict(isbn_13=n, asin=f"B{n}", author_id=n) for n in last_names],
        print_sales=[
            dict(isbn_13=n, report_year=year) for n in last_names for year in years
        ],
        digital_sales=[
            dict(asin=f"B{n}", report_year=year) for n in last_names for year in years
        ],
    )


def test_statement_layout(spark, tmp_path, outputs):
    data_dir = write_tables(
        tmp_path / "in",
        authors=[
            dict(author_id=1, last_name="Lee", full_name="Ann Lee"),
            dict(author_id=1, last_name="LEE"),
        ],
        title_catalog=[dict(isbn_13=1, asin="B1", product_id="007")],
        print_sales=[
            dict(
                title="A Very Long\nTitle That Is Cut",
                net_quantity=120,
                amount=1200.125,
            ),
            dict(
                report_year="2020 (1)",
                title=None,
                currency="GBP",
                net_quantity=None,
                amount=-8,
            ),
        ],
        digital_sales=[
            dict(amount=2.5),
            dict(amount=2.5),
            dict(amount=None, net_units_sold=None),
        ],
    )
    settings = replace(DEFAULT_SETTINGS, publisher="Example Press")
    write_royalty_statements(spark, data_dir, settings=settings, outputs=outputs)
    assert read_statements(outputs) == {
        "1Lee": [
            """\
2020 royalty statement from Example Press, part 1 of 1
Ann Lee

Print sales
Year          Units             USD  Title                 Product       Currency
2020            120        1200.125  A Very Long Title Th  007           USD
2020 (1)          0          -10.00                        007           GBP
Print subtotal: $1,190.12

Digital sales
Currency  Title                 ASIN          Net units             USD
USD       Alpha                 B1
USD       Alpha                 B1                    1            2.50
USD       Alpha                 B1                    1            2.50
Digital subtotal: $5.00

Total net revenue: $1,195.12
Royalty due: $358.54
"""
        ]
    }


def test_sample_statements_match_summary_rows(spark, sample, outputs):
    summary_rows = write_royalty_statements(spark, sample, outputs=outputs).collect()
    texts = {
        unquote_plus(name): text for name, (text,) in read_statements(outputs).items()
    }
    assert len(texts) == len(summary_rows) > 0
    for row in summary_rows:
        _, print_section, digital_section, footer = texts[row.statement_key].split(
            "\n\n"
        )
        assert len(print_section.splitlines()) == row.print_lines + 3
        assert len(digital_section.splitlines()) == row.digital_lines + 3
        assert print_section.endswith(f"${row.print_usd:,.2f}")
        assert digital_section.endswith(f"${row.digital_usd:,.2f}")
        assert footer.endswith(
            f"${row.total_usd:,.2f}\nRoyalty due: ${row.royalty_due:,.2f}\n"
        )


def test_author_folders_are_unique_for_edge_case_names(spark, tmp_path, outputs):
    last_names = {
        1: "2",
        12: None,
        3: "O'Ray/../Estate",
        4: "Ø" * 300,
        5: "a=b%c*:?\n",
        6: "",
    }
    write_royalty_statements(
        spark, write_one_book_per_author(tmp_path / "in", last_names), outputs=outputs
    )
    texts = read_statements(outputs)
    index_df = spark.read.csv(
        f"{outputs.statements_path(2020)}/*.csv", header=True, multiLine=True
    )
    index_rows = collect_tuples(index_df, "author_id", "folder")
    assert len(texts) == len(index_rows) == len(last_names)
    for author_id, folder in index_rows:
        assert (
            texts[folder.removeprefix("texts/")][0].splitlines()[1]
            == f"Author {author_id}"
        )


def test_rerun_overwrites_only_its_statement_year(spark, tmp_path, outputs):
    initial_dir = write_one_book_per_author(
        tmp_path / "before", {1: "A", 2: "B"}, years=("2019", "2020")
    )
    for year in (2019, 2020):
        settings = replace(DEFAULT_SETTINGS, statement_year=year)
        write_royalty_statements(spark, initial_dir, settings=settings, outputs=outputs)
    initial_statements = read_statements(outputs)
    write_royalty_statements(
        spark, write_one_book_per_author(tmp_path / "after", {1: "A"}), outputs=outputs
    )
    assert read_statements(outputs) == {"1A": initial_statements["1A"]}
    assert set(read_statements(outputs, 2019)) == {"1A", "2B"}


@pytest.mark.parametrize(("count", "parts"), [(3, 1), (100_001, 2)])
def test_index_locates_all_statement_parts(spark, tmp_path, outputs, count, parts):
    data_dir = write_tables(
        tmp_path / "in",
        authors=[dict(author_id=1, last_name="Lee", full_name="Ann Lee")],
        title_catalog=[dict(isbn_13=1, asin="B1")],
        print_sales=[dict(amount=10)],
        digital_sales=[dict(net_units_sold=n, amount=1) for n in range(count)],
    )
    write_royalty_statements(spark, data_dir, outputs=outputs)
    lines = []
    for number, part in enumerate(read_statements(outputs)["1Lee"], 1):
        title, name, *body_lines = part.splitlines()
        assert title.endswith(f"part {number} of {parts}") and name == "Ann Lee"
        lines += body_lines
    net_units = [int(line.split()[3]) for line in lines if line.startswith("USD")]
    assert sorted(net_units) == list(range(count))
    assert [line for line in lines if "$" in line] == [
        "Print subtotal: $10.00",
        f"Digital subtotal: ${count:,.2f}",
        f"Total net revenue: ${count + 10:,.2f}",
        f"Royalty due: ${0.3 * (count + 10):,.2f}",
    ]
    assert lines[-1].startswith("Royalty due")


def test_multipart_statement_matches_single_part_content(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        authors=[dict(author_id=1, full_name="Ann Lee")],
        title_catalog=[dict(isbn_13=1, asin="B1")],
        print_sales=[dict(amount=n) for n in range(300)],
        digital_sales=[dict(amount=n % 50) for n in range(900)],
    )
    inputs = Inputs(spark, data_dir)
    sources = inputs.sales, inputs.converted, inputs.catalog
    royalties_df = royalties.author_royalties(*sources, inputs["authors"], 2020, 0.3)
    lines_df = royalties.author_sales_lines(
        *sources, royalties_df, 2020, AUTHOR_DETAIL_COLUMNS
    )

    def render_and_summarize(**options):
        rendered_df = render_statements(
            royalties_df, lines_df, 2020, "Press", **options
        )
        rows = sorted(collect_tuples(rendered_df, "part", "section", "text"))
        body = "\n".join(text for _, section, text in rows if section != LETTERHEAD)
        sections = [section.splitlines() for section in body.split("\n\n")]
        header_count = sum(section == LETTERHEAD for _, section, _ in rows)
        return [
            (lines[:2], Counter(lines), lines[-1]) for lines in sections
        ], header_count

    (single_body, single_headers), (split_body, split_headers) = (
        render_and_summarize(),
        render_and_summarize(lines_per_part=100),
    )
    assert (
        split_body == single_body and single_headers == 1 and split_headers == 3 + 9 - 1
    )


def test_failed_task_leaves_no_partial_file_and_can_be_retried(tmp_path):
    folder = tmp_path / "100% Ann's #1"
    (folder / text_files.STAGING_FOLDER).mkdir(parents=True)

    def generate_batches(should_fail: bool):
        yield pa.record_batch({"file": ["a.txt", "b.txt"], "text": ["é", "one"]})
        if should_fail:
            raise InterruptedError
        yield pa.record_batch({"file": ["b.txt"], "text": ["two"]})

    def read_contents():
        return {
            file.name: file.read_text(encoding="utf-8") for file in folder.glob("*.txt")
        }

    with pytest.raises(InterruptedError):
        list(
            text_files.write_files(generate_batches(should_fail=True), f"file:{folder}")
        )
    assert read_contents() == {"a.txt": "é\n"}
    list(text_files.write_files(generate_batches(should_fail=False), f"file:{folder}"))
    assert read_contents() == {"a.txt": "é\n", "b.txt": "one\ntwo\n"}


def test_converts_hadoop_s3a_path_to_arrow_uri():
    assert text_files.to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
