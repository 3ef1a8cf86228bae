"""Check that every file in a delivery folder is loaded or reported. File errors are synthetic."""

from pathlib import Path

import pytest

from presstally import cli
from presstally.sources.files import DEFAULT_ACCOUNT, read_folder, with_office_kind
from tests.files import make_deliveries_df, make_print_report, make_store_workbook, xlsx
from tests.helpers import read_export, table, collect_tuples, values

COMMON_ARGS = ["--as-of", "2021-08-01", "--spot-rate", "GBP=1.25"]
REPORT = make_print_report("isbn_13|YTD_pub_comp", "1|95", "|95")
WORKBOOK = make_store_workbook("May 2020", 1)
CATALOG = xlsx([["isbn_13", "ASIN", "royaltied_author_id"], [1, "B1", 7]])
ROSTER = xlsx([["royaltied_author_id", "Last name"], [7, "Lee"]])
RATES = b",GBP\n2020-05-01,1.2\n"


def write_input_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_cli_accepts_separate_path_per_input(spark, tmp_path, outputs):
    contents = {
        "a/2020.xls": REPORT,
        "b/1.xlsx": WORKBOOK,
        "c.xlsx": CATALOG,
        "d/x.xlsx": ROSTER,
    }
    input_dir = write_input_files(tmp_path / "home", contents | {"e.csv": RATES})
    input_paths = {
        "print-reports": "a",
        "workbooks": "b",
        "catalog": "c.xlsx",
        "roster": "d",
    }
    path_args = [
        f"--{option}={input_dir}/{path}"
        for option, path in (input_paths | {"rates": "e.csv"}).items()
    ]
    cli.main(
        ["publisher-reports", *path_args, "--output", outputs.root, *COMMON_ARGS], spark
    )
    (royalty_row,) = read_export(
        outputs.root, f"author_royalties/account_id={DEFAULT_ACCOUNT}"
    )
    assert (royalty_row["author_id"], float(royalty_row["royalty_due"])) == ("7", 29.25)
    with pytest.raises(SystemExit, match="either --files"):
        cli.main(
            [
                "publisher-reports",
                *path_args,
                "--files",
                input_dir,
                "--output",
                input_dir,
                *COMMON_ARGS,
            ],
            spark,
        )


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_folder(spark, str(tmp_path)).collect() == []


def test_office_file_kind_matches_whole_word_in_filename(spark):
    expected = {
        "2020 FX.csv": "rates",
        "DirectSales.xlsx": "direct",
        "titles/corporate.xlsx": None,
    }
    files_df = with_office_kind(make_deliveries_df(spark, dict.fromkeys(expected, b"")))
    assert dict(collect_tuples(files_df, "file_path", "kind")) == expected
