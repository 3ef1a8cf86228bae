import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from presstally.functions import money, parsing, periods, text
from presstally.operators.reshape import literal_rows
from presstally.settings import Settings
from tests.helpers import values


def apply(spark, column_fn, inputs, data_type="string"):
    df = literal_rows(spark, [(value,) for value in inputs], f"value {data_type}")
    return values(df.select(column_fn(F.col("value")).alias("result")), "result")


def check(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_round_cents_rounds_scaled_double_half_to_even(spark):
    cases = {
        0.125: 0.12,
        1.015: 1.01,
        0.545: 0.55,
        -0.125: -0.12,
        -0.001: 0,
        None: None,
    }
    check(spark, money.round_cents, cases, "double")


def test_round_cents_matches_numpy_on_near_ties(spark):
    rng = random.Random(1)
    amounts = [rng.randrange(-(10**9), 10**9, 5) / 100 * 0.3 for _ in range(5000)]
    assert (
        apply(spark, money.round_cents, amounts, "double")
        == np.round(amounts, 2).tolist()
    )


def test_format_money(spark):
    cases = {
        -1234.6: "$-1,235",
        2.5: "$2",
        3.5: "$4",
        -0.4: "$0",
        1e6: "$1,000,000",
        None: None,
    }
    check(spark, money.format_money, cases, "double")
    check(
        spark, lambda usd: money.format_money(usd, 2), {1234.5: "$1,234.50"}, "double"
    )


def test_numeric_parsers_accept_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["n/a", " 3", "3\n", "1e3", "1,000", "", ".", "-", "٣", "9" * 30, None]
    )
    check(
        spark,
        parsing.parse_integer,
        {"3.0": 3, "-3.9": -3, "+07": 7, "-.5": 0, "4.": 4} | invalid_cases,
    )
    check(
        spark,
        parsing.parse_amount,
        {"-0.1234": -0.1234, "14.680000000000001": 14.68} | invalid_cases,
    )


def test_parse_date_accepts_iso_and_us_formats(spark):
    valid_cases = dict.fromkeys(
        ["2020-03-05", "3/5/2020", "03/05/2020"], date(2020, 3, 5)
    )
    invalid_cases = dict.fromkeys(
        ["TBD", "2020", "2020-3-5", "2021-02-29", "13/5/2020", "3/5/20", "0000-01-01"]
    )
    check(spark, parsing.parse_date, valid_cases | invalid_cases)


def test_parse_flag_requires_exact_match(spark):
    check(
        spark,
        parsing.parse_flag,
        {"TRUE": True, "FALSE": False, "true": None, "TRUE ": None},
    )


def test_month_start_requires_full_month_name_and_four_digit_year(spark):
    march = date(2020, 3, 1)
    month_cases = {
        "March": march,
        "mARCH": march,
        "Mar": None,
        "March ": None,
        "Aprıl": None,
        None: None,
    }
    check(spark, lambda name: periods.month_start(name, F.lit("2020")), month_cases)
    invalid_years = dict.fromkeys(
        ["20", "02020", "2020\n", "+202", " 202", "２０２０", "0000", "", None]
    )
    check(
        spark,
        lambda year: periods.month_start(F.lit("March"), year),
        {"2020": march} | invalid_years,
    )


def test_extracts_leading_year_from_label(spark):
    check(
        spark,
        periods.leading_year,
        {"2020 (1)": 2020, "0999": 999, "x2020": None, "202": None},
    )


def test_months_in_print_uses_average_month_length(spark):
    cases = {
        date(2020, 8, 1): 11.99,
        date(2020, 7, 31): 12.02,
        date(2021, 9, 1): -1.02,
        None: None,
    }
    check(
        spark,
        lambda pub_date: periods.months_in_print(pub_date, date(2021, 8, 1)),
        cases,
        "date",
    )


def test_year_progress():
    assert periods.year_progress(date(2020, 12, 1)) == (
        2020,
        date(2020, 1, 1),
        335,
        365 / 335,
    )
    assert periods.year_progress(date(2021, 1, 1)).annualizer is None


@pytest.mark.parametrize(
    ("as_of", "month"),
    [
        (date(2021, 8, 1), date(2021, 6, 1)),
        (date(2021, 2, 28), date(2020, 12, 1)),
    ],
)
def test_last_reported_month(as_of, month):
    assert Settings(as_of, 2020, {}).last_reported_month == month


def test_title_suffix_counts_code_points(spark):
    check(
        spark, text.title_suffix, {"Short": "Short", "x" + "📘" * 25: "📘" * 25, "": ""}
    )


def test_name_variants_normalize_to_same_key(spark):
    variants = dict.fromkeys(
        ["O'Hara, Zoë", "ZOE OHARA", "Zoë  O’Hara", "Zøe O-Hara"], "zoeohara"
    )
    check(spark, text.name_key, variants | {"?": None, None: None, "李 明": "李明"})
