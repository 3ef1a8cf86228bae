"""DuckDB CTEs and SQL helpers shared by the other `*_sql` modules.

The SQL applies the business rules row by row, without the pre-aggregation that the Spark plans
use, so it serves as an independent check on their results.
"""

from presstally.functions.periods import MONTH_NAMES

FOREIGN = "'GBP', 'EUR', 'JPY', 'INR', 'CAD', 'BRL', 'MXN', 'AUD'"
YEARS = range(2015, 2022)


def round_half_even(expr: str) -> str:
    return f"CASE WHEN abs({expr} - trunc({expr})) = 0.5 THEN 2 * round({expr} / 2) ELSE round({expr}) END"


def round_to_cents(expr: str) -> str:
    """Return SQL that casts `expr` to double and rounds it half to even to cents, as a decimal."""
    return f"({round_half_even(f'(({expr})::DOUBLE * 100)')}::BIGINT * 0.01)::DECIMAL(28, 4)"


def sum_money(expr: str) -> str:
    """Return SQL for the exact sum of `expr`, or 0 for empty input, cast to double."""
    return f"coalesce(sum({expr}), 0)::DOUBLE"


def units(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def percentile(column: str, percent: int) -> str:
    """Return a SQL aggregate that interpolates linearly at position p * (n - 1), with p exact."""
    sorted_values = (
        f"list({column}::DOUBLE ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    )
    position = f"({percent} * (count({column}) - 1))"
    lower = f"({sorted_values})[{position} // 100 + 1]"
    upper = f"({sorted_values})[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100 / 100))"


def statistics(
    relation: str, measures: tuple[str, ...], percents: tuple[int, ...]
) -> str:
    """Return SQL that selects one row of summary statistics per measure of `relation`."""
    return " UNION ALL ".join(
        f"""SELECT '{m}' AS measure, count({m}) AS n, avg({m}::DOUBLE) AS mean,
            stddev_samp({m}::DOUBLE) AS stddev, min({m})::DOUBLE AS minimum,
            {", ".join(f"{percentile(m, p)} AS p{p:02d}" for p in percents)},
            max({m})::DOUBLE AS maximum
        FROM {relation}""" for m in measures
    )


_SALE_YEAR = (
    "CASE WHEN regexp_matches(report_year, '^[0-9]{4}') THEN report_year[:4]::INT END"
)

WITH_INPUTS = f"""
WITH RECURSIVE
entries AS (
    SELECT row_ord, isbn_13, asin, product_id, title, product_line, pub_date,
        CASE royaltied WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS royaltied,
        CASE public_domain WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS public_domain,
        author_id, list_price,
        {round_to_cents("(DATE '2021-08-01' - pub_date) / 30.436875::DOUBLE")}::DOUBLE AS months_in_print
    FROM title_catalog
),
first_by_asin AS (
    FROM entries QUALIFY row_number() OVER (PARTITION BY asin ORDER BY row_ord) = 1
),
first_by_isbn AS (
    FROM entries QUALIFY row_number() OVER (PARTITION BY isbn_13 ORDER BY row_ord) = 1
),
roster AS (
    FROM authors QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY row_ord) = 1
),
rates AS (
    SELECT rate_month, upper(code) AS currency, usd_rate
    FROM fx_rates UNPIVOT (usd_rate FOR code IN (gbp, eur, jpy, inr, cad, brl, mxn, aud))
    WHERE isfinite(usd_rate)
),
print_usd AS (
    SELECT *, {_SALE_YEAR} AS sale_year,
        CASE WHEN currency = 'GBP' THEN {round_to_cents("amount::DOUBLE * 1.25")} ELSE amount END AS usd
    FROM print_sales
),
print_lines AS (
    SELECT * REPLACE (coalesce(isbn_13, 0) AS isbn_13, coalesce(net_quantity, 0) AS net_quantity)
    FROM print_usd
),
store_months AS (
    SELECT *, {_SALE_YEAR} AS sale_year,
        CASE WHEN regexp_full_match(report_year, '[0-9]{{4}}') AND report_year <> '0000' THEN
            make_date(report_year::INT, list_position({MONTH_NAMES}, lower(report_month)), 1)
        END AS month_start
    FROM digital_sales
),
store_rates AS (
    SELECT d.*, CASE WHEN d.currency = 'USD' THEN 1 ELSE r.usd_rate END AS usd_rate,
        coalesce(d.currency IN ('USD', {FOREIGN}), false) AS is_known
    FROM store_months d
    LEFT JOIN rates r ON r.rate_month = d.month_start AND r.currency = d.currency
),
store_lines AS (
    SELECT *, units_sold - units_refunded AS net_units,
        CASE WHEN is_known THEN {round_to_cents("amount::DOUBLE * usd_rate")} ELSE 0 END AS usd,
        CASE WHEN NOT is_known THEN 'unknown_currency' WHEN usd_rate IS NULL THEN 'no_rate'
            ELSE 'converted' END AS fx_status
    FROM store_rates
),
enriched AS (
    SELECT file_path, row_no, row_ord, isbn_13, report_year, p.title, author, page_count, currency,
        net_quantity, amount, usd, c.title AS catalog_title, asin, product_id, product_line,
        pub_date, author_id, list_price, royaltied, public_domain, months_in_print
    FROM print_lines p FULL JOIN entries c USING (isbn_13)
),
title_years AS (
    SELECT *, {round_to_cents("usd::DOUBLE / nullif(months_in_print, 0)")} AS monthly_avg
    FROM (
        SELECT title, author, isbn_13, page_count, report_year, product_line, royaltied,
            public_domain, author_id, list_price, months_in_print,
            {units("net_quantity")} AS units, coalesce(sum(usd), 0) AS usd
        FROM enriched GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL
),
frontlist AS (FROM title_years WHERE months_in_print < 12),
band AS (
    SELECT {percentile("usd", 5)} AS p05_usd, {percentile("usd", 95)} AS p95_usd FROM frontlist
),
banded AS (
    SELECT *, usd::DOUBLE > (SELECT p05_usd FROM band) AND usd::DOUBLE < (SELECT p95_usd FROM band)
        AS in_band
    FROM frontlist
),
author_lines AS (
    SELECT author_id, 'print' AS channel, report_year, p.title, product_id AS product, currency,
        net_quantity AS units, usd, received_at
    FROM print_lines p JOIN entries USING (isbn_13) WHERE author_id IS NOT NULL
    UNION ALL
    SELECT author_id, 'digital', report_year, d.title, asin, currency, net_units_sold, usd,
        received_at
    FROM store_lines d JOIN first_by_asin USING (asin) WHERE author_id IS NOT NULL
),
ledger AS (
    SELECT 'print' AS channel, account_id, sale_year, isbn_13::VARCHAR AS product,
        net_quantity AS units, usd
    FROM print_usd
    UNION ALL
    SELECT 'digital', account_id, sale_year, coalesce(asin, isbn), net_units_sold, usd
    FROM store_lines
    UNION ALL
    SELECT 'direct', account_id, year(sale_date)::INT, isbn_13::VARCHAR, quantity, usd_revenue
    FROM direct_sales
)
"""
