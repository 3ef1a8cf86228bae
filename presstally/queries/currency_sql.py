"""DuckDB reference SQL for the currency queries."""

from presstally.queries.inputs_sql import FOREIGN, WITH_INPUTS, sum_money
from presstally.sources.schemas import RATE_CURRENCIES

CONVERT_DIGITAL_SALES = f"""{WITH_INPUTS}
SELECT file_path, sheet, row_no, report_year, month_start, currency, amount::DOUBLE AS amount,
    net_units, usd_rate, usd::DOUBLE AS usd, fx_status
FROM store_lines
"""

MISSING_FX_RATES = f"""{WITH_INPUTS}
SELECT month_start, currency, count(*) AS lines, {sum_money("amount")} AS amount
FROM store_lines WHERE fx_status = 'no_rate' GROUP BY ALL
"""

UNCONVERTED_REVENUE = f"""{WITH_INPUTS}
SELECT 'print' AS channel, 'taken_as_usd' AS reason, currency, count(*) AS lines,
    {sum_money("amount")} AS amount
FROM print_sales WHERE currency IS NULL OR currency NOT IN ('USD', 'GBP') GROUP BY currency
UNION ALL
SELECT 'digital', fx_status, currency, count(*), {sum_money("amount")}
FROM store_lines WHERE fx_status <> 'converted' GROUP BY fx_status, currency
"""

PRINT_FX_RESTATEMENT = f"""{WITH_INPUTS},
sums AS (
    SELECT sale_year, currency, {sum_money("amount")} AS amount, {sum_money("usd")} AS reported_usd
    FROM print_usd WHERE sale_year IS NOT NULL GROUP BY ALL
),
rated AS (
    SELECT *, CASE WHEN currency = 'USD' THEN 1 ELSE (
        SELECT avg(usd_rate) FROM rates r
        WHERE r.currency = s.currency AND year(rate_month) = s.sale_year
    ) END AS year_rate
    FROM sums s
)
SELECT *, amount * year_rate AS restated_usd FROM rated
"""

CONSTANT_CURRENCY_REVENUE = f"""{WITH_INPUTS}
SELECT sale_year, d.currency, count(*) AS lines, {sum_money("amount")} AS amount,
    {sum_money("amount * own.usd_rate")} AS actual_usd,
    {sum_money("amount * earlier.usd_rate")} AS constant_usd
FROM store_months d
JOIN rates own ON own.currency = d.currency AND own.rate_month = month_start
JOIN rates earlier
    ON earlier.currency = d.currency AND earlier.rate_month = month_start - INTERVAL 12 MONTH
GROUP BY ALL
"""


def _with_quoted_rates(months_sql: str) -> str:
    return f"""{WITH_INPUTS},
cells AS (SELECT rate_month::DATE AS rate_month, unnest([{FOREIGN}]) AS currency FROM ({months_sql})),
quoted AS (
    SELECT c.rate_month, c.currency, q.usd_rate, q.quote_date
    FROM cells c
    ASOF LEFT JOIN (SELECT DISTINCT * FROM fx_quotes WHERE isfinite(usd_rate)) q
        ON c.currency = q.currency AND c.rate_month >= q.quote_date
)"""


def _month_series_sql(end_date: str) -> str:
    series = f"generate_series(DATE '2015-01-01', DATE '{end_date}', INTERVAL 1 MONTH)"
    return f"SELECT unnest({series}) AS rate_month"


_RATE_PIVOT_COLUMNS = ", ".join(
    f"max(usd_rate) FILTER (currency = '{code}') AS {code.lower()}"
    for code in RATE_CURRENCIES
)

BUILD_FX_TABLE = f"""{_with_quoted_rates(_month_series_sql("2020-12-01"))}
SELECT rate_month, {_RATE_PIVOT_COLUMNS} FROM quoted GROUP BY rate_month
"""

_UPDATED_MONTHS = (
    _month_series_sql("2021-08-01") + " UNION SELECT rate_month FROM fx_rates"
)

UPDATE_FX_TABLE = f"""{_with_quoted_rates(_UPDATED_MONTHS)}
SELECT rate_month, currency, coalesce(r.usd_rate, q.usd_rate) AS usd_rate,
    CASE WHEN r.usd_rate IS NOT NULL THEN 'stored' WHEN q.usd_rate IS NOT NULL THEN 'quote'
        ELSE 'missing' END AS source,
    CASE WHEN r.usd_rate IS NULL THEN quote_date END AS quote_date
FROM quoted q LEFT JOIN rates r USING (rate_month, currency)
"""
