"""DuckDB SQL for the data quality checks on loaded sales."""

from presstally.queries.inputs_sql import FOREIGN, WITH_INPUTS, sum_money, units

PRINT_REVENUE_RECONCILIATION = f"""{WITH_INPUTS},
pairs AS (
    SELECT report_year, usd, row_ord,
        row_number() OVER (PARTITION BY file_path, row_no) = 1 AS is_first,
        title IS NULL OR author IS NULL OR page_count IS NULL OR product_line IS NULL
            OR author_id IS NULL OR list_price IS NULL OR pub_date IS NULL OR royaltied IS NULL
            OR public_domain IS NULL AS lacks_key
    FROM enriched WHERE file_path IS NOT NULL
)
SELECT report_year, {sum_money("if(is_first, usd, 0)")} AS source_usd,
    {sum_money("if(row_ord IS NULL, usd, 0)")} AS uncatalogued_usd,
    {sum_money("if(is_first, 0, usd)")} AS multiplied_usd,
    {sum_money("if(row_ord IS NOT NULL AND lacks_key, usd, 0)")} AS dropped_usd,
    {sum_money("if(lacks_key, 0, usd)")} AS reported_usd
FROM pairs GROUP BY report_year
"""

UNCATALOGUED_PRINT_SALES = f"""{WITH_INPUTS},
orphans AS (
    SELECT *, count(*) OVER (PARTITION BY isbn_13, title) AS frequency
    FROM print_lines ANTI JOIN title_catalog USING (isbn_13)
)
SELECT isbn_13, first(title ORDER BY frequency DESC, title) FILTER (title IS NOT NULL) AS title,
    count(*) AS lines, {units("net_quantity")} AS units, {sum_money("usd")} AS usd,
    min(report_year) AS first_year, max(report_year) AS last_year
FROM orphans GROUP BY isbn_13
"""

DORMANT_EDITIONS = f"""{WITH_INPUTS},
sold AS (
    SELECT row_ord, sale_year FROM entries JOIN print_usd USING (isbn_13) WHERE net_quantity > 0
    UNION ALL
    SELECT row_ord, year(sale_date) FROM entries JOIN direct_sales USING (isbn_13)
    WHERE quantity > 0
    UNION ALL
    SELECT row_ord, sale_year FROM entries JOIN store_months USING (asin) WHERE net_units_sold > 0
    UNION ALL
    SELECT row_ord, sale_year
    FROM entries JOIN store_months ON replace(isbn, '-', '') = isbn_13::VARCHAR
    WHERE net_units_sold > 0
)
SELECT row_ord, isbn_13, title, pub_date, max(sale_year)::INT AS last_sale_year
FROM entries LEFT JOIN sold USING (row_ord) WHERE pub_date < DATE '2020-01-01'
GROUP BY ALL HAVING last_sale_year IS NULL OR last_sale_year < 2020
"""

VALIDATE_DIGITAL_LINES = f"""{WITH_INPUTS}
SELECT file_path, sheet, row_no, copies, concat_ws(',',
        CASE WHEN month_start IS NULL THEN 'bad_period' END,
        CASE WHEN amount IS NULL THEN 'no_amount' END,
        CASE WHEN asin IS NULL AND isbn IS NULL THEN 'no_product' END,
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN units_sold - units_refunded <> net_units_sold THEN 'units_mismatch' END,
        CASE WHEN currency IS NULL OR currency NOT IN ('USD', {FOREIGN}) THEN 'unknown_currency' END
    ) AS reasons
FROM (SELECT *, count(*) AS copies FROM store_months GROUP BY ALL) WHERE reasons <> ''
"""

DUPLICATE_WORKBOOKS = f"""{WITH_INPUTS},
books AS (
    SELECT account_id, month_start, file_path, min(received_at) AS received_at, count(*) AS lines,
        {units("net_units_sold")} AS net_units,
        list_sort(list((sheet, title, asin, isbn, net_units_sold, currency, amount))) AS content
    FROM (SELECT DISTINCT * FROM store_months WHERE month_start IS NOT NULL) GROUP BY 1, 2, 3
)
SELECT account_id, month_start, file_path, first(file_path) OVER arrival AS original_path, lines,
    net_units, content IS NOT DISTINCT FROM first(content) OVER arrival AS identical
FROM books WINDOW arrival AS (PARTITION BY account_id, month_start ORDER BY received_at, file_path)
QUALIFY row_number() OVER arrival > 1
"""

MISSING_REPORT_MONTHS = f"""{WITH_INPUTS},
present AS (
    SELECT DISTINCT account_id, month_start FROM store_months WHERE month_start IS NOT NULL
),
expected AS (
    SELECT account_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM present GROUP BY account_id
),
absent AS (
    SELECT *, year(month_start) * 12 + month(month_start)
        - row_number() OVER (PARTITION BY account_id ORDER BY month_start) AS run
    FROM expected ANTI JOIN present USING (account_id, month_start)
)
SELECT account_id, min(month_start) AS gap_start, max(month_start) AS gap_end,
    count(*)::INT AS months
FROM absent GROUP BY account_id, run
"""
