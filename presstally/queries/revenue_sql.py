"""DuckDB SQL for the cross-channel revenue queries."""

from presstally.queries.inputs_sql import WITH_INPUTS, round_half_even, sum_money, units
from presstally.queries.titles_sql import FRONTLIST_SUMMARY

REVENUE_DASHBOARD = f"""{WITH_INPUTS},
figures AS (
    SELECT *,
        (SELECT {round_half_even(sum_money("usd"))}::BIGINT FROM enriched
            WHERE title IS NOT NULL AND report_year = '2021') AS in_print,
        (SELECT coalesce(sum(usd), 0) FROM store_lines WHERE report_year = '2021') AS in_store,
        (SELECT coalesce(sum(usd_revenue), 0) FROM direct_sales WHERE year(sale_date) = 2021)
            AS direct,
        (SELECT count(DISTINCT asin) + count(DISTINCT isbn) FROM digital_sales)
            AS distinct_products,
        (SELECT {units("net_units_sold")} FROM digital_sales) AS net_units
    FROM ({FRONTLIST_SUMMARY})
),
run_rate AS (
    SELECT *, (in_print + in_store + direct)::DOUBLE AS ytd_usd,
        ytd_usd * 365 / 212 AS annualized_usd, annualized_usd / 12 AS mrr_usd,
        10000 - mrr_usd AS gap_usd
    FROM figures
)
SELECT 10000::DOUBLE AS goal_usd, mrr_usd, gap_usd, in_print::DOUBLE AS print_ytd_usd,
    in_store::DOUBLE AS digital_ytd_usd, direct::DOUBLE AS direct_ytd_usd, ytd_usd, annualized_usd,
    distinct_products, net_units, frontlist_count, frontlist_monthly_usd, trimmed_mean,
    trunc(gap_usd / nullif(trimmed_mean, 0))::BIGINT AS titles_needed
FROM run_rate
"""

ACCOUNT_RUN_RATE = f"""{WITH_INPUTS},
amounts AS (
    SELECT account_id, 'print' AS channel, if(report_year = '2021', usd, 0) AS usd FROM print_usd
    UNION ALL SELECT account_id, 'digital', if(report_year = '2021', usd, 0) FROM store_lines
    UNION ALL SELECT account_id, 'direct', if(year(sale_date) = 2021, usd_revenue, 0)
    FROM direct_sales
)
SELECT account_id, {sum_money("if(channel = 'print', usd, 0)")} AS print_usd,
    {sum_money("if(channel = 'digital', usd, 0)")} AS digital_usd,
    {sum_money("if(channel = 'direct', usd, 0)")} AS direct_usd, {sum_money("usd")} AS ytd_usd,
    ytd_usd * 365 / 212 / 12 AS mrr_usd, 10000 - mrr_usd AS gap_usd
FROM amounts GROUP BY account_id
"""

UNIFIED_SALES_LEDGER = (
    f"{WITH_INPUTS} SELECT * REPLACE (usd::DOUBLE AS usd) FROM ledger"
)

CHANNEL_YEAR_REVENUE = f"""{WITH_INPUTS},
sums AS (
    SELECT coalesce(channel, 'all') AS channel, sale_year, count(*) AS lines, {sum_money("usd")} AS usd
    FROM ledger WHERE sale_year IS NOT NULL
    GROUP BY GROUPING SETS ((ledger.channel, sale_year), (sale_year))
)
SELECT s.*, s.usd / nullif(whole.usd, 0) AS share, s.usd / nullif(past.usd, 0) AS prior_year_ratio
FROM sums s
JOIN sums whole ON whole.channel = 'all' AND whole.sale_year = s.sale_year
LEFT JOIN sums past ON past.channel = s.channel AND past.sale_year = s.sale_year - 1
"""

MONTHLY_REVENUE_TREND = f"""{WITH_INPUTS},
amounts AS (
    SELECT account_id, month_start, usd AS in_store FROM store_lines
    UNION ALL BY NAME
    SELECT account_id, date_trunc('month', sale_date)::DATE AS month_start, usd_revenue AS direct
    FROM direct_sales
),
grid AS (
    SELECT account_id,
        unnest(generate_series(DATE '2015-01-01', DATE '2021-06-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM (SELECT DISTINCT account_id FROM amounts)
),
months AS (
    SELECT account_id, month_start, coalesce(sum(in_store), 0) AS in_store,
        coalesce(sum(direct), 0) AS direct
    FROM grid LEFT JOIN amounts USING (account_id, month_start) GROUP BY ALL
)
SELECT account_id, month_start, in_store::DOUBLE AS digital_usd, direct::DOUBLE AS direct_usd,
    CASE WHEN month_start >= DATE '2015-12-01' THEN sum(in_store + direct)
        OVER (PARTITION BY account_id ORDER BY month_start ROWS 11 PRECEDING)
    END::DOUBLE AS trailing_12_usd
FROM months
"""

EDITION_NET_EARNINGS = f"""{WITH_INPUTS},
credited AS (
    SELECT row_ord, usd AS in_print FROM print_usd LEFT JOIN first_by_isbn USING (isbn_13)
    UNION ALL BY NAME
    SELECT coalesce(a.row_ord, i.row_ord) AS row_ord, usd AS in_store
    FROM store_lines s
    LEFT JOIN first_by_asin a ON a.asin = s.asin
    LEFT JOIN first_by_isbn i ON i.isbn_13::VARCHAR = replace(s.isbn, '-', '')
    UNION ALL BY NAME
    SELECT row_ord, usd_revenue AS direct FROM direct_sales LEFT JOIN first_by_isbn USING (isbn_13)
    UNION ALL BY NAME
    SELECT row_ord FROM entries
),
earned AS (
    SELECT row_ord, coalesce(sum(in_print), 0) AS p, coalesce(sum(in_store), 0) AS s,
        coalesce(sum(direct), 0) AS d
    FROM credited GROUP BY row_ord
),
shared AS (
    SELECT *, if(author_id IN (SELECT author_id FROM authors), 0.3 * (p + s), 0) AS share
    FROM earned LEFT JOIN entries USING (row_ord)
)
SELECT row_ord, title, p::DOUBLE AS print_usd, s::DOUBLE AS digital_usd, d::DOUBLE AS direct_usd,
    (p + s + d)::DOUBLE AS total_usd, share::DOUBLE AS author_share_usd,
    (p + s + d - share)::DOUBLE AS net_usd
FROM shared
"""
