"""DuckDB SQL for the final results of the streaming jobs."""

from presstally.queries.inputs_sql import WITH_INPUTS, round_to_cents, sum_money, units

STREAM_DIGITAL_MONTH_TOTALS = f"""{WITH_INPUTS}
SELECT month_start, marketplace, count(*) AS lines, {units("net_units_sold")} AS net_units,
    {sum_money("usd")} AS usd
FROM (SELECT DISTINCT * FROM store_lines) GROUP BY month_start, marketplace
"""

STREAM_LATEST_WORKBOOKS = f"""{WITH_INPUTS},
lines AS (
    SELECT *, first(file_path) OVER (PARTITION BY account_id, month_start
        ORDER BY received_at DESC, file_path DESC) AS latest
    FROM (SELECT DISTINCT * FROM store_months WHERE month_start IS NOT NULL)
)
SELECT account_id, month_start, latest AS file_path, count(DISTINCT lines.file_path) AS versions,
    count(*) FILTER (lines.file_path = latest) AS lines,
    {units("if(lines.file_path = latest, net_units_sold, 0)")} AS net_units
FROM lines GROUP BY account_id, month_start, latest
"""

STREAM_DIRECT_DAILY_REVENUE = f"""
SELECT sale_date, count(*) AS entries, {units("quantity")} AS units, {sum_money("usd_revenue")} AS usd,
    count(*) FILTER (entered_at::DATE - sale_date > 30) AS late_entries
FROM direct_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

STREAM_AUTHOR_ACCRUALS = f"""{WITH_INPUTS}
SELECT *, {round_to_cents("usd * 0.3::DOUBLE")}::DOUBLE AS accrued FROM (
    SELECT author_id, report_year, count(*) AS lines, {sum_money("usd")} AS usd
    FROM author_lines WHERE report_year IS NOT NULL GROUP BY author_id, report_year
)
"""
