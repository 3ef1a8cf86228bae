"""DuckDB reference SQL for the digital sales queries."""

from presstally.queries.inputs_sql import WITH_INPUTS, round_half_even, sum_money, units

DIGITAL_TITLE_TOTALS = f"""{WITH_INPUTS}
SELECT title, count(*) AS lines, {units("net_units")} AS net_units,
    {units("net_units_sold")} AS net_units_sold, {sum_money("usd")} AS usd
FROM store_lines WHERE title IS NOT NULL GROUP BY title
"""

TOP_DIGITAL_TITLES = f"""
SELECT row_number() OVER (ORDER BY usd DESC, title)::INT AS rank, title, net_units, usd
FROM ({DIGITAL_TITLE_TOTALS}) QUALIFY rank <= 10
"""

DIGITAL_LINES_PER_MONTH = """
SELECT report_month, count(*) AS lines FROM digital_sales
WHERE report_month IS NOT NULL GROUP BY report_month
"""

DIGITAL_DASHBOARD = f"""{WITH_INPUTS}
SELECT {sum_money("usd")} AS digital_usd,
    '$' || format('{{:,}}', {round_half_even("digital_usd")}::BIGINT) AS earnings_text,
    count(DISTINCT asin) AS distinct_asins,
    count(DISTINCT asin) + count(DISTINCT isbn) AS distinct_products,
    {units("net_units_sold")} AS net_units
FROM store_lines
"""

LAUNCH_COHORT_CURVES = f"""{WITH_INPUTS},
launched AS (
    SELECT asin, pub_date, year(pub_date)::INT AS cohort_year FROM first_by_asin
    WHERE asin IS NOT NULL AND year(pub_date) BETWEEN 2015 AND 2021
),
grid AS (
    SELECT *, unnest(range(24))::INT AS age_months
    FROM (SELECT cohort_year, count(*) AS products FROM launched GROUP BY 1)
),
sold AS (
    SELECT cohort_year,
        date_diff('month', date_trunc('month', pub_date), month_start) AS age_months,
        {units("net_units_sold")} AS n
    FROM store_months JOIN launched USING (asin) GROUP BY ALL
)
SELECT cohort_year, grid.age_months, products, coalesce(n, 0) AS net_units,
    sum(coalesce(n, 0)) OVER (PARTITION BY cohort_year ORDER BY grid.age_months)::BIGINT
        AS cumulative_units,
    cumulative_units / products AS units_per_product
FROM grid LEFT JOIN sold USING (cohort_year, age_months)
"""

_WITH_PRODUCT_MONTHS = f"""{WITH_INPUTS},
cells AS MATERIALIZED (
    SELECT asin, month_start, {units("units_sold")} AS sold, {units("units_refunded")} AS refunded
    FROM store_months WHERE asin IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
)"""

REFUND_SPIKES = f"""{_WITH_PRODUCT_MONTHS}
SELECT c.asin, c.month_start, c.sold, c.refunded,
    {units("past.sold")} AS prior_sold, {units("past.refunded")} AS prior_refunded
FROM cells c JOIN cells past
    ON past.asin = c.asin AND date_diff('month', past.month_start, c.month_start) BETWEEN 1 AND 6
GROUP BY ALL
HAVING c.refunded >= 5 AND prior_sold > 0 AND c.refunded * prior_sold > 3 * prior_refunded * c.sold
"""

_ITERATION_CTES = "".join(f""",
level_{n} AS MATERIALIZED (
    SELECT asin, sum(sold) / sum(factor) AS level
    FROM selling JOIN index_{n - 1} USING (month_start) GROUP BY asin
),
index_{n} AS MATERIALIZED (
    SELECT month_start, count(*) AS products, sum(sold)::BIGINT AS units,
        sum(sold) / sum(level) AS factor
    FROM selling JOIN level_{n} USING (asin) GROUP BY month_start
)""" for n in range(1, 11))

SAME_TITLE_DEMAND_INDEX = f"""{_WITH_PRODUCT_MONTHS},
selling AS MATERIALIZED (FROM cells WHERE sold > 0),
index_0 AS (SELECT DISTINCT month_start, 1::DOUBLE AS factor FROM selling){_ITERATION_CTES}
SELECT month_start, products, units, factor / avg(factor) OVER () AS demand_index FROM index_10
"""

EBOOK_PRICE_ELASTICITY = f"""{WITH_INPUTS},
observed AS (
    SELECT asin, [asin, marketplace, currency, report_year] AS cell,
        ln(offer_price) - avg(ln(offer_price)) OVER cell AS x,
        if(min(units_sold) OVER cell = max(units_sold) OVER cell, 0,
            ln(units_sold) - avg(ln(units_sold)) OVER cell) AS y
    FROM (SELECT DISTINCT * FROM digital_sales)
    WHERE sheet = 'e-books' AND offer_price > 0 AND units_sold > 0
        AND asin || marketplace || currency || report_year IS NOT NULL
    WINDOW cell AS (PARTITION BY asin, marketplace, currency, report_year)
    QUALIFY min(offer_price) OVER cell < max(offer_price) OVER cell
),
fitted AS (
    SELECT product_line, cell, x, y, sum(x * y) OVER line / sum(x * x) OVER line AS slope
    FROM observed LEFT JOIN first_by_asin USING (asin)
    WINDOW line AS (PARTITION BY product_line)
)
SELECT product_line, count(DISTINCT cell) AS cells, count(*) AS observations,
    any_value(slope) AS elasticity,
    sqrt(sum((y - slope * x) ** 2) / nullif((observations - cells - 1) * sum(x * x), 0))
        AS std_error
FROM fitted GROUP BY product_line
"""
