"""DuckDB SQL for the print edition queries."""

from presstally.queries.inputs_sql import WITH_INPUTS, sum_money, statistics, units

_MEASURES = ("units", "usd", "monthly_avg")
_MEASURE_SELECT_LIST = "units, usd::DOUBLE AS usd, monthly_avg::DOUBLE AS monthly_avg"
_SUM_AGGREGATES = f"{units('units')} AS units, {sum_money('usd')} AS usd, {sum_money('monthly_avg')} AS monthly_avg"

TITLE_YEAR_SALES = f"""{WITH_INPUTS}
SELECT * EXCLUDE (units, usd, monthly_avg) REPLACE (list_price::DOUBLE AS list_price), {_MEASURE_SELECT_LIST}
FROM title_years
"""

TOP_TITLE_YEARS = f"""{WITH_INPUTS}
SELECT row_number() OVER (ORDER BY monthly_avg DESC NULLS LAST, title, isbn_13, report_year,
        months_in_print, usd, units)::INT AS rank,
    title, isbn_13, report_year, months_in_print, {_MEASURE_SELECT_LIST}
FROM title_years QUALIFY rank <= 10
"""

_STATISTICS_ARGS = (
    (*_MEASURES, "months_in_print", "page_count", "list_price"),
    (5, 25, 50, 75, 95),
)

TITLE_YEAR_STATISTICS = f"""{WITH_INPUTS}
SELECT 'all' AS scope, * FROM ({statistics("title_years", *_STATISTICS_ARGS)})
UNION ALL
SELECT 'frontlist', * FROM ({statistics("frontlist", *_STATISTICS_ARGS)})
"""

FRONTLIST_REPORT = f"""{WITH_INPUTS}
SELECT title, isbn_13, report_year, product_line, months_in_print, {_MEASURE_SELECT_LIST}, in_band FROM banded
"""

FRONTLIST_SUMMARY = f"""{WITH_INPUTS}
SELECT count(*) AS frontlist_count, {sum_money("monthly_avg")} AS frontlist_monthly_usd,
    (SELECT p05_usd FROM band) AS p05_usd, (SELECT p95_usd FROM band) AS p95_usd,
    count(*) FILTER (in_band) AS band_count, avg(monthly_avg) FILTER (in_band) AS trimmed_mean
FROM banded
"""

TYPICAL_FRONTLIST_STATISTICS = f"""{WITH_INPUTS},
typical AS (FROM banded WHERE in_band)
{statistics("typical", _MEASURES, (50,))}
"""

PRODUCT_LINE_TOTALS = f"""{WITH_INPUTS}
SELECT product_line, {_SUM_AGGREGATES} FROM title_years GROUP BY product_line
"""

JUMBO_REPORT = f"""{WITH_INPUTS}
SELECT title, right(title, 25) AS label, {_SUM_AGGREGATES}
FROM title_years WHERE page_count >= 800 OR list_price >= 99 GROUP BY title
"""

JUMBO_STATISTICS = (
    f"WITH jumbo AS ({JUMBO_REPORT}) {statistics('jumbo', _MEASURES, (25, 50, 75))}"
)

TOP_EDITIONS_PER_LINE = f"""{WITH_INPUTS},
editions AS (
    SELECT product_line, report_year, isbn_13, coalesce(sum(usd), 0) AS earned
    FROM print_usd JOIN first_by_isbn USING (isbn_13) WHERE product_line IS NOT NULL GROUP BY ALL
)
SELECT product_line, report_year,
    row_number() OVER (line_year ORDER BY earned DESC, isbn_13)::INT AS rank, isbn_13,
    earned::DOUBLE AS usd, earned::DOUBLE / nullif(sum(earned) OVER line_year, 0)::DOUBLE AS share
FROM editions WINDOW line_year AS (PARTITION BY product_line, report_year) QUALIFY rank <= 3
"""

REVENUE_CONCENTRATION = f"""{WITH_INPUTS},
earners AS (
    SELECT isbn_13, sum(usd) AS earned FROM print_usd WHERE isbn_13 IS NOT NULL
    GROUP BY isbn_13 HAVING earned > 0
)
SELECT isbn_13, row_number() OVER so_far AS rank, earned::DOUBLE AS usd,
    (sum(earned) OVER so_far)::DOUBLE / (sum(earned) OVER ())::DOUBLE AS cumulative_share,
    (sum(earned) OVER so_far - earned) * 5 < sum(earned) OVER () * 4 AS in_head
FROM earners WINDOW so_far AS (ORDER BY earned DESC, isbn_13)
"""

SALES_DECAY_FIT = f"""{WITH_INPUTS},
sold AS (
    SELECT isbn_13, sale_year, sum(net_quantity) AS n FROM print_usd
    WHERE report_year IN ('2015', '2016', '2017', '2018', '2019', '2020') GROUP BY ALL HAVING n > 0
),
observed AS (
    SELECT product_line, sale_year - year(pub_date) AS age, ln(n) AS log_units
    FROM sold JOIN first_by_isbn USING (isbn_13) WHERE product_line IS NOT NULL AND age >= 1
)
SELECT product_line, count(*) AS observations, regr_intercept(log_units, age) AS intercept,
    regr_slope(log_units, age) AS slope, exp(slope) AS yearly_retention
FROM observed GROUP BY product_line HAVING count(DISTINCT age) >= 2
"""
