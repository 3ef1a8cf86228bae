"""DuckDB SQL for the lifetime print revenue queries."""

from presstally.queries.inputs_sql import (
    WITH_INPUTS,
    YEARS,
    round_to_cents,
    sum_money,
    statistics,
)

_YEAR_PREDICATES = {
    **{f"y{year}": f"report_year = '{year}'" for year in YEARS},
    "other_years": f"report_year NOT IN {tuple(map(str, YEARS))}",
    "total_usd": "true",
}
_YEAR_AGGREGATES = ", ".join(
    f"sum(coalesce(usd, 0)) FILTER ({predicate}) AS {name}"
    for name, predicate in _YEAR_PREDICATES.items()
)
_YEAR_SELECT_LIST = ", ".join(f"{name}::DOUBLE AS {name}" for name in _YEAR_PREDICATES)
_METRIC_SELECT_LIST = "months_in_print, total_usd::DOUBLE AS total_usd, monthly_avg::DOUBLE AS monthly_avg"
_SUM_AGGREGATES = ", ".join(
    f"{sum_money(name)} AS {name}" for name in (*_YEAR_PREDICATES, "monthly_avg")
)

TITLE_YEAR_PIVOT = f"""{WITH_INPUTS},
titled AS (FROM enriched WHERE title IS NOT NULL)
SELECT is_total, title, {_YEAR_SELECT_LIST} FROM (
    SELECT false AS is_total, title, {_YEAR_AGGREGATES} FROM titled GROUP BY title
    UNION ALL
    SELECT true, NULL, {_YEAR_AGGREGATES} FROM titled HAVING count(*) > 0
)
"""

PRINT_YEAR_TOTALS = (
    f"SELECT * EXCLUDE (is_total, title) FROM ({TITLE_YEAR_PIVOT}) WHERE is_total"
)

SALES_BY_LIFE_YEAR = f"""{WITH_INPUTS},
years AS (
    SELECT title, report_year, coalesce(sum(usd), 0) AS earned
    FROM enriched WHERE title IS NOT NULL GROUP BY ALL
)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY report_year) - 1)::INT AS life_year,
    report_year, earned::DOUBLE AS usd, (sum(earned) OVER (PARTITION BY title))::DOUBLE AS total_usd
FROM years
"""

PRODUCT_YEAR_PIVOT = f"""{WITH_INPUTS},
sold AS (FROM enriched WHERE product_id IS NOT NULL AND file_path IS NOT NULL)
SELECT 'cell' AS level, product_id, report_year, {sum_money("usd")} AS usd FROM sold GROUP BY 2, 3
UNION ALL SELECT 'product', product_id, NULL, {sum_money("usd")} FROM sold GROUP BY product_id
UNION ALL SELECT 'year', NULL, report_year, {sum_money("usd")} FROM sold GROUP BY report_year
UNION ALL SELECT 'all', NULL, NULL, {sum_money("usd")} FROM sold HAVING count(*) > 0
"""


def _with_performance(key: str) -> str:
    return f"""{WITH_INPUTS},
performance AS (
    SELECT *, {round_to_cents("total_usd::DOUBLE / nullif(months_in_print, 0)")} AS monthly_avg
    FROM entries JOIN (
        SELECT {key}, {_YEAR_AGGREGATES} FROM enriched WHERE file_path IS NOT NULL GROUP BY {key}
    ) USING ({key})
)"""


PUBLIC_DOMAIN_REPORT = f"""{_with_performance("product_id")}
SELECT row_ord, product_id, title, public_domain, {_METRIC_SELECT_LIST} FROM performance
"""

ROYALTIED_REPORT = f"""{_with_performance("product_id")}
SELECT row_ord, product_id, title, royaltied, {_METRIC_SELECT_LIST} FROM performance
"""

PRODUCT_STATISTICS = f"""{_with_performance("product_id")}
{statistics("performance", ("months_in_print", "total_usd", "monthly_avg"), (5, 25, 50, 75, 95))}
"""

PRODUCT_LINE_PERFORMANCE = f"""{_with_performance("product_id")}
SELECT product_line, {_SUM_AGGREGATES} FROM performance WHERE product_line IS NOT NULL GROUP BY 1
"""

PUBLIC_DOMAIN_EDITIONS = f"""{_with_performance("isbn_13")}
SELECT row_ord, isbn_13, title, product_line, {_METRIC_SELECT_LIST} FROM performance WHERE public_domain
"""

PUBLIC_DOMAIN_LINES = f"""{_with_performance("isbn_13")}
SELECT product_line, {_SUM_AGGREGATES} FROM performance
WHERE public_domain AND product_line IS NOT NULL GROUP BY 1
"""
