"""DuckDB SQL for the control totals of a full pipeline run."""

from presstally.queries import (
    catalog_sql,
    currency_sql,
    digital_sql,
    products_sql,
    revenue_sql,
    royalties_sql,
    titles_sql,
)

_CONTROL_TOTAL_SOURCES = {
    "print_sales": ("FROM print_sales", "amount"),
    "convert_digital_sales": (currency_sql.CONVERT_DIGITAL_SALES, "usd"),
    "prepare_catalog": (catalog_sql.PREPARE_CATALOG, "list_price"),
    "title_year_sales": (titles_sql.TITLE_YEAR_SALES, "usd"),
    "frontlist_report": (titles_sql.FRONTLIST_REPORT, "usd"),
    "product_line_totals": (titles_sql.PRODUCT_LINE_TOTALS, "usd"),
    "title_year_pivot": (products_sql.TITLE_YEAR_PIVOT, "total_usd"),
    "sales_by_life_year": (products_sql.SALES_BY_LIFE_YEAR, "usd"),
    "public_domain_report": (products_sql.PUBLIC_DOMAIN_REPORT, "total_usd"),
    "royaltied_report": (products_sql.ROYALTIED_REPORT, "total_usd"),
    "jumbo_report": (titles_sql.JUMBO_REPORT, "usd"),
    "top_digital_titles": (digital_sql.TOP_DIGITAL_TITLES, "usd"),
    "author_royalties": (royalties_sql.AUTHOR_ROYALTIES, "royalty_due"),
    "revenue_dashboard": (revenue_sql.REVENUE_DASHBOARD, "ytd_usd"),
}

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"""SELECT '{output_name}' AS output, count(*) AS row_count,
        coalesce(sum({control_column}::DECIMAL(28, 4)), 0)::DOUBLE AS control_total FROM ({sql})"""
    for output_name, (sql, control_column) in _CONTROL_TOTAL_SOURCES.items()
)
