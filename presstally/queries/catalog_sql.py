"""DuckDB reference SQL for the catalog queries."""

from presstally.queries.inputs_sql import WITH_INPUTS, units

PREPARE_CATALOG = f"""{WITH_INPUTS}
SELECT * REPLACE (list_price::DOUBLE AS list_price) FROM entries
"""

ENRICH_PRINT_SALES = f"""{WITH_INPUTS}
SELECT * EXCLUDE (amount, asin, pub_date)
    REPLACE (usd::DOUBLE AS usd, list_price::DOUBLE AS list_price)
FROM enriched
"""

_PROFILED_COLUMNS_BY_TYPE = {
    "bigint": ("isbn_13", "page_count", "net_quantity", "author_id"),
    "string": (
        "report_year",
        "title",
        "author",
        "currency",
        "asin",
        "product_id",
        "product_line",
    ),
    "decimal(18,4)": ("amount", "list_price"),
    "date": ("pub_date",),
    "boolean": ("royaltied", "public_domain"),
}
ENRICHED_COLUMN_PROFILE = WITH_INPUTS + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count({name}) AS non_null FROM enriched"""
    for data_type, names in _PROFILED_COLUMNS_BY_TYPE.items()
    for name in names
)

ATTRIBUTE_DIGITAL_AUTHORS = f"""{WITH_INPUTS}
SELECT file_path, sheet, row_no, asin, row_ord, author_id
FROM digital_sales LEFT JOIN first_by_asin USING (asin)
"""

_PRODUCT_KEYS_CTE = """product_keys AS (
    FROM (SELECT * REPLACE (isbn_13::VARCHAR AS isbn_13) FROM title_catalog)
    UNPIVOT (key_value FOR key_kind IN (isbn_13, asin, product_id))
)"""

CATALOG_KEY_CONFLICTS = f"""WITH {_PRODUCT_KEYS_CTE}
SELECT key_kind, key_value, count(*) AS entries, min(row_ord) AS first_row_ord,
    count(DISTINCT author_id) AS distinct_authors, count(DISTINCT title) AS distinct_titles
FROM product_keys GROUP BY ALL HAVING count(*) > 1
"""

EDITION_FAMILIES = f"""WITH RECURSIVE {_PRODUCT_KEYS_CTE},
links AS (
    SELECT a.row_ord AS here, b.row_ord AS there
    FROM product_keys a JOIN product_keys b USING (key_kind, key_value)
),
reach(row_ord, other) AS (
    SELECT row_ord, row_ord FROM title_catalog
    UNION
    SELECT row_ord, there FROM reach JOIN links ON here = other
),
members AS (SELECT row_ord, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY 1),
family_keys AS (SELECT family_id, isbn_13, asin FROM members JOIN title_catalog USING (row_ord)),
in_print AS (
    SELECT family_id, {units("net_quantity")} AS n
    FROM (SELECT DISTINCT family_id, isbn_13 FROM family_keys) JOIN print_sales USING (isbn_13)
    GROUP BY 1
),
in_store AS (
    SELECT family_id, {units("net_units_sold")} AS n
    FROM (SELECT DISTINCT family_id, asin FROM family_keys) JOIN digital_sales USING (asin)
    GROUP BY 1
)
SELECT row_ord, family_id, family_size, coalesce(in_print.n, 0) AS print_units,
    coalesce(in_store.n, 0) AS digital_units
FROM members LEFT JOIN in_print USING (family_id) LEFT JOIN in_store USING (family_id)
"""

_NORMALIZED_TITLE = "nullif(lower(regexp_replace(title, '[^A-Za-z0-9]', '', 'g')), '')"

MATCH_UNCATALOGUED_TITLES = f"""{WITH_INPUTS},
orphans AS (
    SELECT DISTINCT account_id, isbn_13, title, {_NORMALIZED_TITLE} AS plain
    FROM print_lines ANTI JOIN title_catalog USING (isbn_13) WHERE title IS NOT NULL
),
candidates AS (SELECT account_id, row_ord, title, {_NORMALIZED_TITLE} AS plain FROM title_catalog)
SELECT o.account_id, o.isbn_13, o.title, c.row_ord, c.title AS catalog_title,
    levenshtein(o.plain, c.plain)::INT AS distance
FROM orphans o
LEFT JOIN candidates c ON o.account_id = c.account_id AND levenshtein(o.plain, c.plain) <= 2
QUALIFY row_number() OVER (PARTITION BY o.account_id, o.isbn_13, o.title
    ORDER BY distance, c.row_ord) = 1
"""
