"""Prepare the title catalog and join it to sales lines.

Catalog keys are not unique. By default, an ISBN entered twice doubles its print sales, while a
digital sales line joins only to the first entry for its ASIN.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.functions.parsing import parse_flag
from presstally.functions.periods import months_in_print
from presstally.operators.components import connected_components
from presstally.operators.joins import fan_out_join, first_per_key, salted_join
from presstally.operators.reshape import union_reports, drop_null_rows
from presstally.operators.statistics import profile_from_counts
from presstally.storage import materialize

FLAGS = ("royaltied", "public_domain")
# An edition's print, digital and internal identifiers.
PRODUCT_KEYS = ("isbn_13", "asin", "product_id")
REPORTING_COLUMNS = (
    "row_ord",
    *PRODUCT_KEYS,
    "title",
    "product_line",
    "pub_date",
    *FLAGS,
    "author_id",
    "list_price",
)

# Sales and catalog columns included in the enriched print sales.
SALES_DETAIL_COLUMNS = (
    "report_year",
    "title",
    "author",
    "page_count",
    "currency",
    "net_quantity",
)
ENTRY_DETAIL_COLUMNS = ("product_id", "product_line", "author_id", "list_price", *FLAGS)

_KEY_COLUMNS = ("key_kind", "key_value")


def prepare_catalog(
    title_catalog: DataFrame, as_of: date, per: Sequence[str] = ()
) -> DataFrame:
    """Normalize flags, select the reporting columns and add `months_in_print`."""
    return project_catalog(normalize_flags(title_catalog), per).withColumn(
        "months_in_print", months_in_print("pub_date", as_of)
    )


def normalize_flags(catalog: DataFrame) -> DataFrame:
    """Parse `TRUE` and `FALSE` flags as booleans; any other string becomes null."""
    dtypes = dict(catalog.dtypes)
    return catalog.withColumns(
        {f: parse_flag(F.col(f)) for f in FLAGS if dtypes[f] == "string"}
    )


def flags_as_text(df: DataFrame) -> DataFrame:
    """Convert boolean columns to `TRUE` and `FALSE` strings, the catalog's storage format."""
    flag_cols = [name for name, data_type in df.dtypes if data_type == "boolean"]
    return df.withColumns(
        {name: F.upper(F.col(name).cast("string")) for name in flag_cols}
    )


def project_catalog(catalog: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Select the reporting columns and cast `product_id` to string."""
    product_id = F.col("product_id").cast("string")
    return catalog.select(*per, *REPORTING_COLUMNS).withColumn("product_id", product_id)


def dedupe_catalog(catalog: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep only the first entry per ISBN so that joins do not duplicate sales."""
    first_entries = first_per_key(
        catalog, "isbn_13", catalog.drop(*per, "isbn_13").columns, per=per
    )
    return catalog.filter("isbn_13 IS NULL").unionByName(first_entries)


def count_entries_per_isbn(
    catalog: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count catalog `entries` per ISBN and `group_cols`.

    Multiplying aggregated sales by this count matches a row-level join without the fan-out.
    """
    return (
        drop_null_rows(catalog, "isbn_13")
        .groupBy("isbn_13", *group_cols)
        .agg(F.expr("count(*) AS entries"))
    )


def enrich_with_catalog(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join print sales to the catalog on ISBN, keeping unmatched rows from both sides.

    A full outer join cannot be broadcast or split for skew, so this uses a left join that
    handles skewed ISBNs on both sides, then unions in the unsold entries.
    """
    entries = catalog.withColumnRenamed("title", "catalog_title")
    unsold = salted_join(
        entries, sales.select("isbn_13").distinct(), ["isbn_13"], "left_anti"
    )
    return union_reports(fan_out_join(sales, entries, ["isbn_13"]), unsold)


def enriched_profile(
    sales: DataFrame, catalog: DataFrame, businesses: DataFrame | None = None
) -> DataFrame:
    """Compute the `column_profile` of the `enrich_with_catalog` output from per-ISBN counts."""
    per = [] if businesses is None else businesses.columns
    sales_cols = (*SALES_DETAIL_COLUMNS, "amount")
    catalog_cols = ("asin", "pub_date", *ENTRY_DETAIL_COLUMNS)
    lines = sales.select(*per, "isbn_13", *sales_cols, F.lit(True).alias("lines"))
    entries = catalog.select(
        *per, "isbn_13", *catalog_cols, F.lit(True).alias("entries")
    )
    combined = union_reports(lines, entries)
    count_cols = combined.drop(*per, "isbn_13").columns
    # Null join keys never match, so group each side's null ISBNs separately.
    unmatched_side = F.when(F.isnull("isbn_13"), F.isnull("lines"))
    per_isbn = combined.groupBy(*per, "isbn_13", unmatched_side).agg(
        *[F.count(name).alias(name) for name in count_cols]
    )
    joined_row_count = "greatest(lines, 1) * greatest(entries, 1)"
    count_exprs = {
        "row_count": joined_row_count,
        "isbn_13": f"if(isbn_13 IS NULL, 0, {joined_row_count})",
        **{name: f"{name} * greatest(entries, 1)" for name in sales_cols},
        **{name: f"{name} * greatest(lines, 1)" for name in catalog_cols},
    }
    counts = per_isbn.selectExpr(
        *per, *[f"{expr} AS {name}" for name, expr in count_exprs.items()]
    )
    return profile_from_counts(
        counts, combined.drop(*per, "lines", "entries").dtypes, businesses
    )


def attribute_authors(digital_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `row_ord` and `author_id` from each ASIN's first catalog entry, or null if unmatched."""
    first_entries = first_per_key(catalog, "asin", ["row_ord", "author_id"])
    return salted_join(digital_sales, first_entries, ["asin"])


def find_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Return the ISBNs, ASINs and product IDs that appear in more than one catalog entry."""
    return (
        _unpivot_product_keys(catalog, "author_id", "title")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("entries"),
            F.min("row_ord").alias("first_row_ord"),
            F.count_distinct("author_id").alias("distinct_authors"),
            F.count_distinct("title").alias("distinct_titles"),
        )
        .filter("entries > 1")
    )


def edition_families(
    catalog: DataFrame, print_sales: DataFrame, digital_sales: DataFrame
) -> DataFrame:
    """Group entries into connected components by shared product key and sum units per component.

    Each entry links only to the first entry with the same key, keeping the graph linear in the
    catalog size. A key's sales are assigned to that first entry to avoid double counting.
    """
    product_keys = _unpivot_product_keys(catalog)
    print_units = print_sales.selectExpr(
        "'isbn_13' AS key_kind",
        "string(isbn_13) AS key_value",
        "net_quantity AS print_units",
    )
    digital_units = digital_sales.selectExpr(
        "'asin' AS key_kind", "asin AS key_value", "net_units_sold AS digital_units"
    )
    unit_cols = ("print_units", "digital_units")
    key_totals = materialize(
        union_reports(product_keys, print_units, digital_units)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min("row_ord").alias("node"),
            F.count("row_ord").alias("entries"),
            *sum_columns(*unit_cols),
        )
        .filter("entries > 0")
    )
    edges = salted_join(
        product_keys, key_totals.filter("entries > 1"), _KEY_COLUMNS, "inner"
    )
    components = materialize(
        connected_components(edges.selectExpr("row_ord AS a", "node AS b"))
    )

    def with_family(df: DataFrame) -> DataFrame:
        labelled = df.join(components, "node", "left")
        return labelled.withColumn("family", F.coalesce("component", "node"))

    entries = catalog.selectExpr("row_ord", "row_ord AS node")
    families = (
        with_family(union_reports(entries, key_totals.select("node", *unit_cols)))
        .groupBy("family")
        .agg(
            F.min("row_ord").alias("family_id"),
            F.count("row_ord").alias("family_size"),
            *sum_columns(*unit_cols),
        )
    )
    return salted_join(with_family(entries), families, ["family"]).select(
        "row_ord", "family_id", "family_size", *unit_cols
    )


def _unpivot_product_keys(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        catalog.withColumn("isbn_13", F.col("isbn_13").cast("string"))
        .unpivot(["row_ord", *extra_cols], list(PRODUCT_KEYS), *_KEY_COLUMNS)
        .filter("key_value IS NOT NULL")
    )
