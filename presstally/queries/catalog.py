"""Queries on the title catalog and its joins to sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presstally.models.product_lines import predict_product_lines
from presstally.plans import author_names, catalog, matching
from presstally.plans.titles import clean_print_sales
from presstally.queries.inputs import (
    DEFAULT_SETTINGS,
    Inputs,
    materialize_and_export,
    query,
)
from presstally.storage import materialize


@query
def prepare_catalog(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Export and return the catalog with boolean flags and each edition's age in months."""
    return materialize_and_export(
        "prepare_catalog", Inputs(spark, data_dir, settings).catalog, outputs
    )


@query
def enrich_print_sales(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich print sales in USD with their catalog entries using a full outer join."""
    inputs = Inputs(spark, data_dir, settings)
    sales = inputs.sales.select(
        "file_path", "row_no", "isbn_13", *catalog.SALES_DETAIL_COLUMNS, "usd"
    )
    return catalog.enrich_with_catalog(sales, inputs.catalog).select(
        "file_path",
        "row_no",
        "row_ord",
        "isbn_13",
        *catalog.SALES_DETAIL_COLUMNS,
        "usd",
        "catalog_title",
        *catalog.ENTRY_DETAIL_COLUMNS,
        "months_in_print",
    )


@query
def enriched_column_profile(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data type and non-null count of each column of the enriched print sales."""
    inputs = Inputs(spark, data_dir, settings)
    return catalog.enriched_profile(inputs.sales, inputs.catalog)


@query
def attribute_digital_authors(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each digital sales line to the author of its product's first catalog entry."""
    inputs = Inputs(spark, data_dir, settings)
    digital_sales = inputs["digital_sales"].select(
        "file_path", "sheet", "row_no", "asin"
    )
    attributed = catalog.attribute_authors(digital_sales, inputs.entries)
    return attributed.select(*digital_sales.columns, "row_ord", "author_id")


@query
def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog keys, which fan out sales in joins or misattribute royalties."""
    return catalog.find_duplicate_keys(Inputs(spark, data_dir)["title_catalog"])


@query
def edition_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog entries into works by shared keys, counting each work's units once."""
    inputs = Inputs(spark, data_dir)
    return catalog.edition_families(
        inputs["title_catalog"], inputs["print_sales"], inputs["digital_sales"]
    )


@query
def match_uncatalogued_titles(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Fuzzy-match print sales with an unknown ISBN to catalog entries by title."""
    inputs = Inputs(spark, data_dir, settings)
    sales = clean_print_sales(inputs["print_sales"])
    return matching.match_uncatalogued_titles(sales, inputs.entries)


@query
def resolve_author_names(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve name variants and pen names in print and digital sales against the authors table."""
    inputs = Inputs(spark, data_dir, settings)
    sales = clean_print_sales(inputs["print_sales"])
    author_credits = author_names.aggregate_author_credits(
        sales, inputs["digital_sales"], inputs.entries
    )
    return author_names.resolve_author_names(
        materialize(author_credits), inputs["authors"]
    )


@query
def recoverable_royalties(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each author's lifetime revenue and royalties left unattributed by catalog gaps."""
    inputs = Inputs(spark, data_dir, settings)
    author_credits = materialize(
        author_names.aggregate_author_credits(
            inputs.sales, inputs.converted, inputs.entries, ["usd"]
        )
    )
    resolved = author_names.resolve_author_names(author_credits, inputs["authors"])
    return author_names.recoverable_royalties(
        author_credits, resolved, settings.royalty_rate
    )


@query
def predict_product_line(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the product line for unlabeled entries and for a holdout set of recent entries."""
    holdout_start = date(settings.statement_year, 1, 1)
    return predict_product_lines(
        Inputs(spark, data_dir)["title_catalog"], holdout_start
    )
