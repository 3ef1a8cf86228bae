"""Suggest catalog entries for uncatalogued print sales by fuzzy matching on title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.text import normalize_title
from presstally.operators.joins import lookup_join
from presstally.operators.near_matches import find_fuzzy_matches
from presstally.operators.reshape import drop_null_rows
from presstally.plans.quality import uncatalogued
from presstally.storage import materialize


def match_uncatalogued_titles(
    sales: DataFrame, title_catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each title sold under an unknown ISBN to the account's closest catalog title.

    Titles are compared by edit distance over their ASCII letters and digits. Ties go to the
    first entry. The match columns are null if no entry is within `max_distance`.
    """
    sold_titles = (
        drop_null_rows(sales, "title")
        .select("account_id", "isbn_13", "title")
        .distinct()
    )
    unmatched = materialize(
        uncatalogued(sold_titles, title_catalog).withColumn(
            "text", normalize_title("title")
        )
    )
    entries = materialize(
        title_catalog.groupBy("account_id", normalize_title("title").alias("text")).agg(
            F.min("row_ord").alias("row_ord"),
            F.min_by("title", "row_ord").alias("catalog_title"),
        )
    )
    join_keys = ["account_id", "text"]
    probes, targets = (
        df.filter("text <> ''").select(join_keys) for df in (unmatched, entries)
    )
    best_matches = (
        find_fuzzy_matches(
            probes.distinct(), targets, max_distance, within=["account_id"]
        )
        .withColumnRenamed("target", "text")
        .join(entries, join_keys)
        .groupBy("account_id", F.col("probe").alias("text"))
        .agg(F.min(F.struct("distance", "row_ord", "catalog_title")).alias("match"))
    )
    return lookup_join(unmatched, best_matches, join_keys).select(
        "account_id",
        "isbn_13",
        "title",
        "match.row_ord",
        "match.catalog_title",
        "match.distance",
    )
