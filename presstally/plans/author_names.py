"""Resolve author names on sales lines against the roster and compute recoverable royalties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import royalty_due, total, sum_columns
from presstally.functions.text import name_key
from presstally.operators.joins import first_per_key, lookup_join
from presstally.operators.near_matches import find_fuzzy_matches
from presstally.operators.reshape import union_reports, drop_null_rows
from presstally.plans.royalties import roster
from presstally.storage import materialize

# Shorter names produce too many false positives at an edit distance of 1.
MIN_FUZZY_MATCH_LENGTH = 8
FUZZY_MATCH_CONFIDENCE = 0.6


def aggregate_author_credits(
    sales: DataFrame,
    digital_sales: DataFrame,
    catalog: DataFrame,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Count `lines` per raw `author_name` and `credited_id` (the catalog's author, or null).

    Also sums `sum_cols`, which must exist in both sales channels.
    """

    def aggregate_channel(
        lines: DataFrame, join_key: str, entries: DataFrame
    ) -> DataFrame:
        per_product = drop_null_rows(lines, "author").groupBy("author", join_key)
        totals = per_product.agg(F.count("*").alias("lines"), *sum_columns(*sum_cols))
        return lookup_join(
            totals, first_per_key(entries, join_key, ["author_id"]), [join_key]
        ).drop(join_key)

    # Any entry for an ISBN can credit an author, but only the first entry for an ASIN can.
    credits = union_reports(
        aggregate_channel(sales, "isbn_13", drop_null_rows(catalog, "author_id")),
        aggregate_channel(digital_sales, "asin", catalog),
    )
    group_cols = [
        F.col("author").alias("author_name"),
        F.col("author_id").alias("credited_id"),
    ]
    return credits.groupBy(*group_cols).agg(*sum_columns("lines", *sum_cols))


def resolve_author_names(credits: DataFrame, authors: DataFrame) -> DataFrame:
    """Match names from `aggregate_author_credits` to the roster, with `method` and `confidence`.

    Matching ignores case, accents, punctuation and "Last, First" order. The first method
    that identifies a single author is used:

    - `roster_name`: the name matches exactly one rostered author;
    - `catalog_evidence`: most of the name's credited lines go to one rostered author, with that
      share as the confidence; this resolves pen names and authors who share a name;
    - `near_spelling`: the name has no credited lines and is one edit away from the name
      of exactly one rostered author.

    Other names are `unresolved`. `uncredited_lines` counts lines with no catalog author.
    `credits` is read more than once, so materialize it first.
    """
    keyed_credits = credits.withColumn("text", name_key("author_name"))
    matches = _choose_authors(materialize(_build_name_evidence(keyed_credits, authors)))
    name_totals = keyed_credits.groupBy("author_name", "text").agg(
        *sum_columns("lines"),
        total("lines", where=F.isnull("credited_id")).alias("uncredited_lines"),
    )
    roster_matches = lookup_join(matches, roster(authors), ["author_id"], "inner")
    return lookup_join(name_totals, roster_matches, ["text"]).selectExpr(
        "author_name",
        "author_id",
        "full_name",
        "coalesce(method, 'unresolved') AS method",
        "confidence",
        "lines",
        "uncredited_lines",
    )


def recoverable_royalties(
    credits: DataFrame, resolved: DataFrame, rate: float
) -> DataFrame:
    """Compute each resolved author's revenue and royalties from lines with no catalog author."""
    return (
        credits.filter("credited_id IS NULL")
        .join(drop_null_rows(resolved, "author_id").drop("lines"), "author_name")
        .groupBy("author_id", "full_name")
        .agg(
            *sum_columns("lines", "usd"), F.min("confidence").alias("lowest_confidence")
        )
        .withColumn("royalty_due", royalty_due("usd", rate))
    )


def _build_name_evidence(credits: DataFrame, authors: DataFrame) -> DataFrame:
    """Aggregate roster and catalog evidence per normalized name (`text`).

    `first_id` and `last_id` are the min and max IDs of rostered authors with that name.
    `likeliest_id` is the author with the largest `share` of the name's credited lines.
    """
    roster_names = authors.select(name_key("full_name").alias("text"), "author_id")
    return (
        union_reports(credits, roster_names)
        .groupBy("text", "credited_id")
        .agg(
            total("lines", where=F.isnotnull("credited_id")).alias("votes"),
            F.min("author_id").alias("first_id"),
            F.max("author_id").alias("last_id"),
        )
        .groupBy("text")
        .agg(
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
            F.max_by("credited_id", "votes").alias("likeliest_id"),
            F.expr("try_divide(max(votes), sum(votes)) AS share"),
        )
    )


def _choose_authors(evidence: DataFrame) -> DataFrame:
    """Return the `author_id`, `method` and `confidence` for each resolvable name key."""
    is_unique_match = "coalesce(first_id = last_id, false)"
    exact_matches = evidence.filter(is_unique_match)
    catalog_matches = evidence.filter(f"NOT {is_unique_match} AND share > 0.5")
    fuzzy_matches = _fuzzy_match_names(evidence).filter(is_unique_match)
    return (
        exact_matches.selectExpr("text", "first_id", "'roster_name'", "1D")
        .union(
            catalog_matches.selectExpr(
                "text", "likeliest_id", "'catalog_evidence'", "share"
            )
        )
        .union(
            fuzzy_matches.selectExpr(
                "text", "first_id", "'near_spelling'", f"{FUZZY_MATCH_CONFIDENCE}D"
            )
        )
        .toDF("text", "author_id", "method", "confidence")
    )


def _fuzzy_match_names(evidence: DataFrame) -> DataFrame:
    """Return the min and max roster author IDs within one edit of each name without evidence."""
    roster_names = evidence.filter("first_id IS NOT NULL")
    is_long_enough = F.length("text") >= MIN_FUZZY_MATCH_LENGTH
    unmatched = evidence.filter("first_id IS NULL AND share IS NULL").filter(
        is_long_enough
    )
    return (
        find_fuzzy_matches(unmatched, roster_names, max_distance=1)
        .join(roster_names.withColumnRenamed("text", "target"), "target")
        .groupBy(F.col("probe").alias("text"))
        .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    )
