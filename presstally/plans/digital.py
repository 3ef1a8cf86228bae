"""Digital (online store) sales reports. `converted` is the output of `convert_digital_to_usd`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import format_money, line_count, total_usd, sum_columns
from presstally.functions.periods import month_start
from presstally.operators.heavy_hitters import heavy_hitters
from presstally.operators.reshape import get_top_k, union_reports, drop_null_rows
from presstally.plans.catalog import attribute_authors
from presstally.plans.currency import convert_at_monthly_rate

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def net_units() -> Column:
    """Return units sold minus refunds, or null if either is null.

    The result may differ from the store's reported `net_units_sold`.
    """
    return F.expr("units_sold - units_refunded")


def convert_digital_to_usd(
    digital_sales: DataFrame,
    fx_rates: DataFrame,
    strict: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Convert digital sales to USD and add `net_units` for downstream reports."""
    converted = convert_at_monthly_rate(digital_sales, fx_rates, strict, per)
    return converted.withColumn("net_units", net_units())


def filter_dated_lines(digital_sales: DataFrame) -> DataFrame:
    """Keep lines with a valid report month and add its first day as `month_start`."""
    # Explode stops Spark from inlining the expression into the filter and parsing each date twice.
    parsed_month = F.explode(F.array(month_start()))
    return drop_null_rows(
        digital_sales.withColumn("month_start", parsed_month), "month_start"
    )


def aggregate_digital_sales(converted: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pre-aggregate `converted` by title and product so that each report avoids a full scan.

    The result can replace line-level input to `digital_title_totals`, `compute_digital_totals`
    and `find_missing_rates`, and to the royalty and dashboard reports for any of `years`. Period
    labels that match none of `years` become null. Month, currency and amount are null unless
    the exchange rate is missing.
    """
    is_rate_missing = "fx_status = 'no_rate'"
    label = F.when(
        F.col("report_year").rlike("|".join(map(str, years))), F.col("report_year")
    )
    missing_rate_cols = [
        F.expr(f"if({is_rate_missing}, {name}, NULL) AS {name}")
        for name in ("fx_status", "month_start", "currency")
    ]
    return converted.groupBy(
        "title", "asin", "isbn", label.alias("report_year"), *missing_rate_cols
    ).agg(
        F.count("*").alias("lines"),
        *sum_columns("net_units", "net_units_sold", "usd_cents"),
        F.expr(f"sum(amount) FILTER (WHERE {is_rate_missing}) AS amount"),
    )


def digital_title_totals(converted: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return lifetime line count, computed and reported net units, and USD revenue per title."""
    return (
        drop_null_rows(converted, "title")
        .groupBy(*per, "title")
        .agg(
            line_count(converted),
            *sum_columns("net_units", "net_units_sold"),
            total_usd(converted),
        )
    )


def units_by_title(converted: DataFrame, units_col: str = "net_units") -> DataFrame:
    """Return lifetime units per title: computed `net_units` or reported `net_units_sold`."""
    return digital_title_totals(converted).select("title", units_col)


def top_digital_titles(converted: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` titles ranked by revenue."""
    return rank_titles(digital_title_totals(converted), k)


def rank_titles(
    title_totals: DataFrame, k: int = 10, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` titles by revenue from precomputed `digital_title_totals`."""
    projected = title_totals.select(*per, "title", "net_units", "usd")
    return get_top_k(projected, k, "usd", "title", per=per)


def pages_read_revenue(converted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate converted pages-read lines by account, month and ASIN, and add the author."""
    group_cols = ("account_id", "month_start", "asin")
    agg_exprs = (
        F.count("*").alias("lines"),
        *sum_columns(pages_read="pages"),
        total_usd(converted),
    )
    monthly = converted.groupBy(*group_cols).agg(*agg_exprs)
    return attribute_authors(monthly, catalog).select(
        *group_cols, "author_id", "lines", "pages_read", "usd"
    )


def count_lines_per_month(digital_sales: DataFrame) -> DataFrame:
    """Count lines per raw month name across all years."""
    return (
        drop_null_rows(digital_sales, "report_month")
        .groupBy("report_month")
        .agg(F.count("*").alias("lines"))
    )


def distinct_products() -> list[Column]:
    """Return exact distinct count expressions for ASINs, and for ASINs plus ISBNs."""
    return [
        F.expr("count(DISTINCT asin) AS distinct_asins"),
        F.expr("count(DISTINCT asin) + count(DISTINCT isbn) AS distinct_products"),
    ]


def compute_digital_totals(
    converted: DataFrame, per: Sequence[str] = (), **subtotals: Column
) -> DataFrame:
    """Return one row of lifetime `lines`, `digital_usd`, `net_units` and `distinct_products`.

    `net_units` is as reported by the store. Each entry in `subtotals` adds a column with the
    USD revenue of the lines that match its condition.
    """
    usd_filters = {"digital_usd": None, **subtotals}
    # Pre-aggregate because Spark triples the input rows to compute two distinct counts.
    per_product = converted.groupBy(*per, "asin", "isbn").agg(
        line_count(converted),
        *sum_columns(net_units="net_units_sold"),
        *[
            total_usd(converted, condition).alias(name)
            for name, condition in usd_filters.items()
        ],
    )
    sum_exprs = sum_columns("lines", "net_units", *usd_filters)
    return per_product.groupBy(*per).agg(*sum_exprs, *distinct_products())


def digital_dashboard(converted: DataFrame) -> DataFrame:
    """Return one row of lifetime revenue (numeric and formatted), product counts and units."""
    return compute_digital_totals(converted).select(
        "digital_usd",
        format_money("digital_usd").alias("earnings_text"),
        "distinct_asins",
        "distinct_products",
        "net_units",
    )


def estimate_distinct_products(digital_sales: DataFrame) -> DataFrame:
    """Estimate distinct ASINs and ISBNs per `level`: `marketplace` by year, `year` and `all`.

    Only HyperLogLog sketches are shuffled, and subtotals are computed by merging them.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.isnotnull(col_name), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, SKETCH_PRECISION).alias(col_name)

    agg_exprs = [
        F.count("*").alias("lines"),
        build_sketch("asin"),
        build_sketch("isbn"),
    ]
    levels_expr = (
        "stack(3, 'marketplace', report_year, marketplace, 'year', report_year, NULL, 'all')"
        " AS (level, report_year, marketplace)"
    )
    sketches = (
        digital_sales.groupBy("report_year", "marketplace")
        .agg(*agg_exprs)
        .selectExpr(levels_expr, "lines", "asin", "isbn")
    )
    default_total_row = digital_sales.filter("false").agg(
        F.lit("all").alias("level"), *agg_exprs
    )
    return (
        union_reports(sketches, default_total_row)
        .groupBy("level", "report_year", "marketplace")
        .agg(
            *sum_columns("lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(asin)) AS asins"),
            F.expr("hll_sketch_estimate(hll_union_agg(isbn)) AS isbns"),
        )
        .withColumn("products", F.expr("asins + isbns"))
    )


def estimate_bestsellers(
    digital_sales: DataFrame, min_share: float = 0.001, max_error: float = 0.00025
) -> DataFrame:
    """Estimate which ASINs account for at least `min_share` of each year's units sold.

    `max_error` bounds the estimation error as a fraction of the year's total.
    """
    valid_sales = drop_null_rows(digital_sales, "report_year", "asin").filter(
        "units_sold > 0"
    )
    bestsellers = heavy_hitters(
        valid_sales, "report_year", "asin", "units_sold", min_share, max_error
    )
    return bestsellers.withColumnsRenamed(
        {"estimate": "units_estimate", "total": "total_units"}
    )
