"""Print sales metrics per edition and year, and the reports derived from them.

`sales` refers to print sales from `print_in_dollars`, and `catalog` to a prepared catalog.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.columns import as_double
from presstally.functions.money import monthly_average, safe_divide, total, sum_columns
from presstally.functions.text import title_suffix
from presstally.operators.joins import (
    find_hot_keys,
    first_per_key,
    lookup_join,
    salted_join,
)
from presstally.operators.ranking import running_total
from presstally.operators.reshape import get_top_k, drop_null_rows
from presstally.operators.statistics import (
    PERCENTS,
    QUARTILES,
    describe_measures,
    percent_name,
    summarise_measures,
)
from presstally.plans.catalog import FLAGS, count_entries_per_isbn
from presstally.plans.currency import convert_at_spot

SALES_KEYS = ("title", "author", "isbn_13", "page_count", "report_year")
CATALOG_KEYS = ("product_line", *FLAGS, "author_id", "list_price", "months_in_print")
TITLE_YEAR_KEYS = SALES_KEYS + CATALOG_KEYS
# Use fewer grouping keys so that fewer rows are dropped for having a null key.
SUMMARY_KEYS = tuple(
    k for k in TITLE_YEAR_KEYS if k not in ("author_id", "page_count", "list_price")
)
MEASURES = ("units", "usd", "monthly_avg")
NUMERIC_COLUMNS = (*MEASURES, "months_in_print", "page_count", "list_price")
# Sort columns that break ties when title-years are ranked by a measure.
TIEBREAK_COLUMNS = (
    "title",
    "isbn_13",
    "report_year",
    "months_in_print",
    "usd",
    "units",
)

FRONTLIST_COLUMNS = (
    "title",
    "isbn_13",
    "report_year",
    "product_line",
    "months_in_print",
    *MEASURES,
    "in_band",
)

FRONTLIST_MONTHS = 12
JUMBO_PAGES = 800
JUMBO_PRICE = 99


def clean_print_sales(print_sales: DataFrame) -> DataFrame:
    """Fill null ISBNs and quantities with 0. Null amounts are left as they are."""
    fill_exprs = {
        name: F.expr(f"coalesce(bigint({name}), 0)")
        for name in ("isbn_13", "net_quantity")
    }
    return print_sales.withColumns(fill_exprs)


def print_in_dollars(
    print_sales: DataFrame, spot_rates: Mapping[str, float]
) -> DataFrame:
    """Clean print sales and add the `usd` column that the reports expect."""
    return convert_at_spot(clean_print_sales(print_sales), spot_rates)


def aggregate_sales(sales: DataFrame, keys: Sequence[str] = SALES_KEYS) -> DataFrame:
    """Aggregate `lines`, `net_quantity` and `usd` by `keys`.

    Reports accept the result in place of line-level sales.
    """
    line_count = F.sum("lines") if "lines" in sales.columns else F.count("*")
    return sales.groupBy(*keys).agg(
        line_count.alias("lines"), *sum_columns("net_quantity", "usd")
    )


def title_year_sales(
    sales: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str] = TITLE_YEAR_KEYS,
    keep_null_keys: bool = False,
    per: Sequence[str] = (),
    is_summed: bool = False,
) -> DataFrame:
    """Compute `units`, `usd` and `monthly_avg` per edition and year.

    `keys` must include `isbn_13` and `months_in_print`. The average divides one year's revenue by
    the edition's total months in print. Groups with a null key, including uncatalogued sales, are
    dropped unless `keep_null_keys` is set. Set `is_summed` to skip re-aggregation when `sales` is
    already the output of `aggregate_sales` for exactly these keys.
    """
    sales_keys = [key for key in keys if key in SALES_KEYS]
    catalog_keys = [key for key in keys if key not in SALES_KEYS]
    # Pre-aggregate each side by its own keys, so the join yields one row per title-year.
    entry_counts = count_entries_per_isbn(catalog, [*per, *catalog_keys])
    sales_totals = sales if is_summed else aggregate_sales(sales, [*per, *sales_keys])
    joined = salted_join(sales_totals, entry_counts, [*per, "isbn_13"])
    return (
        (joined if keep_null_keys else drop_null_rows(joined, *keys))
        .selectExpr(
            *per,
            *keys,
            "net_quantity * coalesce(entries, 1) AS units",
            "usd * coalesce(entries, 1) AS usd",
        )
        .withColumn("monthly_avg", monthly_average("usd"))
    )


def top_title_years(title_years: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` title-years, ranked by revenue per month in print."""
    columns = ("title", "isbn_13", "report_year", "months_in_print", *MEASURES)
    return get_top_k(title_years.select(*columns), k, "monthly_avg", *TIEBREAK_COLUMNS)


def product_line_totals(title_years: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum units, USD revenue and monthly averages per product line."""
    return title_years.groupBy(*per, "product_line").agg(*sum_columns(*MEASURES))


def title_year_statistics(title_years: DataFrame, exact: bool = True) -> DataFrame:
    """Compute summary statistics of the numeric columns for the `all` and `frontlist` scopes."""
    measures = [name for name in NUMERIC_COLUMNS if name in title_years.columns]
    return describe_measures(
        title_years, measures, scopes={"frontlist": is_new()}, exact=exact
    )


def estimate_revenue_quantiles(title_years: DataFrame) -> DataFrame:
    """Estimate revenue percentiles for the `all` and `frontlist` scopes with a one-pass sketch."""
    estimates = summarise_measures(
        title_years, ["usd"], scopes={"frontlist": is_new()}, exact=False
    )
    stack_args = ", ".join(
        f"{percent}, {percent_name(percent)}" for percent in PERCENTS
    )
    return estimates.selectExpr(
        "scope", "n", f"stack({len(PERCENTS)}, {stack_args}) AS (percent, usd_estimate)"
    ).select("scope", "percent", "n", "usd_estimate")


def is_new() -> Column:
    """Return a predicate that is true for frontlist editions."""
    return F.col("months_in_print") < FRONTLIST_MONTHS


def filter_frontlist(title_years: DataFrame) -> DataFrame:
    """Filter to editions that are under twelve months in print or not yet published."""
    return title_years.filter(is_new())


def compute_revenue_quantiles(
    title_years: DataFrame, exact: bool = True, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the 5th and 95th revenue percentiles as `p05_usd` and `p95_usd`.

    Empty input produces no rows.
    """
    quantiles = summarise_measures(title_years, ["usd"], (5, 95), exact=exact, per=per)
    return quantiles.selectExpr(*per, "p05 AS p05_usd", "p95 AS p95_usd")


def frontlist_report(
    frontlist: DataFrame, exact: bool = True, per: Sequence[str] = ()
) -> DataFrame:
    """Add `p05_usd`, `p95_usd` and an `in_band` flag for revenue strictly between them.

    `frontlist` is read more than once, so materialize it first if it is expensive to compute.
    """
    quantiles = compute_revenue_quantiles(frontlist, exact, per)
    if per:
        with_bounds = lookup_join(
            frontlist,
            quantiles,
            per,
            "left",
            find_hot_keys(frontlist, per),
            TIEBREAK_COLUMNS,
        )
    else:
        bounds = quantiles.selectExpr("struct(*)").scalar()
        with_bounds = frontlist.withColumn("band", bounds).select(
            *frontlist.columns, "band.*"
        )
    usd = as_double("usd")
    return with_bounds.withColumn(
        "in_band", (usd > F.col("p05_usd")) & (usd < F.col("p95_usd"))
    )


def filter_quantile_band(report: DataFrame) -> DataFrame:
    """Filter a `frontlist_report` to rows with revenue inside the quantile band."""
    return report.filter("in_band")


def compute_in_band_statistics(report: DataFrame) -> DataFrame:
    """Compute summary statistics, including the median, of in-band `frontlist_report` rows."""
    return describe_measures(
        filter_quantile_band(report), MEASURES, percents=[50]
    ).drop("scope")


def frontlist_agg_columns() -> list[Column]:
    """Return aggregate expressions for the frontlist row count and summed monthly averages."""
    return [
        F.count("*").alias("frontlist_count"),
        *sum_columns(frontlist_monthly_usd="monthly_avg"),
    ]


def trimmed_mean() -> Column:
    """Return an aggregate for the mean `monthly_avg` of in-band `frontlist_report` rows."""
    in_band_avg = F.when(F.col("in_band"), F.col("monthly_avg"))
    return safe_divide(F.sum(in_band_avg), F.count(in_band_avg)).alias("trimmed_mean")


def frontlist_summary(report: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate a `frontlist_report` to one row per group, with trimmed mean monthly revenue."""
    return report.groupBy(*per).agg(
        *frontlist_agg_columns(),
        F.max("p05_usd").alias("p05_usd"),
        F.max("p95_usd").alias("p95_usd"),
        F.count_if("in_band").alias("band_count"),
        trimmed_mean(),
    )


def filter_jumbo(
    title_years: DataFrame, min_pages: int = JUMBO_PAGES, min_price: float = JUMBO_PRICE
) -> DataFrame:
    """Filter to books with at least `min_pages` pages or a list price of at least `min_price`."""
    return title_years.filter(
        (F.col("page_count") >= min_pages) | (F.col("list_price") >= min_price)
    )


def jumbo_report(
    title_years: DataFrame,
    min_pages: int = JUMBO_PAGES,
    min_price: float = JUMBO_PRICE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute totals per title for very long or very expensive books, and add a short `label`."""
    return (
        filter_jumbo(title_years, min_pages, min_price)
        .groupBy(*per, "title")
        .agg(*sum_columns(*MEASURES))
        .select(*per, "title", title_suffix("title").alias("label"), *MEASURES)
    )


def jumbo_statistics(report: DataFrame) -> DataFrame:
    """Compute summary statistics, including quartiles, of a `jumbo_report`."""
    return describe_measures(report, MEASURES, QUARTILES).drop("scope")


def top_editions_per_line(
    converted_sales: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` ISBNs by revenue per product line and year, with their revenue `share`.

    `converted_sales` holds print sales with `usd`, where missing ISBNs are still null.
    """
    group_keys = ["product_line", "report_year"]
    product_lines = drop_null_rows(
        first_per_key(catalog, "isbn_13", ["product_line"]), "product_line"
    )
    editions = (
        converted_sales.groupBy("isbn_13", "report_year")
        .agg(*sum_columns("usd"))
        .join(product_lines, "isbn_13")
    )
    # Spark limits each group to k rows before the shuffle only if the rank is the window's sole
    # function, so compute the group totals in a separate aggregation.
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("usd"), "isbn_13")
    top_editions = editions.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return top_editions.join(
        editions.groupBy(*group_keys).agg(total("usd").alias("whole")), group_keys
    ).select(
        *group_keys,
        "rank",
        "isbn_13",
        "usd",
        safe_divide("usd", "whole").alias("share"),
    )


def revenue_concentration(
    converted_sales: DataFrame, head_share: float = 0.8
) -> DataFrame:
    """Rank the ISBNs with positive revenue and compute their cumulative revenue share.

    An ISBN is `in_head` if those ranked above it account for less than `head_share` of the total.
    """
    isbn_revenue = (
        drop_null_rows(converted_sales, "isbn_13")
        .groupBy("isbn_13")
        .agg(*sum_columns("usd"))
    )
    ranked = running_total(
        isbn_revenue.filter("usd > 0"), [F.desc("usd"), "isbn_13"], "usd"
    )
    head_threshold = F.col("grand_total") * F.lit(Decimal(str(head_share)))
    return ranked.select(
        "isbn_13",
        "rank",
        "usd",
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
        (F.expr("running_total - usd") < head_threshold).alias("in_head"),
    )
