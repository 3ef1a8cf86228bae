"""Print revenue pivoted by year, per title and per product.

Revenue stays in long format, one row per key and year label, until the last step. `sales` is either
print sales lines from `print_in_dollars` or their aggregates from `aggregate_sales`.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.operators.joins import salted_join
from presstally.operators.reshape import drop_null_rows
from presstally.plans.catalog import count_entries_per_isbn
from presstally.storage import materialize


def compute_title_revenue(
    sales: DataFrame, catalog: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return partial `usd` sums by `title` and `report_year`, possibly several rows per pair.

    A sale is counted once per catalog entry matching its ISBN, or once if there is no match.
    """
    join_keys = [*per, "isbn_13"]
    group_keys = [*join_keys, "title", "report_year"]
    title_sales = drop_null_rows(sales, "title", "report_year").select(
        *group_keys, "usd"
    )
    # Pre-aggregate before the join. Skip `aggregate_sales` output to avoid a redundant shuffle.
    if "lines" not in sales.columns:
        title_sales = title_sales.groupBy(*group_keys).agg(*sum_columns("usd"))
    # Materialize, or Spark would estimate these few ISBNs to be as large as the catalog.
    duplicate_isbns = materialize(
        count_entries_per_isbn(catalog, per).filter("entries > 1")
    )
    return salted_join(title_sales, duplicate_isbns, join_keys).selectExpr(
        *per, "title", "report_year", "usd * coalesce(entries, 1) AS usd"
    )


def compute_product_revenue(
    sales: DataFrame,
    catalog: DataFrame,
    key: str = "product_id",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return partial `usd` sums by the catalog's `key` column and `report_year`.

    A sale is counted once per catalog entry matching its ISBN. Unmatched sales are dropped.
    """
    entry_counts = count_entries_per_isbn(
        drop_null_rows(catalog, key), per if key == "isbn_13" else [*per, key]
    )
    return (
        sales.groupBy(*per, "isbn_13", "report_year")
        .agg(*sum_columns("usd"))
        .join(entry_counts, [*per, "isbn_13"])
        .selectExpr(*per, key, "report_year", "usd * entries AS usd")
    )


def year_column_names(years: Iterable[int]) -> list[str]:
    """Return the output column names of `year_agg_columns`."""
    return [*(f"y{year}" for year in years), "other_years", "total_usd"]


def year_agg_columns(years: Iterable[int]) -> list[Column]:
    """Build expressions that sum `usd` for each year, for all other labels, and overall."""
    labels = [f"'{year}'" for year in years]
    conditions = [
        *(f"report_year = {label}" for label in labels),
        f"report_year NOT IN ({', '.join(labels)})" if labels else "true",
        "true",
    ]
    return [
        F.expr(f"sum(usd) FILTER (WHERE {condition}) AS {name}")
        for condition, name in zip(conditions, year_column_names(years), strict=True)
    ]


def title_year_pivot(
    revenue: DataFrame, years: Sequence[int], per: Sequence[str] = ()
) -> DataFrame:
    """Pivot `compute_title_revenue` output to one row per title and one column per year.

    Cells without sales are null. The totals row is flagged `is_total` to tell it from a title.
    """
    return (
        revenue.groupingSets([[*per, "title"], list(per)], *per, "title")
        .agg((F.grouping("title") == 1).alias("is_total"), *year_agg_columns(years))
        .select(*per, "is_total", "title", *year_column_names(years))
    )


def split_pivot_margins(pivot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `title_year_pivot` output into its title rows and its totals row."""
    return pivot.filter("NOT is_total").drop("is_total"), pivot.filter("is_total").drop(
        "is_total"
    )


def align_life_years(revenue: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum `compute_title_revenue` output by title and year, adding `life_year` and the title total.

    `life_year` numbers a title's years consecutively from 0, skipping years without sales. Each
    window partition holds one row per year label.
    """
    title_window = Window.partitionBy(*per, "title")
    return (
        revenue.groupBy(*per, "title", "report_year")
        .agg(*sum_columns("usd"))
        .select(
            *per,
            "title",
            (F.row_number().over(title_window.orderBy("report_year")) - 1).alias(
                "life_year"
            ),
            "report_year",
            "usd",
            F.sum("usd").over(title_window).alias("total_usd"),
        )
    )


def life_year_crosstab(life_years: DataFrame) -> DataFrame:
    """Pivot `align_life_years` output to one row per title, with `life_year_<n>` columns."""
    pivoted = life_years.groupBy("title", "total_usd").pivot("life_year").sum("usd")
    life_year_columns = [f"life_year_{life_year}" for life_year in pivoted.columns[2:]]
    return pivoted.toDF("title", "total_usd", *life_year_columns).select(
        "title", *life_year_columns, "total_usd"
    )


def product_year_pivot(revenue: DataFrame, key: str = "product_id") -> DataFrame:
    """Sum `compute_product_revenue` output at each `level`: `cell`, `product`, `year` and `all`."""
    level = F.expr(
        "get(array('cell', 'product', 'year', 'all'), int(grouping_id())) AS level"
    )
    return (
        revenue.cube(key, "report_year")
        .agg(level, *sum_columns("usd"))
        .select("level", key, "report_year", "usd")
    )


def product_year_crosstab(pivot: DataFrame, key: str = "product_id") -> DataFrame:
    """Pivot `product_year_pivot` output to a column per year label, `total_usd` and a totals row.

    Spark raises an error if there are more distinct labels than `spark.sql.pivotMaxValues`.
    """
    cells = pivot.selectExpr(
        "level IN ('year', 'all') AS is_total",
        key,
        "if(level IN ('cell', 'year'), concat('y', report_year), 'total_usd') AS label",
        "usd",
    )
    pivoted = cells.groupBy("is_total", key).pivot("label").sum("usd")
    if "total_usd" not in pivoted.columns:
        return cells.selectExpr("is_total", key, "usd AS total_usd")
    return pivoted.toDF(*_disambiguate_column_names(pivoted.columns))


def _disambiguate_column_names(labels: Iterable[str]) -> list[str]:
    """Resolve case-insensitive name collisions: `y2020uk` after `y2020UK` becomes `y2020uk_`."""
    names = {}
    for name in labels:
        while name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())
