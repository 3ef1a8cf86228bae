"""Revenue across the three channels. `print_sales` and `digital_sales` need a `usd` column."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.money import safe_divide, total, total_usd, sum_columns
from presstally.functions.periods import leading_year, month_sequence, month_start
from presstally.operators.joins import first_per_key, salted_join
from presstally.operators.reshape import fill_series, union_reports, drop_null_rows
from presstally.storage import materialize

TRAILING_MONTHS = 12


def sales_ledger(
    print_sales: DataFrame, digital_sales: DataFrame, direct_sales: DataFrame
) -> DataFrame:
    """Union all channels into one row per sale, with its year, product, units and USD amount."""
    product_exprs = {
        "print": "isbn_13",
        "digital": "coalesce(asin, isbn)",
        "direct": "isbn_13",
    }
    unit_columns = {
        "print": "net_quantity",
        "digital": "net_units_sold",
        "direct": "quantity",
    }
    channel_ledgers = [
        lines.select(
            F.lit(channel).alias("channel"),
            "account_id",
            year.alias("sale_year"),
            F.expr(product_exprs[channel]).cast("string").alias("product"),
            F.col(unit_columns[channel]).alias("units"),
            "usd",
        )
        for channel, (lines, year) in _get_channel_sources(
            print_sales, digital_sales, direct_sales
        ).items()
    ]
    return union_reports(*channel_ledgers)


def channel_year_revenue(
    print_sales: DataFrame, digital_sales: DataFrame, direct_sales: DataFrame
) -> DataFrame:
    """Compute yearly revenue, `share` and year-over-year ratio for each channel and for `all`."""
    channel_totals = [
        lines.groupBy(year.alias("year"))
        .agg(F.count("*").alias("lines"), total_usd(lines))
        .selectExpr(
            f"stack(2, '{channel}', year, 'all', year) AS (channel, sale_year)", "*"
        )
        for channel, (lines, year) in _get_channel_sources(
            print_sales, digital_sales, direct_sales
        ).items()
    ]
    year_total = F.expr("max(if(channel = 'all', usd, NULL))").over(
        Window.partitionBy("sale_year")
    )
    prior_year_window = (
        Window.partitionBy("channel").orderBy("sale_year").rangeBetween(-1, -1)
    )
    return (
        drop_null_rows(union_reports(*channel_totals), "sale_year")
        .groupBy("channel", "sale_year")
        .agg(*sum_columns("lines", "usd"))
        .withColumn("share", safe_divide("usd", year_total))
        .withColumn(
            "prior_year_ratio", safe_divide("usd", F.sum("usd").over(prior_year_window))
        )
    )


def monthly_revenue_trend(
    digital_sales: DataFrame,
    direct_sales: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute monthly digital and direct revenue per account, with a trailing 12-month total.

    Every month in the range gets a row. Print sales are excluded because they are reported yearly.
    """
    digital_revenue = (
        digital_sales.groupBy("account_id", "report_month", "report_year")
        .agg(total_usd(digital_sales).alias("digital_usd"))
        .select("account_id", month_start().alias("month_start"), "digital_usd")
    )
    direct_revenue = direct_sales.selectExpr(
        "account_id",
        "trunc(sale_date, 'month') AS month_start",
        "usd_revenue AS direct_usd",
    )
    monthly_revenue = fill_series(
        union_reports(digital_revenue, direct_revenue),
        keys=["account_id"],
        axis="month_start",
        points=month_sequence(first_month, last_month),
        measures=["digital_usd", "direct_usd"],
    )
    trailing_window = (
        Window.partitionBy("account_id")
        .orderBy("month_start")
        .rowsBetween(1 - TRAILING_MONTHS, 0)
    )
    is_full_year = F.count("*").over(trailing_window) == TRAILING_MONTHS
    trailing_total = F.expr("sum(digital_usd + direct_usd)").over(trailing_window)
    return monthly_revenue.withColumn(
        "trailing_12_usd", F.when(is_full_year, trailing_total)
    )


def edition_net_earnings(
    print_sales: DataFrame,
    digital_sales: DataFrame,
    direct_sales: DataFrame,
    catalog: DataFrame,
    authors: DataFrame,
    rate: float,
) -> DataFrame:
    """Compute lifetime revenue by channel, author share and net earnings per catalog entry.

    Each sale is attributed once, to the first entry with its ISBN. Digital sales match on ASIN and
    fall back to ISBN. Unmatched sales are grouped into one row with a null `row_ord`. Only authors
    on the roster earn a share.
    """
    isbn = F.col("isbn_13").cast("string").alias("isbn")
    sales_totals = materialize(
        union_reports(
            print_sales.groupBy(isbn).agg(*sum_columns(print_usd="usd")),
            digital_sales.groupBy("asin", F.expr("replace(isbn, '-') AS isbn")).agg(
                total_usd(digital_sales).alias("digital_usd")
            ),
            direct_sales.groupBy(isbn).agg(*sum_columns(direct_usd="usd_revenue")),
        )
    )
    for key in ("asin", "isbn"):
        entry_lookup = first_per_key(
            catalog.select("row_ord", "asin", isbn), key, ["row_ord"]
        )
        sales_totals = salted_join(
            sales_totals, entry_lookup.withColumnRenamed("row_ord", f"by_{key}"), [key]
        )

    author_rates = authors.select(
        "author_id", F.lit(Decimal(str(rate))).alias("rate")
    ).distinct()
    entries = salted_join(
        catalog.select("row_ord", "title", "author_id"), author_rates, ["author_id"]
    )
    channel_columns = ("print_usd", "digital_usd", "direct_usd")
    return (
        union_reports(
            entries,
            sales_totals.withColumn("row_ord", F.coalesce("by_asin", "by_isbn")),
        )
        .groupBy("row_ord")
        .agg(
            F.max("title").alias("title"),
            F.max("rate").alias("rate"),
            *[
                total(name).cast("decimal(28,4)").alias(name)
                for name in channel_columns
            ],
        )
        .withColumn("total_usd", F.expr(" + ".join(channel_columns)))
        .withColumn(
            "author_share_usd", F.expr("coalesce(rate * (print_usd + digital_usd), 0)")
        )
        .withColumn("net_usd", F.expr("total_usd - author_share_usd"))
        .drop("rate")
    )


def _get_channel_sources(
    print_sales: DataFrame, digital_sales: DataFrame, direct_sales: DataFrame
) -> dict[str, tuple[DataFrame, Column]]:
    """Map each channel to its sales lines, with revenue in `usd`, and its sale year expression."""
    return {
        "print": (print_sales, leading_year()),
        "digital": (digital_sales, leading_year()),
        "direct": (
            direct_sales.withColumnRenamed("usd_revenue", "usd"),
            F.year("sale_date"),
        ),
    }
