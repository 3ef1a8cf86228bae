"""Digital demand over time: launch cohort curves and refund spike detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.money import safe_divide, sum_columns
from presstally.functions.periods import month_index
from presstally.operators.joins import first_per_key
from presstally.operators.reshape import fill_series, union_reports, drop_null_rows
from presstally.plans.digital import filter_dated_lines


def aggregate_by_product_month(digital_sales: DataFrame, **sum_cols: str) -> DataFrame:
    """Sum columns, passed as `alias="column"`, per `asin` and `month_start`.

    Even a bestseller has at most one row per month, so windows over the result avoid skew.
    """
    return (
        filter_dated_lines(drop_null_rows(digital_sales, "asin"))
        .groupBy("asin", "month_start")
        .agg(*sum_columns(**sum_cols))
    )


def launch_cohort_curves(
    digital_sales: DataFrame, catalog: DataFrame, years: Sequence[int], months: int = 24
) -> DataFrame:
    """Compute monthly, cumulative and per-product units by publication year and age in months."""
    products = (
        first_per_key(catalog, "asin", ["pub_date"])
        .withColumn("cohort_year", F.year("pub_date"))
        .filter(F.col("cohort_year").isin(*years))
    )
    age_months = month_index("month_start") - month_index("pub_date")
    cohort_sales = (
        aggregate_by_product_month(digital_sales, net_units="net_units_sold")
        .join(products, "asin")
        .select("cohort_year", age_months.alias("age_months"), "net_units")
    )
    launches = products.selectExpr("cohort_year", "0 AS age_months", "1L AS launched")
    curves = fill_series(
        union_reports(launches, cohort_sales),
        keys=["cohort_year"],
        axis="age_months",
        points=F.sequence(F.lit(0), F.lit(months - 1)),
        measures=["launched", "net_units"],
    )
    cumulative_window = Window.partitionBy("cohort_year").orderBy("age_months")
    return curves.select(
        "cohort_year",
        "age_months",
        F.sum("launched").over(cumulative_window).alias("products"),
        "net_units",
        F.sum("net_units").over(cumulative_window).alias("cumulative_units"),
    ).withColumn("units_per_product", safe_divide("cumulative_units", "products"))


def refund_spikes(
    digital_sales: DataFrame,
    min_refunds: int = 5,
    factor: int = 3,
    lookback_months: int = 6,
) -> DataFrame:
    """Find months in which a product's refund rate exceeds `factor` times its trailing rate."""
    lookback_window = (
        Window.partitionBy("asin")
        .orderBy(month_index("month_start"))
        .rangeBetween(-lookback_months, -1)
    )
    # Cross-multiply as decimals to keep the comparison exact and avoid overflow on bestsellers.
    is_spike = (
        "CAST(refunded AS DECIMAL(19)) * prior_sold"
        f" > CAST(prior_refunded AS DECIMAL(19)) * sold * {factor}"
    )
    return (
        aggregate_by_product_month(
            digital_sales, sold="units_sold", refunded="units_refunded"
        )
        .withColumns(
            {
                f"prior_{name}": F.sum(name).over(lookback_window)
                for name in ("sold", "refunded")
            }
        )
        .filter(f"refunded >= {min_refunds} AND prior_sold > 0 AND {is_spike}")
    )
