"""Exponential decay model for print sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.models.history import aggregate_edition_years
from presstally.operators.joins import first_per_key


def fit_sales_decay(
    print_sales: DataFrame, catalog: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Fit a least-squares regression of log units on age in years for each product line.

    `yearly_retention` is the fraction of sales an edition retains from one year to the next. `years`
    should contain only complete years; the publication year is excluded because it is partial.
    """
    filtered_sales_df = print_sales.filter(F.col("report_year").isin(*map(str, years)))
    return (
        aggregate_edition_years(filtered_sales_df)
        .join(
            first_per_key(catalog, "isbn_13", ["product_line", "pub_date"]), "isbn_13"
        )
        .withColumn("age", F.expr("year - year(pub_date)"))
        .filter("units > 0 AND age >= 1 AND product_line IS NOT NULL")
        .groupBy("product_line")
        .agg(
            F.count("*").alias("observations"),
            F.regr_intercept(F.ln("units"), "age").alias("intercept"),
            F.regr_slope(F.ln("units"), "age").alias("slope"),
            F.expr("min(age) < max(age) AS has_spread"),
        )
        .filter("has_spread")
        .drop("has_spread")
        .withColumn("yearly_retention", F.exp("slope"))
    )
