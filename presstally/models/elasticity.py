"""Price elasticity of e-book demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.operators.joins import first_per_key, salted_join
from presstally.operators.reshape import drop_null_rows
from presstally.sources.schemas import DIGITAL_LINE_KEY
from presstally.storage import materialize

# Prices are compared only within the same book, marketplace, currency and year.
FIXED_EFFECT_KEYS = ("asin", "marketplace", "currency", "report_year")


def price_elasticity(digital_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate price `elasticity` and its `std_error` for each product line, including null.

    Regresses log units on log price with a fixed effect per `FIXED_EFFECT_KEYS` group. `cells`
    counts the groups with price variation, and `observations` counts their distinct e-book sales
    lines with positive price and units. An elasticity below -1 means a discount raises revenue.
    The standard error is null if there are no residual degrees of freedom.
    """
    product_lines = first_per_key(catalog, "asin", ["product_line"])
    points = salted_join(
        materialize(_centred_points(digital_sales)), product_lines, ["asin"]
    )
    # Wrap the join key in a struct to make the join null-safe.
    points = points.withColumn("line", F.struct("product_line"))
    fits = materialize(
        points.groupBy("line").agg(
            F.count_if("is_first").alias("cells"),
            F.sum("n").alias("observations"),
            F.expr("try_divide(sum(n * x * y), sum(n * x * x)) AS elasticity"),
        )
    )
    # Compute residuals in a second pass: deriving them from sums loses precision on a close fit.
    rss_sql = "sum(n * pow(y - elasticity * x, 2))"
    dof_sql = "(observations - cells - 1)"
    variance_sql = f"try_divide({rss_sql}, {dof_sql} * sum(n * x * x))"
    return (
        salted_join(points, fits, ["line"])
        .groupBy("product_line", "cells", "observations", "elasticity")
        .agg(F.sqrt(F.expr(variance_sql)).alias("std_error"))
    )


def _centred_points(digital_sales: DataFrame) -> DataFrame:
    """Return log price `x` and log units `y`, demeaned per group, with their line count `n`.

    Identical points are aggregated first, so a bestseller's window partition grows with its
    distinct points rather than its number of sales.
    """
    group_window = Window.partitionBy(*FIXED_EFFECT_KEYS)

    def relative_log(name: str) -> Column:
        # Normalise by the group minimum so that a constant column gives exactly 0.
        group_min = F.min(name).over(group_window)
        return F.log1p((F.col(name) - group_min).cast("double") / group_min)

    def demean(name: str) -> Column:
        mean = F.sum(F.col("n") * F.col(name)).over(group_window) / F.sum("n").over(
            group_window
        )
        return (F.col(name) - mean).alias(name)

    point_cols = (*FIXED_EFFECT_KEYS, "offer_price", "units_sold")
    return (
        drop_null_rows(digital_sales, *FIXED_EFFECT_KEYS)
        .filter("sheet = 'e-books' AND offer_price > 0 AND units_sold > 0")
        .select(*DIGITAL_LINE_KEY, *point_cols)
        .distinct()
        .groupBy(*point_cols)
        .agg(F.count("*").alias("n"))
        .withColumns(
            {"x": relative_log("offer_price"), "y": relative_log("units_sold")}
        )
        .select(
            "asin",
            "n",
            demean("x"),
            demean("y"),
            (F.row_number().over(group_window.orderBy("x", "y")) == 1).alias(
                "is_first"
            ),
            (F.max("x").over(group_window) > 0).alias("price_varies"),
        )
        .filter("price_varies")
    )
