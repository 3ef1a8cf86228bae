"""Forecast next year's print units per edition."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.models.history import (
    aggregate_edition_years,
    unit_histories,
    units_in_year_sql,
)
from presstally.operators.joins import first_per_key
from presstally.storage import materialize

RIDGE_PENALTY = 0.01
LINE_BUCKETS = 128

_LEVEL = f"log1p({units_in_year_sql('origin')})"
_AGE = "origin - year(pub_date)"


def _lagged_log_diff(lag: int) -> str:
    """Return SQL for log units at `origin - lag` minus those at `origin`; null if missing."""
    return f"log1p(try_element_at(history, origin - {lag})) - {_LEVEL}"


# Edition features as of the end of the `origin` year. Null features are imputed as 0.
FEATURES = {
    "level": _LEVEL,
    "sold_nothing": f"{_LEVEL} = 0",
    "one_year_back": _lagged_log_diff(1),
    "two_years_back": _lagged_log_diff(2),
    "is_first_year": "NOT map_contains_key(history, origin - 1)",
    "is_preorder": f"{_AGE} < 0",
    "is_launch_year": f"{_AGE} = 0",
    "is_second_year": f"{_AGE} = 1",
    "missed_part_of_year": f"if({_AGE} = 0, ln(12 / (13 - month(pub_date))), 0)",
    "launch_year_back": f"if({_AGE} = 1, {_lagged_log_diff(1)}, 0)",
    "log_age": f"log1p(greatest({_AGE}, 0))",
}


def forecast_edition_units(
    print_sales: DataFrame, catalog: DataFrame, year: int, first_year: int
) -> DataFrame:
    """Forecast `predicted_units` in `year` for each ISBN with sales in the previous year.

    Fits a ridge regression to the year-over-year change in log units, using all editions since
    `first_year`. The normal-equation solver needs one pass and fixed-size aggregates. Sales in
    `year` are returned as `actual_units` but excluded from training. If there is no training
    data, the forecast falls back to `last_units`.
    """
    sales = print_sales.filter(
        F.col("report_year").isin(*map(str, range(first_year, year + 1)))
    )
    editions = first_per_key(catalog, "isbn_13", ["product_line", "pub_date"])
    features_df = materialize(
        unit_histories(aggregate_edition_years(sales))
        .join(editions, "isbn_13", "left")
        .withColumn("origin", F.explode(F.map_keys("history")))
        .filter(F.col("origin") < year)
        .selectExpr(
            "isbn_13",
            "origin",
            "lower(product_line) AS line",
            f"{units_in_year_sql('origin')} AS last_units",
            f"{units_in_year_sql('origin + 1')} AS actual_units",
            *[
                f"coalesce(double({sql}), 0) AS {name}"
                for name, sql in FEATURES.items()
            ],
        )
    )
    hasher = FeatureHasher(
        inputCols=["line"], outputCol="lines", numFeatures=LINE_BUCKETS
    )
    assembler = VectorAssembler(inputCols=[*FEATURES, "lines"], outputCol="features")
    examples = assembler.transform(hasher.transform(features_df))
    training_df = examples.filter(F.col("origin") < year - 1)
    scoring_df = examples.filter(F.col("origin") == year - 1)

    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        labelled_df = training_df.withColumn(
            "label", F.expr("log1p(actual_units) - level")
        )
        predictions = (
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
            .fit(labelled_df)
            .transform(scoring_df)
        )
    # Round to four decimals to hide floating-point noise that depends on task completion order.
    units_sql = "round(greatest(expm1(level + prediction), 0), 4)"
    return predictions.selectExpr(
        "isbn_13", "last_units", "actual_units", f"{units_sql} AS predicted_units"
    )
