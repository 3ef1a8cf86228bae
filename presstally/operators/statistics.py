"""Summary statistics, including exact percentiles that avoid holding all values in one task."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.operators.joins import lookup_join
from presstally.operators.reshape import literal_rows, union_reports

PERCENTS = (5, 25, 50, 75, 95)
QUARTILES = (25, 50, 75)
# Approximate percentiles have a relative rank error of at most 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 10_000

_SERIES_KEYS = ("scope", "measure")
_SUMMARY_STATS = ("n", "mean", "stddev", "minimum", "maximum")
# Ordered log-scale bins, each 0.1% wider than the last. Fewer than 180,000 bins cover all numbers
# of up to 38 digits, regardless of the row count.
_BIN_EXPR = "CAST(signum(value) * floor(log1p(abs(value)) * 1000) AS INT)"


def percent_name(percent: int) -> str:
    """Return the column name for a percentile, such as `p05`."""
    return f"p{percent:02d}"


def summarise_measures(
    df: DataFrame,
    measures: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    scopes: Mapping[str, Column] | None = None,
    exact: bool = True,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute `n`, `mean`, sample `stddev`, `minimum`, `maximum` and percentiles such as `p05`.

    Returns one row for each `measure` and `scope` with non-null values, grouped by the `per`
    columns. The 'all' scope covers every row, and `scopes` maps further scope names to filter
    conditions.

    Exact percentiles are linearly interpolated at position p * (n - 1). They scan `df` twice, so
    materialize it first if it is expensive to compute. Approximate percentiles are values from the
    data, found in a single pass with a fixed-size sketch.
    """
    values = _unpivot_measures(df, measures, scopes or {}, per)
    if exact:
        return _exact_summary(values, percents, per)
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percents], ESTIMATE_ACCURACY
    )
    return values.groupBy(*per, *_SERIES_KEYS).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        *[estimates[index].alias(percent_name(p)) for index, p in enumerate(percents)],
    )


def describe_measures(
    df: DataFrame,
    measures: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    scopes: Mapping[str, Column] | None = None,
    exact: bool = True,
) -> DataFrame:
    """Run `summarise_measures`, adding an `n` = 0 row for each scope and measure with no values."""
    default_rows = literal_rows(
        df.sparkSession,
        product(["all", *(scopes or {})], measures, [0]),
        "scope string, measure string, n bigint",
    )
    stat_cols = [
        "n",
        "mean",
        "stddev",
        "minimum",
        *map(percent_name, percents),
        "maximum",
    ]
    return (
        union_reports(
            default_rows, summarise_measures(df, measures, percents, scopes, exact)
        )
        .groupBy(*_SERIES_KEYS)
        .agg(*[F.max(name).alias(name) for name in stat_cols])
    )


def column_profile(df: DataFrame, groups_df: DataFrame | None = None) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count.

    If `groups_df` is given, each of its rows is a group key that gets its own profile, even if it
    matches no rows in `df`.
    """
    per = [] if groups_df is None else groups_df.columns
    dtypes = df.drop(*per).dtypes
    non_null_flags = [F.isnotnull(name).cast("int").alias(name) for name, _ in dtypes]
    counts = df.select(*per, F.lit(1).alias("row_count"), *non_null_flags)
    return profile_from_counts(counts, dtypes, groups_df)


def profile_from_counts(
    counts: DataFrame,
    dtypes: Sequence[tuple[str, str]],
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Build a `column_profile` by summing partial `row_count` and per-column non-null counts."""
    per = [] if groups_df is None else groups_df.columns
    counts = counts if groups_df is None else union_reports(counts, groups_df)
    counts = counts.groupBy(*per).agg(*sum_columns(*counts.drop(*per).columns))
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            "row_count",
            F.col(name).alias("non_null"),
        )
        for name, data_type in dtypes
    ]
    return counts.select(*per, F.inline(F.array(*entries)))


def _unpivot_measures(
    df: DataFrame,
    measures: Sequence[str],
    scopes: Mapping[str, Column],
    per: Sequence[str],
) -> DataFrame:
    """Unpivot to one (`scope`, `measure`, `value`) row per non-null value and matching scope."""
    scope_labels = [F.when(condition, name) for name, condition in scopes.items()]
    measure_cols = [F.col(name).cast("double") for name in measures]
    return (
        df.select(
            *per,
            F.explode(F.array(F.lit("all"), *scope_labels)).alias("scope"),
            *measure_cols,
        )
        .filter("scope IS NOT NULL")
        .unpivot([*per, "scope"], list(measures), "measure", "value")
        .filter("value IS NOT NULL")
    )


def _exact_summary(
    values: DataFrame, percents: Sequence[int], per: Sequence[str]
) -> DataFrame:
    """Compute exact statistics, sorting only the histogram bins that contain each percentile."""
    series_keys = [*per, *_SERIES_KEYS]
    binned_df = values.withColumn("slice", F.expr(_BIN_EXPR))
    # `start` is the 0-based position of the first row of a bin or, further down, of a value.
    contains_target_rank = "start <= lower + 1 AND start + count > lower"
    target_bins = (
        _histogram(binned_df, series_keys)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("lower", F.expr("percent * (n - 1) DIV 100"))
        .filter(contains_target_rank)
        .drop("count")
    )
    bin_window = Window.partitionBy(*series_keys, "percent", "slice").orderBy("value")
    # Each series and percentile needs at most two bins, so broadcasting is safe if `per` is empty.
    # Duplicate values are counted rather than sorted.
    join_keys = [*series_keys, "slice"]
    bounding_values = (
        (
            lookup_join(binned_df, target_bins, join_keys, "inner")
            if per
            else binned_df.join(F.broadcast(target_bins), join_keys)
        )
        .groupBy(*target_bins.columns, "value")
        .count()
        .withColumn(
            "start", F.col("start") + F.sum("count").over(bin_window) - F.col("count")
        )
        .filter(contains_target_rank)
    )

    def interpolate(percent: int) -> Column:
        low, high = (
            f"{agg}(value) FILTER (WHERE percent = {percent})" for agg in ("min", "max")
        )
        weight = f"({percent} * (n - 1) % 100) / 100"
        return F.expr(f"{low} + ({high} - {low}) * ({weight})").alias(
            percent_name(percent)
        )

    return bounding_values.groupBy(*series_keys, *_SUMMARY_STATS).agg(
        *map(interpolate, percents)
    )


def _histogram(binned_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return each bin's `count` and `start` position, with the `_SUMMARY_STATS` of its series."""
    partition_clause = f"PARTITION BY {', '.join(series_keys)}"
    over_clause = f"OVER ({partition_clause})"
    squared_deviations = (
        f"sum(count * (variance + pow(centre - mean, 2))) {over_clause}"
    )
    return (
        binned_df.groupBy(*series_keys, "slice")
        .agg(
            F.count("*").alias("count"),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .selectExpr(
            "*",
            f"sum(count) {over_clause} AS n",
            f"sum(count * centre) {over_clause} AS total",
        )
        .withColumn("mean", F.expr("total / n"))
        .selectExpr(
            *series_keys,
            "slice",
            "count",
            f"sum(count) OVER ({partition_clause} ORDER BY slice) - count AS start",
            "n",
            "mean",
            f"sqrt(try_divide({squared_deviations}, n - 1)) AS stddev",
            f"min(low) {over_clause} AS minimum",
            f"max(high) {over_clause} AS maximum",
        )
    )
