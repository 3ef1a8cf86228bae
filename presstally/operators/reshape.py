"""Helpers to filter, union, sort and gap-fill DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def union_reports(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_metrics(*metric_dfs: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge results with different columns and one row overall or `per` key, without a join."""
    unioned_df = union_reports(*metric_dfs)
    metric_cols = unioned_df.drop(*per).columns
    return unioned_df.groupBy(*per).agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )


def sort_by_measure(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    """Sort by `measure` descending with nulls last, then by `tiebreakers` ascending."""
    return df.orderBy(F.desc_nulls_last(measure), *tiebreakers)


def get_top_k(
    df: DataFrame, k: int, measure: str, *tiebreakers: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `sort_by_measure`, overall or `per` key, with a 1-based `rank`.

    Each task keeps only its local top `k`, which avoids a full sort.
    """
    if per:
        rank_window = Window.partitionBy(*per).orderBy(
            F.desc_nulls_last(measure), *tiebreakers
        )
        return df.select(F.row_number().over(rank_window).alias("rank"), "*").where(
            f"rank <= {k}"
        )
    entry = F.struct(
        F.isnull(measure).alias("is_null"),
        F.negative(measure).alias("descending"),
        F.struct(*tiebreakers).alias("ties"),
        F.struct(*df.columns).alias("row"),
    )
    return (
        sort_by_measure(df, measure, *tiebreakers)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
        .select(F.posexplode("best").alias("position", "entry"))
        .selectExpr("position + 1 AS rank", "entry.row.*")
    )


def fill_series(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    points: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` for each key and element of the `points` array, filling gaps with 0.

    Rows whose `axis` value is not in `points` are excluded from the sums, but their key still gets
    a series. Each series is collected after aggregation, so it is never longer than `points`.
    """
    point = F.when(F.array_contains(points, F.col(axis)), F.col(axis))
    sums = df.groupBy(*keys, point.alias(axis)).agg(
        F.struct(*[F.sum(name).alias(name) for name in measures]).alias("sums")
    )
    entry = F.when(F.isnotnull(axis), F.struct(axis, "sums"))
    series = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("series")
    )
    point_sums = F.try_element_at("series", F.col(axis))
    return series.withColumn(axis, F.explode(points)).select(
        *keys,
        axis,
        *[F.coalesce(point_sums[name], F.lit(0)).alias(name) for name in measures],
    )
