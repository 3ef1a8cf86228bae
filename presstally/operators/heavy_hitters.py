"""Approximate heavy hitters per group, without shuffling a count for every item."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.operators.joins import lookup_join
from presstally.tasks.frequent_items import summarise


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    item_col: str,
    weight_col: str,
    share: float,
    error: float,
) -> DataFrame:
    """Find the items that account for at least `share` of their group's weight.

    Returns each item's weight `estimate` and its group's exact `total`. `group_col` and `item_col`
    must hold non-null strings, and `weight_col` positive integers. Estimates never overcount, and
    undercount by at most `error` times the total. Every item at or above `share` is returned, and
    none below `share - error`.

    Each task reduces its rows to `1 / error` counters per group, and these summaries are merged by
    addition (Agarwal et al., "Mergeable summaries", 2012).
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    counters = (
        df.select(group_col, item_col, F.col(weight_col).cast("bigint"))
        .toDF("group", "item", "weight")
        .mapInArrow(
            partial(summarise, counters=math.ceil(1 / error)),
            "group string, item string, weight bigint",
        )
        # The join would otherwise infer this filter on only one branch, preventing scan reuse.
        .filter("group IS NOT NULL")
        .groupBy("group", "item")
        .agg(F.sum("weight").alias("weight"))
    )
    group_totals = counters.groupBy("group").agg(F.sum("weight").alias("total"))
    estimate = F.when(F.isnotnull("item"), F.col("weight"))
    return (
        lookup_join(counters, group_totals, ["group"], "inner")
        .filter(estimate >= F.col("total") * (share - error))
        .select("group", "item", "weight", "total")
        .toDF(group_col, item_col, "estimate", "total")
    )
