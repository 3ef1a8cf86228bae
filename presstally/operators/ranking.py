"""Global ranks and running totals without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.operators.reshape import literal_rows
from presstally.storage import materialize


def add_ordered_id(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add an ID column that increases from 0, with gaps, in order of the unique key `order_by`.

    The gaps are nondeterministic, so materialize the result before reading it more than once.
    """
    return df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], measure: str
) -> DataFrame:
    """Add `rank`, `running_total` and `grand_total` for a non-null `measure`, by `order_by`.

    Rows are split into range partitions of similar size, so `order_by` must be a unique key. Each
    partition computes a local running total and adds an offset for the preceding partitions.
    """
    # Spark resamples the range bounds on each run, so materialize to keep them stable.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    stats_df = partitioned_df.groupBy("_range").agg(F.count("*"), F.sum(measure))
    sum_type = stats_df.dtypes[-1][1]
    # Only one row per shuffle partition is collected and broadcast.
    partition_stats = sorted(stats_df.collect())
    row_offsets = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=0
    )
    *sum_offsets, grand_total = accumulate(
        (subtotal for _, _, subtotal in partition_stats), initial=0
    )
    offsets = literal_rows(
        df.sparkSession,
        [
            (partition_id, row_offset, sum_offset, grand_total)
            for (partition_id, _, _), row_offset, sum_offset in zip(
                partition_stats, row_offsets, sum_offsets
            )
        ],
        f"_range int, _rows_before bigint, _total_before {sum_type}, grand_total {sum_type}",
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("_total_before") + F.sum(measure).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
