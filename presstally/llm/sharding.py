"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008). Rows are processed entirely
with DataFrame functions; NumPy only samples the matrix, which has one row per input partition.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.columns import unique_column_name
from presstally.session import get_shuffle_partitions
from presstally.storage import materialize

# Low bits of `monotonically_increasing_id` that hold the row number, below the partition id.
_ROW_BITS = 33
# Use more sections (shard buckets) than shuffle partitions so hash partitioning stays balanced.
SECTIONS_PER_PARTITION = 8


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    All permutations are equally likely. Shard sizes differ by at most one, with larger shards
    first. Assignment ignores row values, so nulls and duplicates are distributed like other rows.
    With fewer rows than shards, the trailing shards are empty. The result is deterministic for a
    given seed and input partitions.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    row_id, part_id, bounds = (
        unique_column_name(df, name) for name in ("place", "origin", "ends")
    )

    # Materialize the row ids so the per-partition permutations survive executor failures.
    permuted_df = materialize(
        df.withColumn(row_id, F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions(row_id)
        .withColumn(row_id, F.monotonically_increasing_id())
    ).withColumn(part_id, F.shiftright(row_id, _ROW_BITS))

    routing_df = _build_routing_table(
        permuted_df.groupBy(part_id).count(), shards, seed
    ).toDF(part_id, bounds)
    rank = F.col(row_id).bitwiseAND(2**_ROW_BITS - 1)
    sharded_df = permuted_df.join(routing_df, part_id).withColumn(
        "shard", F.size(F.filter(bounds, lambda bound: bound <= rank))
    )
    return _permute_shards(sharded_df.drop(part_id, bounds), row_id, shards, seed).drop(
        row_id
    )


def write_shards(df: DataFrame, folder: str, shards: int, seed: int = 0) -> None:
    """Shuffle `df` into new Parquet partitions `folder/shard=N`, with each file sorted by slot."""
    sharded_df = assign_shards(df, shards, seed).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(folder)


def communication_matrix(
    row_counts: Sequence[int], shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard in a uniform shuffle."""
    base_size, remainder = divmod(sum(row_counts), shards)
    capacity = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(row_counts), shards), np.int64)
    for allocation, count in zip(matrix, row_counts):
        allocation += _draw_without_replacement(capacity, count, rng)
        capacity = capacity - allocation
    return matrix


def _build_routing_table(
    partition_sizes: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Map each input partition to the exclusive upper bound on row rank for each shard.

    Collects one count per partition. The table is materialized so that Spark knows its size and
    broadcasts it only if it is small.
    """
    counts = dict(sorted(partition_sizes.collect()))
    matrix = communication_matrix(
        list(counts.values()), shards, np.random.default_rng(seed)
    )
    bounds_json = json.dumps(dict(zip(counts, matrix.cumsum(axis=1).tolist())))
    entries = F.explode(F.from_json(F.lit(bounds_json), "map<string, array<bigint>>"))
    routing_df = partition_sizes.sparkSession.range(0, 1, numPartitions=1).select(
        entries
    )
    return materialize(routing_df.selectExpr("bigint(key) AS origin", "value AS ends"))


def _draw_without_replacement(
    pool: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of a billion items.

    Each round takes a Bernoulli sample of the pool. If it exceeds the remaining count, it becomes
    the new pool; otherwise it is accepted in full.
    """
    sample = np.zeros_like(pool)
    while count:
        candidates = rng.binomial(pool, count / pool.sum())
        if candidates.sum() > count:
            pool = candidates
        else:
            sample = sample + candidates
            pool = pool - candidates
            count = count - candidates.sum()
    return sample


def _permute_shards(df: DataFrame, row_id: str, shards: int, seed: int) -> DataFrame:
    """Shuffle and randomly number each shard's rows without sending a whole shard to one task.

    Rows are hashed into buckets within their shard. The buckets are permuted independently and
    then concatenated.
    """
    bucket = unique_column_name(df, "section")
    offset = unique_column_name(df, "first")
    num_buckets = -(
        -SECTIONS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) // shards
    )
    df = df.withColumn(
        bucket, F.pmod(F.xxhash64(F.lit(seed), F.lit(1), row_id), num_buckets)
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket)
    ) - F.col("count")
    # One row per bucket, which bounds the broadcast size.
    offsets_df = (
        df.groupBy("shard", bucket)
        .count()
        .select("shard", bucket, rows_before.alias(offset))
    )
    shuffle_window = Window.partitionBy("shard", bucket).orderBy(
        F.xxhash64(F.lit(seed), F.lit(2), row_id), row_id
    )
    return (
        df.join(F.broadcast(offsets_df), ["shard", bucket])
        .withColumn("slot", F.col(offset) + F.row_number().over(shuffle_window) - 1)
        .drop(bucket, offset)
    )
