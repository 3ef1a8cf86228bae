"""Pairwise comparison of rows that share a key, in tiles of bounded size.

For each key, probe-side rows (`visitor` is true) are compared with build-side (resident) rows. A
side that is too large for one task is split into hash buckets, and each bucket is paired with every
bucket of the other side. No rows are dropped, and a pair is materialized only if the comparison
emits it.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.llm.ragged import run_starts
from presstally.operators.joins import find_hot_keys, lookup_join
from presstally.session import get_shuffle_partitions
from presstally.storage import materialize

# One (build side, probe side) pair for each tile where both sides are non-empty.
Tiles = Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]


def assign_tiles(df: DataFrame, capacity: int) -> DataFrame:
    """Replicate each row for every `tile` it belongs to. Scans `df` twice.

    Requires the columns `key`, `id`, `weight` and the boolean `visitor`. The total weight on each
    side of a tile is limited to approximately `capacity`.
    """
    oversized_keys_df = materialize(
        df.groupBy("key")
        .agg(
            F.expr(f"ceil(sum(if(visitor, 0, weight)) / {capacity}) AS resident_parts"),
            F.expr(f"ceil(sum(if(visitor, weight, 0)) / {capacity}) AS visitor_parts"),
            F.expr("count(*) AS crowd"),
        )
        .filter("resident_parts > 1 OR visitor_parts > 1")
    )
    hot_keys = find_hot_keys(oversized_keys_df, ["key"], weight="crowd")
    bucket_sql = (
        "pmod(xxhash64(id), greatest(if(visitor, visitor_parts, resident_parts), 1))"
    )
    other_buckets_sql = (
        "sequence(0, greatest(if(visitor, resident_parts, visitor_parts), 1) - 1)"
    )
    return (
        lookup_join(
            df, oversized_keys_df.drop("crowd"), ["key"], "left", hot_keys, ["id"]
        )
        .selectExpr(
            "*", f"{bucket_sql} AS own", f"explode({other_buckets_sql}) AS other"
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(key, if(visitor, other, own), if(visitor, own, other))"),
        )
        .drop("key", "weight", "resident_parts", "visitor_parts", "own", "other")
    )


def map_tiles(
    df: DataFrame, compare_fn: Callable[[Tiles], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Repartition by `tile` and apply `compare_fn` to each partition's tiles."""
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
        .sortWithinPartitions("tile", "visitor", "id")
        .mapInArrow(lambda batches: compare_fn(_iter_tiles(batches)), schema)
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Tiles:
    for _, group in groupby(_iter_tile_slices(batches), key=itemgetter(0)):
        slices = [tile_slice for _, tile_slice in group]
        tile = slices[0] if len(slices) == 1 else pa.concat_batches(slices)
        num_build_rows = tile["visitor"].false_count
        if 0 < num_build_rows < len(tile):
            yield tile[:num_build_rows], tile[num_build_rows:]


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(tile_ids)), len(tile_ids)]
        ):
            yield tile_ids[start], batch[start:end]
