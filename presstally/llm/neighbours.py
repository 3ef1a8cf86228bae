"""Approximate nearest-neighbour search by cosine similarity, using cross-polytope LSH.

Each vector is hashed to one bucket per table. A query probes several buckets per table, and the
resulting candidates are reranked by exact cosine similarity. Queries and vectors are shuffled by
bucket key, so neither has to fit on one machine, and oversized buckets are split into tiles.

Input rows have a `vec_id` and an `embedding`. A row is skipped if its id is null, or its vector is
null, empty or zero or has a null or non-finite component. Shorter vectors are padded with zeros.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.llm.cross_polytope import CrossPolytopeHash
from presstally.llm.ragged import Ragged, run_starts
from presstally.llm.tiles import Tiles, assign_tiles, map_tiles
from presstally.storage import frees_scratch, materialize

TILE_VECTORS = 1024
# Per-task limits on the size of working arrays and on the matches buffered before ranking.
_ELEMENTS_PER_BATCH = 2**20
_MAX_BUFFERED_MATCHES = 2**18
# Well above the floating-point error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9

_MATCH_DDL = "query_id bigint, vec_id bigint, score double"
_MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of all valid vectors, stored as `id`, `vector` and bucket `keys`."""

    rows: DataFrame
    hashing: CrossPolytopeHash


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.98, seed: int = 0
) -> DataFrame:
    """Index `vectors`, tune the probe count for the target `recall`, and run `search`."""
    index = build_index(vectors, seed=seed)
    return search(index, queries, k, tune_probes(index, k, recall))


def build_index(
    vectors: DataFrame, tables: int = 8, bucket_size: int = 128, seed: int = 0
) -> VectorIndex:
    """Hash every valid vector into `tables` tables, with about `bucket_size` vectors per bucket."""
    valid_vectors = _filter_valid_vectors(vectors)
    n_vectors, dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    bits = (n_vectors // bucket_size).bit_length()
    lsh = CrossPolytopeHash.create(dimensions or 1, bits, tables, seed)
    return VectorIndex(
        materialize(valid_vectors.withColumn("keys", _keys(lsh, 1))), lsh
    )


def tune_probes(
    index: VectorIndex, k: int, recall: float, sample_size: int = 256
) -> int:
    """Return the minimum number of probes per table that achieves the target `recall` at `k`.

    Recall is measured against brute-force search on `sample_size` indexed vectors. Only the sample
    and its neighbours are collected to the driver.
    """
    lsh = index.hashing
    shuffled = index.rows.select("id", "vector").orderBy(F.xxhash64("id"))
    sample = shuffled.limit(sample_size).toArrow()
    if not sample:
        return 1
    (sample,) = sample.combine_chunks().to_batches()
    # Small enough to broadcast: at most `k` rows per sampled vector.
    ground_truth = F.broadcast(materialize(_brute_force_search(index, sample, k)))
    neighbours = index.rows.join(ground_truth, F.col("id") == F.col("vec_id"))
    true_pairs = neighbours.groupBy("query_id", "id").agg(F.min("keys")).collect()
    query_positions = {
        query_id: position for position, query_id in enumerate(sample["id"].to_pylist())
    }
    queries = _to_scaled_matrix(sample["vector"], lsh.width)

    probes = 1
    while true_pairs and probes < lsh.buckets_per_table:
        probes = min(4 * probes, lsh.buckets_per_table)
        probes_needed = np.full(len(true_pairs), np.inf)
        for table in lsh.tables:
            probed_keys = lsh.probes(queries, table, probes)
            for pair_idx, (query_id, _, keys) in enumerate(true_pairs):
                for probe_idx in np.flatnonzero(
                    probed_keys[query_positions[query_id]] == keys[table]
                ):
                    probes_needed[pair_idx] = min(
                        probes_needed[pair_idx], probe_idx + 1
                    )
        if np.isfinite(probes_needed).mean() >= recall:
            return int(np.quantile(probes_needed, recall, method="inverted_cdf"))
    return probes


@frees_scratch
def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors; ties go to the
    smaller id. A query never matches its own id, and a duplicate id is returned once, with its
    best score. Queries with fewer than `k` matches are retried with more probes until they have
    `k` or the whole index has been searched.
    """
    # Among identical vectors, only the `k` smallest ids other than the query's can be in its top k.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    build_side = materialize(
        index.rows.distinct()
        .withColumn("place", duplicate_rank)
        .filter(f"place <= {k + 1}")
    ).selectExpr("id", "vector", "explode(keys) AS key", "false AS visitor")

    pending = _filter_valid_vectors(queries).distinct()
    results = None
    while True:
        hashed_queries = materialize(
            pending.withColumn("keys", _keys(index.hashing, probes))
        )
        probe_side = hashed_queries.selectExpr(
            "id", "vector", "explode(keys) AS key", "true AS visitor"
        )
        tiled = assign_tiles(
            build_side.union(probe_side).withColumn("weight", F.lit(1)), TILE_VECTORS
        )
        matches = materialize(
            _merge_top_k(map_tiles(tiled, partial(_rerank, k=k), _MATCH_DDL), k)
        )

        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        pending = hashed_queries.drop("keys").join(
            completed_ids.toDF("id"), "id", "left_anti"
        )
        is_last = probes >= index.hashing.buckets_per_table or pending.isEmpty()
        final_matches = (
            matches if is_last else matches.join(completed_ids, "query_id", "left_semi")
        )
        results = final_matches if results is None else results.union(final_matches)
        if is_last:
            return results
        probes *= 8


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    return rows.selectExpr(
        "CAST(vec_id AS bigint) AS id", "CAST(embedding AS array<double>) AS vector"
    ).filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")


def _keys(lsh: CrossPolytopeHash, probes: int) -> Column:
    """Return the first `probes` bucket keys of each `vector` in every table."""
    probes = min(probes, lsh.buckets_per_table)
    batch_size = max(1, _ELEMENTS_PER_BATCH // (lsh.width + probes * len(lsh.tables)))
    find_buckets = lsh.buckets if probes == 1 else partial(lsh.probes, count=probes)

    def compute_keys(vectors: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(vectors), batch_size):
            batch = _to_scaled_matrix(vectors[start : start + batch_size], lsh.width)[
                :, : lsh.width
            ]
            rows += list(
                np.column_stack([find_buckets(batch, table) for table in lsh.tables])
            )
        return Ragged.from_rows(rows, np.int64).to_lists()

    return F.arrow_udf(compute_keys, "array<bigint>")("vector")


def _brute_force_search(
    index: VectorIndex, queries: pa.RecordBatch, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            (batch[start : start + TILE_VECTORS], queries)
            for batch in batches
            for start in range(0, len(batch), TILE_VECTORS)
        )
        return _rerank(tiles, k)

    return _merge_top_k(
        index.rows.select("id", "vector").mapInArrow(search_partition, _MATCH_DDL), k
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge the per-task top `k` matches into the global top `k` for each query."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _rerank(tiles: Tiles, k: int) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for vector_batch, query_batch in tiles:
        buffer.append(_nearest_in_tile(vector_batch, query_batch, k))
        n_buffered += len(buffer[-1])
        if n_buffered >= _MAX_BUFFERED_MATCHES:
            yield _select_top_k(np.concatenate(buffer), k)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _select_top_k(np.concatenate(buffer), k)


def _nearest_in_tile(
    vector_batch: pa.RecordBatch, query_batch: pa.RecordBatch, k: int
) -> np.ndarray:
    """Return the matches in a tile that could be in their query's top `k`.

    Candidates are selected with a matrix product. Its rounding depends on the tile shape, so their
    scores are recomputed pairwise to ensure that identical vectors tie across tiles.
    """
    vec_ids = vector_batch["id"].to_numpy()
    query_ids = query_batch["id"].to_numpy()
    stacked = _to_scaled_matrix(
        pa.concat_arrays([vector_batch["vector"], query_batch["vector"]])
    )
    norms = np.sqrt(_rowwise_dot(stacked, stacked))
    vectors, queries = np.split(stacked / norms[:, None], [len(vector_batch)])
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    n_candidates = min(len(vec_ids), k + len(vec_ids) - len(set(vec_ids.tolist())))
    threshold = np.partition(approx_scores, -n_candidates, axis=1)[:, [-n_candidates]]
    query_idx, vector_idx = np.nonzero(
        is_not_self & (approx_scores >= threshold - _ROUNDING_TOLERANCE)
    )

    matches = np.empty(len(query_idx), _MATCH_DTYPE)
    matches["query_id"], matches["vec_id"] = query_ids[query_idx], vec_ids[vector_idx]
    batch_size = max(1, _ELEMENTS_PER_BATCH // stacked.shape[1])
    for start in range(0, len(matches), batch_size):
        a = query_idx[start : start + batch_size] + len(vector_batch)
        b = vector_idx[start : start + batch_size]
        matches["score"][start : start + batch_size] = _rowwise_dot(
            stacked[a], stacked[b]
        ) / (norms[a] * norms[b])
    return matches


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so padding cannot change the result."""
    return np.cumsum(a * b, axis=1)[:, -1]


def _select_top_k(matches: np.ndarray, k: int) -> pa.RecordBatch:
    matches = matches[
        np.lexsort((-matches["score"], matches["vec_id"], matches["query_id"]))
    ]
    matches = matches[run_starts(matches["query_id"]) | run_starts(matches["vec_id"])]
    matches = matches[np.lexsort((-matches["score"], matches["query_id"]))]
    positions = np.arange(len(matches))
    matches = matches[
        positions - np.maximum.accumulate(positions * run_starts(matches["query_id"]))
        < k
    ]
    return pa.record_batch({name: matches[name] for name in _MATCH_DTYPE.names})


def _to_scaled_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows of at least `min_width`, scaled by powers of two to avoid overflow."""
    rows = Ragged.from_lists(vectors)
    matrix = np.zeros((len(rows), max(min_width, rows.lengths.max())))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
