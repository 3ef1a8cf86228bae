from collections import defaultdict

import numpy as np
import pytest

from presstally.llm import neighbours, queries
from presstally.llm.cross_polytope import CrossPolytopeHash, hadamard
from presstally.llm.neighbours import (
    build_index,
    nearest_neighbours,
    search,
    tune_probes,
)
from presstally.operators.reshape import literal_rows
from tests.helpers import configured, read_stored_rows, collect_tuples
from tests.llm.corpus import FORCE_SHUFFLE_CONFIG, with_conflicting_columns


def embeddings(spark, rows):
    return literal_rows(spark, rows, "vec_id bigint, embedding array<double>")


def compute_recall(result, matrix: np.ndarray, k: int = 5) -> float:
    """Return recall@k against exact search, also asserting that scores and ranks are correct."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    matches_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_tuples(result)):
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-14
        )
        matches_by_query[query_id].append((-score, vec_id))
        assert rank == len(matches_by_query[query_id]) and vec_id != query_id
    hits = 0
    for query_id, matches in matches_by_query.items():
        assert len(matches) == k and matches == sorted(matches)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])
            if vec_id != query_id
        ][:k]
        hits += len(set(exact_ids) & {vec_id for _, vec_id in matches})
    return hits / (k * len(matches_by_query))


def test_fast_transform_matches_hadamard_matrix():
    expected = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert np.allclose(hadamard(np.eye(16)), expected)


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeHash.create(dimensions=7, bits=6, tables=3, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, lsh.width))
    all_probes = lsh.probes(vectors, 2, 64)
    assert (all_probes[:, 0] == lsh.buckets(vectors, 2)).all()
    assert (np.sort(all_probes) == np.arange(128, 192)).all()
    assert (lsh.probes(vectors, 2, 9) == all_probes[:, :9]).all()


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(150, 48)).repeat(20, axis=0) + 0.5 * rng.normal(
        size=(3_000, 48)
    )
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, bucket_size=8)
    probes = tune_probes(index, k=5, recall=0.98)
    assert probes < 0.02 * index.hashing.buckets_per_table
    assert (
        compute_recall(
            search(index, vectors.filter("vec_id % 10 = 0"), 5, probes), matrix
        )
        > 0.95
    )


def test_skewed_buckets_are_tiled_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 32)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(600, 16))
    matrix[:200] = matrix[0]
    matrix[200:400] = matrix[200] + 0.01 * rng.normal(size=(200, 16))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        result = nearest_neighbours(vectors, vectors.filter("vec_id % 3 = 0"), k=5)
    assert compute_recall(result.filter("query_id BETWEEN 200 AND 399"), matrix) == 1
    for query_id, expected in {3: [0, 1, 2, 4, 5], 198: [0, 1, 2, 3, 4]}.items():
        assert [
            row[2] for row in sorted(collect_tuples(result)) if row[0] == query_id
        ] == expected


def test_search_skips_invalid_vectors_and_finds_all_valid_ones(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [0.0, 1e-300]),
        (4, [2.0]),
        (4, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_conflicting_columns(
        embeddings(spark, rows), "id", "vector", "score", "keys"
    )
    result = search(
        build_index(vectors), vectors.filter("vec_id = 1 OR vec_id > 9"), 5, probes=1
    )
    assert sorted(collect_tuples(result)) == [
        (1, 1, 4, 1.0),
        (1, 2, 3, 0.0),
        (1, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows), 5
        ).collect()
        == []
    )


def test_sample_embeddings_meet_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    stored_rows = sorted(
        read_stored_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result = queries.embedding_neighbours(spark, data_dir)
    assert result.count() == 5 * len(stored_rows[::50])
    assert (
        compute_recall(result, np.array([row["embedding"] for row in stored_rows]))
        >= 0.93
    )
