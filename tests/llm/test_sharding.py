import math
import zlib
from collections import Counter

import numpy as np
import pytest

from presstally.llm import queries
from presstally.llm.sharding import assign_shards, communication_matrix, write_shards
from tests.helpers import read_stored_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_after_shuffle_loss,
    documents,
    with_conflicting_columns,
)
from tests.plan_checks import get_final_plan


def expected_shard_positions(count: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(count))


@pytest.mark.parametrize(
    "counts", [[], [0, 1], [5, 0, 98, 1], [4 * 10**10, 7, 3 * 10**9]]
)
def test_communication_matrix_preserves_row_counts_and_balances_shards(counts):
    matrix = communication_matrix(counts, 7, np.random.default_rng(0))
    assert (matrix >= 0).all() and matrix.sum(axis=1).tolist() == counts
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_communication_matrix_is_hypergeometric():
    rng, num_trials = np.random.default_rng(1), 4_000
    observed = Counter(
        communication_matrix([3, 5, 4], 3, rng)[1, 2] for _ in range(num_trials)
    )
    for k in range(5):
        probability = math.comb(4, k) * math.comb(8, 5 - k) / math.comb(12, 5)
        assert observed[k] / num_trials == pytest.approx(probability, abs=0.025)


def test_shard_assignment_is_uncorrelated_with_input_order(spark):
    sharded = assign_shards(spark.range(12_001, numPartitions=5), shards=6)
    ids, shards, slots = np.array(
        sorted(collect_tuples(sharded, "id", "shard", "slot"))
    ).T
    assert sorted(zip(shards, slots)) == expected_shard_positions(12_001, 6)
    assert abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.04
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 6, abs=0.02)


def test_seed_determines_shard_assignment(spark):
    original, same_seed, other_seed = (
        sorted(collect_tuples(assign_shards(spark.range(99), 4, s))) for s in (1, 1, 2)
    )
    assert original == same_seed != other_seed


def test_shard_assignment_is_stable_after_shuffle_loss(spark):
    original, *recomputed = collect_after_shuffle_loss(
        assign_shards(spark.range(999).repartition(3), shards=4)
    )
    assert recomputed and all(result == original for result in recomputed)


@pytest.mark.parametrize("count", [0, 3, 40])
def test_sharding_preserves_edge_case_rows_and_columns(spark, count):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "copy")] * 40][:count]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "slot", "count", "_place", "_section"
    )
    sharded = assign_shards(docs, shards=5)
    assert sorted(sharded.columns) == sorted(docs.columns)
    assert Counter(collect_tuples(sharded, "doc_id", "text", "_place")) == Counter(
        (*row, "_place") for row in rows
    )
    assert sorted(collect_tuples(sharded, "shard", "slot")) == expected_shard_positions(
        count, 5
    )


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    write_shards(spark.range(10), str(tmp_path / "shards"), shards=3)
    counts = [
        spark.read.parquet(f"{tmp_path}/shards/shard={n}").count() for n in range(3)
    ]
    assert counts == [4, 3, 3]


def test_sample_documents_are_sharded_without_python_workers(spark, sample):
    result = queries.document_shards(spark, sample)
    stored_rows = read_stored_rows(sample, "documents")
    assert not any(
        operator in get_final_plan(result)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )
    assert sorted(collect_tuples(result, "shard", "slot")) == expected_shard_positions(
        len(stored_rows), 24
    )
    assert set(collect_tuples(result, "doc_id", "size", "text_crc32")) == {
        (row["doc_id"], len(row["text"].encode()) + 8, zlib.crc32(row["text"].encode()))
        for row in stored_rows
    }
