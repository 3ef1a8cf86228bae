import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from presstally.llm import near_duplicates, queries
from presstally.llm.minhash import SimilarityConfig
from presstally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from presstally.llm.tiles import assign_tiles
from tests.helpers import configured, read_stored_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_CONFIG,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_near_duplicates(rows: list[tuple], percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if min_size and 100 * min_size >= percent * max_size:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                low, high = sorted([components[a], components[b]])
                components = {
                    doc: low if label == high else label
                    for doc, label in components.items()
                }
    return sorted(
        (doc, len(shingles[doc]), components[doc], components[doc] == doc)
        for doc in shingles
    )


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if n in positions else word for n, word in enumerate(words)
    )


def test_minhash_match_rate_approximates_jaccard_similarity():
    words = random_words(0, 504)
    texts = pa.array([" ".join(words[:404]), " ".join(words[100:])])
    a, b = np.array(
        SimilarityConfig(coordinates=1000).sketch(texts)["signature"].to_pylist()
    )
    assert (a == b).mean() == pytest.approx(0.6, abs=0.05)


def test_match_threshold_is_derived_from_false_negative_rate():
    assert [SimilarityConfig(percent).least_matches for percent in (80, 85, 100)] == [
        34,
        39,
        64,
    ]
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=5)


@pytest.mark.parametrize("percent", [80, 85])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 40_000)
    template, passage, chain_words, boundary_words = (
        random_words(seed, 600) for seed in range(4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *["One TWO", "one\ttwo", "two one", "É", "é"],
        # Many variants above and below the threshold, and texts that share only one passage.
        *(
            replace_random_words(template[:150], 1 + seed % 5, seed)
            for seed in range(150)
        ),
        *(" ".join(passage[:60] + random_words(seed, 12)) for seed in range(10, 70)),
        # A transitive chain of near-duplicates whose endpoints do not overlap.
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 450, 10)),
        # One pair exactly at the threshold and one just below it.
        *(" ".join(boundary_words[:count]) for count in (104, percent + 4)),
        *(" ".join(boundary_words[-count:]) for count in (104, percent + 3)),
        *(
            replace_random_words(random_words(5, 30_000), 100, seed)
            for seed in range(2)
        ),
    ]
    rows = list(
        zip(random.Random(0).sample(range(-(10**15), 10**15), len(texts)), texts)
    )
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        actual = collect_tuples(
            find_near_duplicates(documents(spark, rows), SimilarityConfig(percent))
        )
    assert sorted(actual) == brute_force_near_duplicates(rows, percent)


def test_large_duplicate_group_needs_one_comparison_per_document(spark, monkeypatch):
    row_counts = []

    def assign_tiles_spy(rows, capacity):
        row_counts.append(rows.count())
        return assign_tiles(rows, capacity)

    monkeypatch.setattr(near_duplicates, "assign_tiles", assign_tiles_spy)
    texts = [
        replace_random_words(random_words(0, 300), 1, seed) for seed in range(600)
    ] + ["the very same"] * 600
    result = find_near_duplicates(documents(spark, enumerate(texts)))
    assert Counter(collect_tuples(result, "component_id")) == {(0,): 600, (600,): 600}
    assert sum(row_counts) <= 660


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text, other_text = (" ".join(random_words(seed, 100)) for seed in range(2))
    unique_rows = [(1, text), (1, other_text), (4, None), (5, ""), (None, "no id")]
    duplicate_rows = [
        (1, text),
        (2, text + " more"),
        (3, other_text.upper()),
        (None, text),
    ]
    docs = with_conflicting_columns(
        documents(spark, unique_rows + duplicate_rows),
        "kept",
        "component_id",
        "_key",
        "id",
        "sketch",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_tuples(deduplicated)) == Counter(
        collect_tuples(docs)[: len(unique_rows)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_duplicate_groups_match_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(sample, "documents")
    ]
    assert sorted(
        collect_tuples(queries.near_duplicate_groups(spark, sample))
    ) == brute_force_near_duplicates(rows, 85)


def test_tiles_are_bounded_and_cover_each_same_key_pair_once(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id < 400, 0, id DIV 4) AS key", "1 AS weight", "id % 2 = 0 AS visitor"
    )
    tiled = assign_tiles(df, capacity=40)
    assert max(collect_tuples(tiled.groupBy("tile", "visitor").count(), "count")) < (
        60,
    )
    joined = tiled.filter("visitor").join(
        tiled.filter("NOT visitor").selectExpr("tile", "id AS b"), "tile"
    )
    pairs = collect_tuples(joined, "id", "b")
    assert len(pairs) == len(set(pairs)) == 200 * 200 + 50 * 4
