"""Near-duplicate detection using an inverted index over MinHash signatures.

1. Deduplicate texts with identical shingle sets, and index each set under every (coordinate, value)
   pair in its signature.
2. Apply a prefix filter: with each signature's postings sorted by ascending frequency, two
   signatures that match in enough coordinates must share one of their first few keys. The other
   postings, including those for common boilerplate, are never joined. This prunes most texts.
3. Compare each remaining text with the most central text on its posting lists. This resolves a
   cluster of close copies with one comparison per text, regardless of cluster size.
4. Compare any text not yet connected to the centre of one of its posting lists with all other texts
   on that list. Within bounded-size tiles, count collisions by skip merging, and verify the pairs
   that reach the match threshold against their full shingle sets.
5. Compute connected components over the verified edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import unique_column_name
from presstally.llm.minhash import SimilarityConfig, verify_candidate_pairs
from presstally.llm.texts import apply_text_udf
from presstally.llm.tiles import Tiles, assign_tiles, map_tiles
from presstally.operators.components import connected_components
from presstally.operators.joins import HotKeys, find_hot_keys, lookup_join, salted_join
from presstally.storage import frees_scratch, materialize

# Approximate shingle budget for each side of a tile, and the fixed overhead added per text.
TILE_SHINGLES = 1_000_000
TEXT_OVERHEAD_BYTES = 1_000
_EDGES_PER_BATCH = 10_000

_SKETCH_TYPES = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "signature": "array<bigint>",
    "shingles": "array<bigint>",
}


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Each connected component is identified by its smallest document id, and that document is kept.
    Texts with no words match nothing. Duplicate input rows each produce an output row. A row with
    a null id inherits the component of an identical text with a non-null id; if there is none, it
    is kept with a null component. Other columns are dropped.
    """
    return _assign_components(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, deduplicated by id and text."""
    key_col = unique_column_name(docs, "key")
    kept_keys = (
        _assign_components(docs, similarity)
        .filter("kept")
        .select(F.struct("doc_id", "text_hash").alias(key_col))
    )
    deduplicated = docs.withColumn(
        key_col, F.struct(*_document_key_columns())
    ).dropDuplicates([key_col])
    return deduplicated.join(kept_keys, key_col, "left_semi").drop(key_col)


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _compute_sketch(similarity: SimilarityConfig, *names: str) -> Column:
    def sketch_batch(texts: pa.Array) -> dict:
        sketches = similarity.sketch(texts)
        return {name: sketches[name] for name in names}

    schema = ", ".join(f"{name} {_SKETCH_TYPES[name]}" for name in names)
    return apply_text_udf(sketch_batch, schema).alias("sketch")


@frees_scratch
def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = _compute_sketch(similarity, "n_shingles", "fingerprint", "signature")
    doc_sketches = materialize(
        docs.select(*_document_key_columns(), sketch).select(
            "doc_id", "text_hash", "sketch.*"
        )
    )
    distinct_sets = materialize(
        doc_sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.any_value("signature").alias("signature"),
            (F.any_value("n_shingles") + TEXT_OVERHEAD_BYTES).alias("weight"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    components = materialize(
        connected_components(_find_similarity_edges(docs, distinct_sets, similarity))
    )

    members = materialize(
        distinct_sets.selectExpr("id AS node", "fingerprint", "doc_id").join(
            components, "node"
        )
    )
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("name"))
    labelled_sets = salted_join(
        members.select("fingerprint", "component"), min_doc_ids, ["component"]
    )
    canonical_ids = distinct_sets.join(labelled_sets, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(name, doc_id) AS leader"
    )
    return salted_join(
        doc_sketches.drop("signature"), canonical_ids, ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "coalesce(leader, doc_id) AS component_id",
        "coalesce(leader, doc_id) <=> doc_id AS kept",
    )


def _find_similarity_edges(
    docs: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (`a`, `b`) between set ids to connect all similar sets."""
    prefixes = _prefix_filter(distinct_sets, similarity.least_matches)
    postings = prefixes.selectExpr("id", "centrality", "explode(keys) AS key")
    hot_keys = find_hot_keys(postings, ["key"])
    candidates = materialize(
        _assign_centres_and_buckets(postings, hot_keys).join(
            distinct_sets.drop("signature"), "id"
        )
    )
    compare = partial(
        _compare_candidates,
        _compute_candidate_shingles(docs, candidates, similarity),
        similarity,
    )

    non_centres = candidates.filter("id <> centre").selectExpr(
        "id", "weight", "centre AS key"
    )
    centres = candidates.join(
        non_centres.selectExpr("key AS id").distinct(), "id", "left_semi"
    )
    centre_edges = compare(
        centres.selectExpr("id", "weight", "id AS key", "id AS label"),
        non_centres.selectExpr("*", "id AS label"),
    )

    labelled = materialize(
        candidates.join(
            centre_edges.selectExpr("a AS id", "b"), "id", "left"
        ).selectExpr(
            "id", "weight", "centrality", "keys", "home", "coalesce(b, id) AS label"
        )
    )
    probe_side = materialize(_route_probes(labelled, hot_keys))
    bucketed = labelled.selectExpr("id", "weight", "home AS key", "label")
    build_side = lookup_join(
        bucketed,
        probe_side.select("key").distinct(),
        ["key"],
        "left_semi",
        hot_keys,
        ["id"],
    )
    return centre_edges.union(compare(build_side, probe_side))


def _prefix_filter(distinct_sets: DataFrame, least_matches: int) -> DataFrame:
    """Return the sets that share enough coordinates with others, with their prefix join `keys`.

    A set's `centrality` increases with the number of other sets that share its signature values.
    """
    postings = distinct_sets.selectExpr(
        "id", "posexplode(signature) AS (coordinate, value)"
    ).selectExpr("id", "xxhash64(coordinate, value) AS key")
    shared_keys = materialize(
        postings.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    )
    hot_keys = find_hot_keys(shared_keys, ["key"], weight="n")
    # Values unique to a set are its rarest, so they count towards its prefix length.
    return materialize(
        lookup_join(postings, shared_keys, ["key"], "inner", hot_keys, ["id"])
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(struct(n, key))).key AS keys"),
            F.expr("sum(bigint(16 * log2(n))) AS centrality"),
        )
        .filter(F.size("keys") >= least_matches)
        .withColumn("keys", F.slice("keys", 1, F.size("keys") - least_matches + 1))
    )


def _assign_centres_and_buckets(postings: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Assign each set a `centre` and a `home` bucket.

    The centre is the most central set on its posting lists; the bucket is its longest posting list.
    """
    key_stats = postings.groupBy("key").agg(
        F.expr("max(struct(centrality, id)) AS best"), F.expr("count(*) AS n")
    )
    return (
        lookup_join(
            postings, key_stats.filter("n > 1"), ["key"], "inner", hot_keys, ["id"]
        )
        .groupBy("id", "centrality")
        .agg(
            F.expr("max(best).id AS centre"),
            F.expr("max(struct(n, key)).key AS home"),
            F.expr("collect_list(key) AS keys"),
        )
    )


def _route_probes(labelled: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Route sets not connected to a posting list's centre to the buckets of all sets on that list.

    Similar sets share many posting lists but few `home` buckets, so they are compared once rather
    than once per list. A set's `home` is its longest list, so the number of buckets per list is at
    most the square root of the total number of postings.
    """
    postings = labelled.withColumn("key", F.explode("keys")).drop("keys")
    key_stats = postings.groupBy("key").agg(
        F.expr("max(struct(centrality, id, label)).label AS central_label"),
        F.expr("collect_set(home) AS homes"),
    )
    return (
        lookup_join(postings, key_stats, ["key"], "inner", hot_keys, ["id"])
        .filter("label <> central_label")
        .groupBy("id", "weight", "label")
        .agg(F.expr("array_distinct(flatten(collect_list(homes))) AS homes"))
        .selectExpr("id", "weight", "label", "explode(homes) AS key")
    )


def _compute_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `signature` and `shingles` for the candidates only, in a second pass over `docs`."""
    candidate_ids = materialize(candidates.select("doc_id").hint("rebalance"))
    return materialize(
        docs.select("doc_id", "text")
        .join(candidate_ids, "doc_id", "left_semi")
        .select(_compute_sketch(similarity, "fingerprint", "signature", "shingles"))
        .select("sketch.*")
        .dropDuplicates(["fingerprint"])
        # An inner join would push down a not-null filter on the join key and sketch every text.
        .join(candidates.select("fingerprint", "id"), "fingerprint", "left")
        .drop("fingerprint")
    )


def _compare_candidates(
    full_sets: DataFrame,
    similarity: SimilarityConfig,
    residents: DataFrame,
    visitors: DataFrame,
) -> DataFrame:
    """Return verified edges between rows with the same `key`.

    `a` comes from the probe side (`visitors`) and `b` from the build side (`residents`).
    """
    both_sides = materialize(
        residents.withColumn("visitor", F.lit(False)).unionByName(
            visitors.withColumn("visitor", F.lit(True))
        )
    )
    tiled = assign_tiles(both_sides, TILE_SHINGLES).join(full_sets, "id")
    find_edges = partial(
        _find_edges_in_tiles,
        least_matches=similarity.least_matches,
        percent=similarity.percent,
    )
    return materialize(map_tiles(tiled, find_edges, "a bigint, b bigint"))


def _find_edges_in_tiles(
    tiles: Tiles, least_matches: int, percent: int
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for tile in tiles
        for edge in verify_candidate_pairs(*tile, least_matches, percent)
    )
    for batch in batched(edges, _EDGES_PER_BATCH):
        src_ids, dst_ids = np.array(batch, np.int64).T
        yield pa.record_batch({"a": src_ids, "b": dst_ids})
