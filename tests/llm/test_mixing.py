from collections import Counter

import pytest
from pyspark.sql import functions as F

from presstally.llm import queries, queries_sql
from presstally.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from presstally.operators.reshape import literal_rows
from tests.helpers import assert_same_rows, configured, collect_tuples
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONFIG,
    query_documents,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_mix_plan_matches_hand_computed_example(spark):
    # Split 450 words 3:1:2:3. "B" is capped at 40, then null at 120; "a" and "é" share the other 290.
    sources = ["B"] * 2 + ["a"] * 12 + ["é"] * 10 + [None] * 6
    docs = literal_rows(
        spark,
        [(n, name, "word " * 10) for n, name in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    plan = plan_mix(docs, queries.DEFAULT_MIX_CONFIG).groupBy(
        "source", "source_size", "target"
    )
    actual = {
        row.source: row[1:]
        for row in plan.agg(F.sort_array(F.array_agg("copies"))).collect()
    }
    assert actual == {
        "B": (20, 40, [2, 2]),
        "a": (120, pytest.approx(290 / 3), [0] * 2 + [1] * 10),
        "é": (100, pytest.approx(580 / 3), [1] + [2] * 9),
        None: (60, 120, [2] * 6),
    }


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = spark.range(8_000).selectExpr("id AS doc_id", "'web' AS source")
    config = MixConfig(cyclic_weights(1), scale=0.1)

    def sample_doc_ids(df):
        plan = plan_mix(df, config, F.lit(1), F.expr("if(doc_id % 2 = 0, 3.0, 1.0)"))
        return {
            doc_id for (doc_id,) in collect_tuples(plan.filter("copies = 1"), "doc_id")
        }

    sampled_ids = sample_doc_ids(docs)
    assert len(sampled_ids) == 800
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 800 == pytest.approx(
        0.74, abs=0.05
    )
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        assert sample_doc_ids(docs.repartition(5)) == sampled_ids


def test_upsampling_repeats_rows_unchanged(spark):
    rows = [
        (1, "books", "long " * 50_000),
        (None, "books", "no id"),
        *[(2, "books", "twice")] * 2,
        (3, "books", None),
        (4, "silent", ""),
        (5, "unlisted", "left out"),
    ]
    docs = with_conflicting_columns(
        literal_rows(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "copies",
        "_choice",
        "_source",
    )
    config = MixConfig(named_weights({"books": 1, "silent": 5}), scale=10, max_epochs=3)
    mixed = mix_sources(docs, config)
    assert mixed.columns == docs.columns
    assert Counter(collect_tuples(mixed)) == Counter(
        3 * collect_tuples(docs.filter("source = 'books'"))
    )


def test_documents_with_invalid_quality_are_sampled_last(spark):
    quality_scores = [None, float("nan"), -1.0, 0.0, 0.01, 0.02]
    docs = literal_rows(spark, enumerate(quality_scores), "doc_id bigint, q double")
    docs = docs.withColumn("source", F.lit("web"))
    mixed = mix_sources(
        docs, MixConfig(cyclic_weights(1), scale=1 / 3), F.lit(1), F.col("q")
    )
    assert sorted(collect_tuples(mixed, "doc_id")) == [(4,), (5,)]


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(
            literal_rows(spark, [], DOCUMENTS_SCHEMA), queries.DEFAULT_MIX_CONFIG
        ).collect()
        == []
    )


def test_sample_source_totals_are_within_half_a_document_of_targets(spark, sample):
    result = queries.source_mix(spark, sample)
    targets = result.select("doc_id", "size", "source_size", "target")
    assert_same_rows(targets, query_documents(sample, queries_sql.SOURCE_TARGETS_SQL))
    assert result.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    per_source = result.groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    assert all(
        abs(total - target) <= max_size / 2
        for _, target, total, max_size in collect_tuples(per_source)
    )
