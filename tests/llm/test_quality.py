import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest

from presstally.llm import quality, queries, queries_sql
from presstally.operators.reshape import literal_rows
from tests.helpers import assert_same_rows, read_stored_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    query_documents,
    with_conflicting_columns,
    split_words,
)
from tests.plan_checks import get_physical_plan

CLEAN_TEXT = " ".join(random_words(0, 60)) + "."
# Synthetic texts, keyed by the quality rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": "Only five words are here.",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT[:120]}.",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nBuy." * 4,
    "odd_word_length": " ".join(word * 9 for word in random_words(2, 30)) + ".",
    "few_letters": " ".join(map(str, range(90))) + f" {CLEAN_TEXT}",
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
}


def compute_reference_metrics(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "top_word_count": max(Counter(words).values(), default=0),
    }


def test_metrics_match_python_reference():
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é", "\n", "\n", " ", "\r", "#|", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(500)
    ]
    for texts in (
        [*EDGE_CASE_TEXTS[1:], *random_texts],
        [""],
        ["a b c"],
        ["a a a a a", "a a a a a a"],
    ):
        actual = quality.measure(pa.array(texts))
        for i, text in enumerate(texts):
            expected = compute_reference_metrics(text)
            assert {name: actual[name][i] for name in expected} == expected


def test_each_fatal_rule_sets_failure_bit_and_rejects_document(spark, tmp_path):
    texts = [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, None]
    metrics = quality.write_quality_metrics(
        documents(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    *low_quality_rows, clean_row, null_row = collect_tuples(
        quality.apply_policy(metrics).orderBy("doc_id"), "failures", "kept"
    )
    assert set(LOW_QUALITY_TEXTS) == set(quality.STANDARD.fatal)
    for name, (failures, kept) in zip(LOW_QUALITY_TEXTS, low_quality_rows):
        assert failures & quality.RULE_BITS[name] and not kept, name
    assert (clean_row, null_row) == ((0, True), (quality.RULE_BITS["too_short"], False))


def test_policies_give_different_results_for_same_metrics(spark, tmp_path):
    metrics = quality.write_quality_metrics(
        documents(spark, [(1, CLEAN_TEXT[:-1])]), str(tmp_path / "ledger")
    )
    results = [
        quality.apply_policy(metrics, policy).first() for policy in quality.POLICIES
    ]
    assert [(row.policy, row.kept) for row in results] == [
        ("base-1", True),
        ("standard-1", True),
        ("strict-1", False),
    ]


def test_ablation_matches_policy_with_rule_removed(spark):
    rng = random.Random(1)
    failure_masks = [
        sum(rng.sample(list(quality.RULE_BITS.values()), rng.randrange(4)))
        for _ in range(400)
    ]
    metrics = literal_rows(
        spark, [(mask, 7) for mask in failure_masks], "failures bigint, n_words bigint"
    )
    policy = replace(quality.STANDARD, tolerated=1)

    def count_passing(ignored_mask: int) -> int:
        fatal, minor = (
            quality.rule_mask(names) & ~ignored_mask
            for names in (policy.fatal, policy.minor)
        )
        return sum(
            not mask & fatal and (mask & minor).bit_count() <= 1
            for mask in failure_masks
        )

    assert {
        row[1]: row[2:]
        for row in collect_tuples(quality.ablate_rules(metrics, [policy]))
    } == {
        name: (
            count_passing(0),
            sum(mask & bit > 0 for mask in failure_masks),
            gain,
            7 * gain,
        )
        for name, bit in quality.RULE_BITS.items()
        for gain in [count_passing(bit) - count_passing(0)]
    }


def test_filter_returns_passing_rows_unchanged(spark):
    long_text = " ".join(random_words(3, 150_000))
    passing_rows = [
        (None, CLEAN_TEXT),
        (20, CLEAN_TEXT),
        (20, CLEAN_TEXT),
        (21, long_text),
    ]
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS[:5]), *passing_rows])
    docs = with_conflicting_columns(docs, "failures", "kept", "n_words", "_measured")
    assert collect_tuples(quality.drop_low_quality(docs)) == collect_tuples(docs)[5:]
    assert get_physical_plan(quality.drop_low_quality(docs)).count("in_batches(") == 1
    assert quality.drop_low_quality(docs.limit(0)).collect() == []


def test_sample_quality_results_match_sql_and_labels(spark, sample):
    result = queries.quality_verdicts(spark, sample)
    expected = query_documents(sample, queries_sql.BASE_QUALITY_MEASUREMENTS_SQL)
    assert_same_rows(result.drop("kept", "failures", "policy"), expected)
    assert result.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        collect_tuples(result.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row for row in read_stored_rows(sample, "labels") if row["doc_id"] in kept_by_id
    ]
    accuracy = sum(kept_by_id[row["doc_id"]] == row["quality"] for row in labels) / len(
        labels
    )
    assert accuracy == pytest.approx(1, abs=0.01)
