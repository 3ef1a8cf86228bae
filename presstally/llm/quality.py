"""Rule-based quality filtering, with failures stored as a bitmask.

Metrics and rules are evaluated once per text. The metrics table stores the metrics and one failure
bit per rule. A policy is just a versioned set of rule bits, so any policy can be applied, and any
rule ablated, from the metrics table without rescanning the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import unique_column_name
from presstally.llm.ragged import Ragged, run_starts
from presstally.llm.texts import (
    GOLDEN_RATIO_64,
    WORD_PATTERN,
    Words,
    apply_text_udf,
    ngram_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among the SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows found twice or more, the first included",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_digits": "ASCII digits",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of two or more characters, with capitals but no small letters",
    "top_word_count": "occurrences of the most frequent word",
}


@dataclass(frozen=True)
class QualityRule:
    """A range check on the metric `measure`, optionally as a percentage of the metric `of`."""

    name: str
    measure: str
    of: str | None = None
    least: int | None = None
    most: int | None = None

    def fails(self, metrics: Column) -> Column:
        value = metrics[self.measure] * (100 if self.of else 1)
        denominator = metrics[self.of] if self.of else F.lit(1)
        too_low = (
            F.lit(False) if self.least is None else value < denominator * self.least
        )
        too_high = (
            F.lit(False) if self.most is None else value > denominator * self.most
        )
        return too_low | too_high


# A rule's index is its bit position. This tuple is append-only, so stored bitmasks stay valid.
RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_passages", "n_repeat_words", of="n_words", most=20),
    QualityRule("symbols", "n_symbols", of="n_words", most=10),
    QualityRule("repeated_lines", "n_dup_lines", of="n_lines", most=50),
    QualityRule("odd_word_length", "word_chars", of="n_words", least=200, most=2000),
    QualityRule("few_letters", "n_letter_words", of="n_words", least=50),
    QualityRule("shouting", "n_capital_words", of="n_words", most=60),
    QualityRule("one_word_dominates", "top_word_count", of="n_words", most=40),
    QualityRule("some_repeated_lines", "n_dup_lines", of="n_lines", most=30),
    QualityRule("many_digits", "n_digits", of="word_chars", most=20),
    QualityRule("unfinished_lines", "n_closed_lines", of="n_lines", least=12),
    QualityRule("too_long", "n_words", most=100_000),
)
RULE_BITS = {rule.name: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any `fatal` rule, or more than `tolerated` of the `minor` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        fatal_failures = failures.bitwiseAND(rule_mask(self.fatal))
        minor_failures = failures.bitwiseAND(rule_mask(self.minor))
        return (fatal_failures == 0) & (F.bit_count(minor_failures) <= self.tolerated)


def rule_mask(rule_names: Sequence[str]) -> int:
    """Return the bitmask for the given rules."""
    return sum(RULE_BITS[name] for name in set(rule_names))


BASE = QualityPolicy("base-1", fatal=("too_short", "repeated_passages"))
STANDARD = QualityPolicy(
    "standard-1",
    fatal=(
        *BASE.fatal,
        "symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "one_word_dominates",
    ),
    minor=("some_repeated_lines", "many_digits", "unfinished_lines", "too_long"),
    tolerated=2,
)
STRICT = QualityPolicy("strict-1", fatal=(*STANDARD.fatal, *STANDARD.minor))
POLICIES = (BASE, STANDARD, STRICT)


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write and return a new metrics table with `doc_id`, the `MEASUREMENTS` and `failures`.

    A null or empty text has 0 for every metric and fails only `too_short`. Duplicate input rows
    each produce an output row; other columns are dropped. No shuffle is required.
    """
    metrics_df = docs.select("doc_id", _measured().alias("measured")).select(
        "doc_id", "measured.*", _failure_mask(F.col("measured")).alias("failures")
    )
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add a `kept` flag and the `policy` version to each row of the metrics table."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(F.col("failures")), "policy": F.lit(policy.version)}
    )


def drop_low_quality(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, without persisting their failure bitmasks."""
    metrics_col = unique_column_name(docs, "measured")
    with_metrics = docs.withColumn(metrics_col, _measured())
    return with_metrics.where(policy.keeps(_failure_mask(F.col(metrics_col)))).drop(
        metrics_col
    )


def ablate_rules(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count failures per `policy` and `rule`, and the documents and words regained without it.

    The metrics table is first grouped by failure bitmask, so this costs one small aggregation.
    """
    mask_counts = metrics_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(RULE_BITS[name]).alias("bit"))
        for name in RULE_BITS
    ]
    policy_results = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            policy.keeps(F.col("failures")).alias("kept"),
            policy.keeps(F.expr("failures & ~bit")).alias("kept_without"),
        )
        for policy in policies
    ]
    return (
        mask_counts.select("*", F.inline(F.array(*rules)))
        .select("*", F.inline(F.array(*policy_results)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(kept, docs, 0)) AS docs_kept"),
            F.expr("sum(if(failures & bit <> 0, docs, 0)) AS docs_failing"),
            F.expr("sum(if(kept_without AND NOT kept, docs, 0)) AS docs_regained"),
            F.expr("sum(if(kept_without AND NOT kept, words, 0)) AS words_regained"),
        )
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `MEASUREMENTS` for a batch of texts."""
    words = Words.of(texts)
    word_bytes = Ragged.from_bytes(words.distinct)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()

    def count_occurrences(characters: bytes) -> np.ndarray:
        return words.codes.sum_of(
            word_bytes.sum_of(np.isin(np.arange(256), list(characters)))
        )

    is_all_caps = np.asarray(pc.utf8_is_upper(words.distinct)) & (word_lengths > 1)
    metrics = _measure_lines(texts) | {
        "n_words": words.codes.lengths,
        "word_chars": words.codes.sum_of(word_lengths),
        "n_symbols": count_occurrences(SYMBOLS),
        "n_repeat_words": _count_repeated_words(words),
        "n_digits": count_occurrences(b"0123456789"),
        "n_letter_words": words.codes.sum_of(
            pc.match_substring_regex(words.distinct, r"\pL")
        ),
        "n_capital_words": words.codes.sum_of(is_all_caps),
        "top_word_count": _top_word_count(words.codes),
    }
    return {name: metrics[name].astype(np.int64) for name in MEASUREMENTS}


def _measured() -> Column:
    return apply_text_udf(measure, ", ".join(f"{name} bigint" for name in MEASUREMENTS))


def _failure_mask(metrics: Column) -> Column:
    return sum(
        rule.fails(metrics).cast("bigint") * RULE_BITS[rule.name] for rule in RULES
    )


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = Words.encode(lines_per_text.flatten(), lines_per_text.offsets.to_numpy())
    codes = lines.codes
    has_word = np.asarray(pc.match_substring_regex(lines.distinct, WORD_PATTERN))
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.distinct), -1)
    is_duplicate = pd.Index(codes.owners() << 32 | codes.values).duplicated()
    return {
        "n_lines": codes.sum_of(has_word),
        "n_dup_lines": codes.reduce(np.add, is_duplicate & has_word[codes.values]),
        "n_closed_lines": codes.sum_of(
            pc.match_substring_regex(last_char, '[.!?…。！？"”»]')
        ),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams, starts = ngram_hashes(words.hashes(), REPEAT_WINDOW)
    doc_ngram_keys = ngrams.values + ngrams.owners().astype(np.uint64) * GOLDEN_RATIO_64
    duplicate_starts = starts[pd.Index(doc_ngram_keys).duplicated(keep=False)]
    is_covered = np.zeros(len(words.codes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[duplicate_starts + offset] = True
    return words.codes.reduce(np.add, is_covered)


def _top_word_count(codes: Ragged) -> np.ndarray:
    starts = np.flatnonzero(run_starts(np.sort(codes.owners() << 32 | codes.values)))
    counts = np.zeros(len(codes.values), np.int64)
    counts[starts] = np.diff(starts, append=len(counts))
    return codes.reduce(np.maximum, counts)
