"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

The lexicon used for the density features is also learned from the labels. Both the lexicon and the
trees overfit their training data, so both are cross-fitted to avoid target leakage: the trees are
trained on out-of-fold lexicon features, and the calibration is fitted on out-of-fold tree margins.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.llm.boosting import BoostedTrees, IsotonicCurve, sigmoid
from presstally.llm.ragged import Ragged, spans
from presstally.llm.texts import BATCH_BYTES, Words, apply_text_udf, sanitize_text
from presstally.llm.toxicity_features import (
    FEATURES,
    EVIDENCE_TIERS,
    Lexicon,
    features,
    normalize_words,
    extract_terms,
)
from presstally.storage import materialize

NUM_FOLDS = 10
# Cap on a term's count per text, and the minimum number of toxic texts it must occur in.
MAX_COUNT_PER_TEXT = 6
MIN_TOXIC_TEXTS = 2
# Minimum fraction of a term's occurrences that must be in toxic texts.
MIN_PRECISION = 0.7
# Weight of the uncalibrated probability in the score, used to break ties within a calibration step.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon, trees and calibration curve used for scoring."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = self.trees.margins(features(texts, self.lexicon))
        return (1 - _TIE_BREAK) * self.calibration(margins) + _TIE_BREAK * sigmoid(
            margins
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, json_str: str) -> "ToxicityModel":
        lexicon, trees, curve = (
            {name: np.array(values) for name, values in component.items()}
            for component in json.loads(json_str).values()
        )
        lexicon["terms"] = lexicon["terms"].astype(object)
        return cls(Lexicon(**lexicon), BoostedTrees(**trees), IsotonicCurve(**curve))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Train a model on the `docs` that have a 0 or 1 label in `labels` (`doc_id`, `toxic`).

    Samples at most `max_rows` labelled documents by id hash, which bounds all collected and
    broadcast data. Null labels are ignored. Texts are deduplicated and treated as toxic if any
    duplicate is labelled toxic. With no toxic examples, every text scores close to 0.
    """
    examples = materialize(_build_training_examples(docs, labels, max_rows))
    *fold_lexicons, lexicon = _learn_lexicons(examples)
    features_df = examples.mapInArrow(
        partial(_extract_features, lexicons=fold_lexicons),
        "key bigint, fold int, toxic int, features array<double>",
    )
    train_table = features_df.toArrow().sort_by("key")
    X = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    y = train_table["toxic"].to_numpy()
    folds = train_table["fold"].to_numpy() // 2

    # A higher feature value should never lower the score. This monotonic constraint limits
    # overfitting on small samples.
    fit = partial(BoostedTrees.fit, rising=True)
    margins = np.zeros(len(X))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = fit(X[~held_out], y[~held_out]).margins(X[held_out])
    return ToxicityModel(lexicon, fit(X, y), IsotonicCurve.fit(margins, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each row's full `text`, without a shuffle.

    Only `text` is read, so identical texts get the same score. Null text is scored as empty text.
    """
    return docs.withColumn("score", _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows whose text scores below `threshold`, leaving the columns unchanged."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return apply_text_udf(lambda texts: {"score": model.score(texts)}, "score double")[
        "score"
    ]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return deduplicated texts with a hash `key`, a `toxic` label and a `fold` assignment."""
    sampled_labels_df = (
        labels.selectExpr("doc_id", "CAST(toxic AS int) AS toxic")
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .selectExpr(
            "*",
            "xxhash64(text) AS key",
            f"int(pmod(xxhash64(text), {NUM_FOLDS})) AS fold",
        )
    )


def _learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon fitted on all folds."""
    term_counts_df = examples.mapInArrow(
        _count_terms, "term string, fold int, toxic_texts int, toxic int, clean int"
    )
    count_cols = ("toxic_texts", "toxic", "clean")

    def sum_by_fold(name: str) -> Column:
        return F.array(
            *(F.expr(f"sum(if(fold = {f}, {name}, 0))") for f in range(NUM_FOLDS))
        )

    def sum_across_folds(name: str) -> Column:
        return F.expr(f"aggregate({name}, 0L, (sum, count) -> sum + count)")

    # This prefilter keeps every term that could qualify for any of the lexicons.
    candidates = (
        term_counts_df.groupBy("term")
        .agg(*(sum_by_fold(name).alias(name) for name in count_cols))
        .filter(sum_across_folds("toxic_texts") >= MIN_TOXIC_TEXTS)
        .filter(
            sum_across_folds("toxic")
            >= sum_across_folds("clean") - F.array_max("clean")
        )
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].to_numpy()
    counts = np.stack(
        [
            candidates[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FOLDS)
            for name in count_cols
        ]
    )
    base_rate = examples.agg(
        F.expr("(count_if(toxic = 1) + 1) / (count(*) + 2)")
    ).first()[0]
    totals = counts.sum(axis=2)
    train_counts = [*(totals - counts[:, :, fold] for fold in range(NUM_FOLDS)), totals]
    return [
        _build_lexicon(terms, *split_counts, base_rate) for split_counts in train_counts
    ]


def _build_lexicon(
    terms: np.ndarray,
    toxic_texts: np.ndarray,
    toxic: np.ndarray,
    clean: np.ndarray,
    base_rate: float,
) -> Lexicon:
    """Select toxic terms by the log-likelihood ratio of their own toxic rate to the base rate."""
    precision = np.clip(toxic / np.maximum(1, toxic + clean), 1e-9, 1 - 1e-9)
    evidence = toxic * np.log(precision / base_rate)
    evidence += clean * np.log((1 - precision) / (1 - base_rate))
    is_selected = (toxic_texts >= MIN_TOXIC_TEXTS) & (
        evidence >= EVIDENCE_TIERS["weak"]
    )
    is_selected &= precision >= max(MIN_PRECISION, base_rate)
    return Lexicon(terms[is_selected], evidence[is_selected])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        words = Words.of(batch["text"])
        folds = batch["fold"].to_numpy()
        labels = batch["toxic"].to_numpy()
        term_arrays = extract_terms(normalize_words(words.distinct)[0])
        terms = pa.concat_arrays(term_arrays).dictionary_encode()
        full_word, *stems = np.split(terms.indices.to_numpy(), len(term_arrays))
        row_idx, codes = words.codes.owners(), words.codes.values
        # Skip stems that equal the full word so short words are not counted twice.
        packed_pairs = [row_idx << 32 | full_word[codes]]
        packed_pairs += [
            (row_idx << 32 | stem[codes])[(stem != full_word)[codes]] for stem in stems
        ]
        pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
        text_idx = pairs >> 32
        counts = np.minimum(counts, MAX_COUNT_PER_TEXT)
        keys, groups = np.unique(
            (pairs & 0xFFFFFFFF) * NUM_FOLDS + folds[text_idx], return_inverse=True
        )
        is_toxic = labels[text_idx]
        sums = {
            "toxic_texts": is_toxic,
            "toxic": counts * is_toxic,
            "clean": counts * (1 - is_toxic),
        }
        term_ids, fold_ids = np.divmod(keys, NUM_FOLDS)
        yield pa.record_batch(
            {"term": terms.dictionary.take(term_ids), "fold": fold_ids.astype(np.int32)}
            | {
                name: np.bincount(groups, values).astype(np.int32)
                for name, values in sums.items()
            }
        )


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = batch.filter(folds == fold)
            vectors = Ragged.from_rows(
                features(fold_batch["text"], lexicons[fold]), np.float64
            )
            yield fold_batch.select(["key", "fold", "toxic"]).append_column(
                "features", vectors.to_lists()
            )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in spans(Ragged.from_bytes(batch["text"]).offsets, BATCH_BYTES):
            yield batch[start:end]
