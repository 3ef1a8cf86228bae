"""Shingling, MinHash signatures, and set similarity search within a single tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from presstally.llm.ragged import Ragged, run_starts, spans
from presstally.llm.texts import Words, ngram_hashes

# Sized so that a batch of shingles stays in the CPU cache while all coordinates are computed.
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Each text is ASCII-lowercased and represented as the set of 64-bit hashes of its word n-grams,
    where n is `shingle_words`. A text with fewer words forms a single shingle, and a text with no
    words has none.

    Attributes:
        percent: Minimum Jaccard similarity required to link two sets, as a percentage.
        coordinates: Signature length. Longer signatures produce fewer false positive candidates.
        miss_rate: Maximum false negative rate for pairs at exactly `percent` similarity. The rate
            falls steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.least_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot find {self.percent}% similarity"
            )

    @property
    def least_matches(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        miss_probs = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(prob <= self.miss_rate for prob in miss_probs)

    def sketch(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Compute `n_shingles`, a 128-bit set `fingerprint`, `signature` and `shingles` per text."""
        sets = self._shingle_sets(texts)
        return {
            "n_shingles": sets.lengths,
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": self._signatures(sets).to_lists(),
            "shingles": Ragged(sets.values.view(np.int64), sets.offsets).to_lists(),
        }

    def _shingle_sets(self, texts: pa.Array) -> Ragged:
        words = Words.of(pc.ascii_lower(texts)).hashes()
        padding = np.where(
            words.lengths > 0, np.maximum(0, self.shingle_words - words.lengths), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        shingles, _ = ngram_hashes(
            Ragged.from_lengths(padded, words.lengths + padding), self.shingle_words
        )
        return Ragged.from_rows(
            [row[run_starts(row)] for row in map(np.sort, shingles)], np.uint64
        )

    def _signatures(self, sets: Ragged) -> Ragged:
        # Multiplying by an odd number permutes the 64-bit hashes.
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            2**64, size=self.coordinates, dtype=np.uint64
        ) | np.uint64(1)
        min_hashes = np.zeros((len(sets), self.coordinates), np.uint64)
        for start, end in spans(sets.offsets, _SHINGLES_PER_BATCH):
            batch = sets.between(start, end)
            nonempty_idx = np.flatnonzero(batch.lengths)
            starts = batch.offsets[nonempty_idx]
            batch_minima = [
                np.minimum.reduceat(batch.values * m, starts) for m in multipliers
            ]
            min_hashes[start + nonempty_idx] = np.stack(batch_minima, axis=1)
        return Ragged(
            min_hashes.view(np.int64).ravel(),
            np.arange(len(sets) + 1) * self.coordinates,
        )


def verify_candidate_pairs(
    indexed_rows: pa.RecordBatch,
    query_rows: pa.RecordBatch,
    least_matches: int,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield `id` pairs as edges that connect each query row to all similar indexed rows.

    Rows have `id`, `signature`, `shingles` and `label` columns. Rows with the same label are in the
    same connected component. Pairs that are already connected are neither compared nor returned, so
    there are fewer edges than rows.
    """
    index = _PostingLists(_signature_matrix(indexed_rows))
    sets = _ShingleSets(Ragged.from_lists(indexed_rows["shingles"]))
    indexed_ids = indexed_rows["id"].to_numpy()
    labels = np.concatenate([indexed_rows["label"], query_rows["label"]])
    queries = zip(
        query_rows["id"].to_numpy(),
        _signature_matrix(query_rows),
        Ragged.from_lists(query_rows["shingles"]),
    )
    for position, (query_id, signature, shingles) in enumerate(
        queries, len(indexed_rows)
    ):
        candidates = index.colliding(signature, least_matches)
        candidates = candidates[labels[candidates] != labels[position]]
        matches = (
            sets.similar(shingles, candidates, percent)
            if len(candidates)
            else candidates
        )
        while len(matches):
            yield query_id, indexed_ids[matches[0]]
            labels[labels == labels[position]] = labels[matches[0]]
            matches = matches[labels[matches] != labels[position]]


def _signature_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["signature"].flatten().to_numpy().reshape(len(rows), -1)


class _PostingLists:
    """Inverted index from each signature (coordinate, value) pair to the rows containing it."""

    def __init__(self, signatures: np.ndarray):
        self._signatures = signatures
        self._coordinates = np.arange(signatures.shape[1])
        keys = (signatures ^ self._coordinates).ravel()
        order = keys.argsort()
        self._keys = keys[order]
        self._rows = order // signatures.shape[1]

    def colliding(self, signature: np.ndarray, min_matches: int) -> np.ndarray:
        """Return the rows that match `signature` in at least `min_matches` coordinates.

        Every such row still appears in a posting list after skipping the `min_matches - 1` longest.
        Only the remaining lists are merged, and the resulting rows are checked against the skipped
        coordinates. This is DivideSkip from Li, Lu and Lu, "Efficient merging and filtering
        algorithms for approximate string searches".
        """
        keys = signature ^ self._coordinates
        starts = self._keys.searchsorted(keys)
        lengths = self._keys.searchsorted(keys, "right") - starts
        by_length = lengths.argsort()
        n_short = len(keys) - min_matches + 1
        short_idx = by_length[:n_short]
        skipped_idx = by_length[n_short:]
        starts = starts[short_idx]
        lengths = lengths[short_idx]
        postings = np.arange(lengths.sum()) + (
            starts + lengths - lengths.cumsum()
        ).repeat(lengths)
        collisions = np.bincount(self._rows[postings])
        rows = collisions.nonzero()[0]
        skipped_matches = (self._signatures[rows] == signature)[:, skipped_idx].sum(
            axis=1
        )
        return rows[collisions[rows] + skipped_matches >= min_matches]


class _ShingleSets:
    """Full shingle sets, dictionary-encoded for vectorized intersection."""

    def __init__(self, sets: Ragged):
        self._known, codes = np.unique(sets.values, return_inverse=True)
        self._codes = Ragged(codes.astype(np.int32), sets.offsets)

    def similar(
        self, shingles: np.ndarray, rows: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the `rows` whose Jaccard similarity with `shingles` is at least `percent`."""
        positions = self._known.searchsorted(shingles).clip(max=len(self._known) - 1)
        is_shared = np.zeros(len(self._known), bool)
        is_shared[positions[self._known[positions] == shingles]] = True
        candidates = self._codes.take(rows)
        n_shared = candidates.sum_of(is_shared)
        return rows[
            100 * n_shared >= percent * (candidates.lengths + len(shingles) - n_shared)
        ]
