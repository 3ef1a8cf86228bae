"""Vectorized byte-pair merging over batches of sequences."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from presstally.llm.ragged import Ragged, run_starts, spans

NO_MERGE = np.iinfo(np.int32).max
# Sized so that a batch of symbols and its working arrays fit in the CPU cache.
SYMBOLS_PER_BATCH = 2**17


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: `pairs`, their `ranks` plus a trailing `NO_MERGE`, and `results` by rank."""

    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Iterable[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left symbol, right symbol, rank, merged symbol) tuples."""
        left, right, rank, result = np.array(list(merges), np.int64).reshape(-1, 4).T
        results = np.zeros(rank.max(initial=0) + 1, np.int32)
        results[rank] = result
        ranks = np.append(rank, NO_MERGE).astype(np.int32)
        return cls(pd.Index(left << 32 | right), ranks, results)

    def merge(self, sequences: Ragged) -> Ragged:
        """Apply BPE merges to `sequences`, each of which must be non-empty.

        Each round merges the lowest-rank pair in every sequence, and a sequence is finished once it
        has no mergeable pairs. This is equivalent to merging one pair at a time, leftmost first.
        """
        ranges = spans(sequences.offsets, SYMBOLS_PER_BATCH)
        merged = [
            self._merge_batch(sequences.between(start, end)) for start, end in ranges
        ]
        return Ragged.stack(merged) if merged else sequences

    def _merge_batch(self, sequences: Ragged) -> Ragged:
        symbols = sequences.values.astype(np.int32)
        seq_ids = sequences.owners().astype(np.int32)
        # The rank of the pair that each symbol forms with the next.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[sequences.offsets[1:] - 1] = NO_MERGE
        final_symbols, final_seq_ids = [], []
        while len(symbols):
            starts = np.flatnonzero(run_starts(seq_ids))
            lengths = np.diff(starts, append=len(seq_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks != NO_MERGE
            final_symbols.append(symbols[~active])
            final_seq_ids.append(seq_ids[~active])
            positions = _drop_overlapping_positions(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            active[self._apply(positions, symbols, ranks, seq_ids) + 1] = False
            active_idx = np.flatnonzero(active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            seq_ids = seq_ids[active_idx]
        seq_ids = np.concatenate(final_seq_ids)
        symbols = np.concatenate(final_symbols)[seq_ids.argsort(kind="stable")]
        return Ragged.from_lengths(symbols, np.bincount(seq_ids))

    def _apply(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        ranks: np.ndarray,
        seq_ids: np.ndarray,
    ) -> np.ndarray:
        """Apply merges to `symbols` and `ranks` in place, and return the positions actually merged.

        All occurrences of a sequence's pair are merged at once, so long runs take few rounds.
        Merging stops after one creates a pair of equal or lower rank, which takes priority.
        """
        merged = self.results[ranks[positions]]
        merge_seq_ids = seq_ids[positions]
        right_idx = np.minimum(positions + 2, len(symbols) - 1)
        has_left = (positions > 0) & (seq_ids[positions - 1] == merge_seq_ids)
        has_right = (right_idx == positions + 2) & (seq_ids[right_idx] == merge_seq_ids)
        follows_merge = has_left & (np.diff(positions, prepend=-3) == 2)
        left = np.where(follows_merge, merged, symbols[positions - 1])
        left_rank = np.where(has_left, self._rank(left, merged), NO_MERGE)
        right_rank = np.where(
            has_right, self._rank(merged, symbols[right_idx]), NO_MERGE
        )

        preempts = np.minimum(left_rank, right_rank) <= ranks[positions]
        prior_preemptions = np.cumsum(preempts) - preempts
        applied = prior_preemptions == np.maximum.accumulate(
            prior_preemptions * run_starts(merge_seq_ids)
        )

        symbols[positions[applied]] = merged[applied]
        ranks[positions[applied]] = right_rank[applied]
        ranks[(positions - 1 - follows_merge)[applied]] = left_rank[applied]
        return positions[applied]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_start = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) != 1))
    return positions[(positions - run_start) % 2 == 0]
