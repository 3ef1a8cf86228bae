"""Batched text processing, with dictionary encoding and hashing of words."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from presstally.llm.ragged import Ragged, spans

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use 10 to 20 times the memory of the input text.
BATCH_BYTES = 2 * 2**20

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(col_name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def apply_text_udf(
    batch_fn: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` to text batches of about `batch_bytes`, returning a struct of `fields`."""

    def process_batches(texts: pa.Array) -> pa.Array:
        ranges = spans(Ragged.from_bytes(texts).offsets, batch_bytes)
        results = [pa.record_batch(batch_fn(texts[start:end])) for start, end in ranges]
        # The worker outlives the task and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(process_batches, f"struct<{fields}>")(sanitize_text())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. `codes` holds one row of indices into `distinct` per text."""

    codes: Ragged
    distinct: pa.Array

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of `words`, with `offsets` marking text boundaries."""
        encoded = words.dictionary_encode()
        return cls(Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts` into words matching `WORD_PATTERN` and encode them."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = cls.encode(tokens.flatten(), tokens.offsets.to_numpy())
        is_word = pc.binary_length(encoded.distinct).to_numpy() > 0
        codes = encoded.codes.values[is_word[encoded.codes.values]]
        return cls(
            Ragged.from_lengths(codes, encoded.codes.sum_of(is_word)), encoded.distinct
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        distinct = np.asarray(self.distinct.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )

    def hashes(self) -> Ragged:
        """Return the word hashes for each text."""
        return Ragged(self.distinct_hashes()[self.codes.values], self.codes.offsets)


def ngram_hashes(word_hashes: Ragged, n: int) -> tuple[Ragged, np.ndarray]:
    """Return each row's n-gram hashes and their start indices in `word_hashes.values`."""
    num_windows = max(0, len(word_hashes.values) - n + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(n):
        hashes += word_hashes.values[offset : offset + num_windows]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    row_indices = word_hashes.owners()
    starts = np.flatnonzero(row_indices[:num_windows] == row_indices[n - 1 :])
    return (
        Ragged.from_lengths(hashes[starts], np.maximum(0, word_hashes.lengths - n + 1)),
        starts,
    )
