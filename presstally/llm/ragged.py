"""Ragged arrays stored as flat values and offsets, matching Arrow's string and list layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> "Ragged":
        values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype)
        return cls.from_lengths(values, [len(row) for row in rows])

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in an Arrow string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from a numeric Arrow list array, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of `arrays`. Requires at least one array."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.from_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, end: int) -> "Ragged":
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        taken = Ragged.from_bytes(self.to_bytes().take(indices))
        return Ragged(
            taken.values.view(self.values.dtype), taken.offsets // self.values.itemsize
        )

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the contents of the `lookup` row that it indexes."""
        replacements = lookup.take(self.values)
        return Ragged(replacements.values, replacements.offsets[self.offsets])

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` per row using this array's offsets. Empty rows return 0."""
        non_empty = self.offsets[1:] > self.offsets[:-1]
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def sum_of(self, lookup: np.ndarray) -> np.ndarray:
        """Sum the `lookup` entries indexed by each row's values."""
        return self.reduce(np.add, np.asarray(lookup)[self.values])

    def to_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def spans(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into balanced `(start, end)` ranges of at most `size` values plus one row."""
    num_spans = max(1, -(-int(offsets[-1]) // size))
    boundaries = np.searchsorted(
        offsets, np.arange(1, num_spans) * (offsets[-1] / num_spans)
    )
    return pairwise(np.unique([0, *boundaries, len(offsets) - 1]).tolist())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
