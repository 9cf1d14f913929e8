"""Vectorized NumPy and Arrow helpers for processing batches of rows within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the state increment and the finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array that contains no nulls."""
        return cls(lists.flatten().to_numpy(), get_list_offsets(lists))

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(binary):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row offsets and the given values."""
        return RaggedArray(values, self.bounds)

    def positions(self, row_indices: np.ndarray) -> RaggedArray:
        """Return the indices into ``values`` for each of the given rows."""
        starts = self.bounds[row_indices]
        lengths = self.bounds[row_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return RaggedArray(
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        positions = self.positions(row_indices)
        return positions.holding(self.values[positions.values])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the contents of the ``lookup`` row at that index."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.bounds[self.bounds])

    def replacing(
        self, row_indices: np.ndarray, replacements: RaggedArray
    ) -> RaggedArray:
        """Return a copy with the rows at ``row_indices`` set to ``replacements``."""
        source_indices = np.arange(len(self))
        source_indices[row_indices] = len(self) + np.arange(len(row_indices))
        values = np.concatenate([self.values, replacements.values])
        return RaggedArray.from_lengths(
            values, np.r_[self.lengths, replacements.lengths]
        ).take(source_indices)

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row, with zero for empty rows."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        byte_offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow list array into its flattened values."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    num_rows = len(columns[0])
    is_boundary = np.zeros(num_rows + 1, bool)
    is_boundary[[0, num_rows]] = True
    for column in columns:
        is_boundary[1:num_rows] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64s so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def pack_varints(numbers: RaggedArray) -> pa.Array:
    """Encode rows of non-negative integers as varints (7 bits per byte) to reduce shuffle size."""
    remaining = numbers.values.astype(np.int64, copy=False)
    byte_widths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_widths += remaining >= 1 << bits
    offsets = lengths_to_offsets(byte_widths)
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        packed[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return RaggedArray(packed, offsets[numbers.bounds]).to_binary()


def unpack_varints(binaries: pa.Array) -> RaggedArray:
    """Decode rows encoded by `pack_varints`."""
    packed = RaggedArray.from_bytes(binaries)
    ends = np.flatnonzero(packed.values < 128)
    starts = np.r_[0, ends + 1][:-1]
    first_bytes = packed.values[starts]
    numbers = (first_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(first_bytes > 127)
    shift = 7
    while len(pending):
        next_bytes = packed.values[starts[pending] + shift // 7]
        numbers[pending] |= (next_bytes & 127).astype(np.int64) << shift
        pending = pending[next_bytes > 127]
        shift = shift + 7
    return RaggedArray(numbers, np.searchsorted(ends, packed.bounds))
