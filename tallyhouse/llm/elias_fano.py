"""Elias-Fano sequences and the trie levels built from them, with vectorized lookups.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import RaggedArray

_HEADER_BYTES = 24


class EliasFano:
    """A non-decreasing integer sequence encoded in about 2 + log2(mean gap) bits per value.

    The low bits of each value are bit-packed, and the high bits are stored as unary-coded gaps.
    The buffer may be memory-mapped; only an index of the high bits is built, on first use.
    """

    def __init__(self, encoded: np.ndarray):
        self.encoded = encoded
        self._count, self._low_bits, low_bytes = (
            encoded[:_HEADER_BYTES].view("<i8").tolist()
        )
        self._low_words = encoded[_HEADER_BYTES : _HEADER_BYTES + low_bytes].view("<u8")
        self._high = encoded[_HEADER_BYTES + low_bytes :]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty array of non-negative integers sorted in ascending order."""
        values = np.ascontiguousarray(values, "<i8")
        count = len(values)
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0)
        one_positions = (values >> low_bits) + np.arange(count)
        unary = np.zeros(one_positions[-1] + 2, bool)
        unary[one_positions] = True
        high = np.packbits(unary, bitorder="little")
        value_bytes = values.view(np.uint8).reshape(count, 8)
        low = np.packbits(
            np.unpackbits(value_bytes, 1, low_bits, "little"), bitorder="little"
        )
        low = np.pad(low, (0, 16 - len(low) % 8))
        header = np.array([count, low_bits, len(low)], "<i8").view(np.uint8)
        return cls(np.concatenate([header, low, high]))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts[indices] << self._low_bits | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none."""
        starts = self._bucket_starts
        bucket = np.minimum(targets >> self._low_bits, len(starts) - 2)
        positions = starts[bucket]
        size = starts[bucket + 1] - positions
        # Binary search within each bucket. Sorting largest first keeps active searches in a prefix.
        steps = np.frexp(size)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        base = positions[order]
        size = size[order]
        target_low = targets[order] & (1 << self._low_bits) - 1
        for num_active in len(steps) - np.cumsum(np.bincount(steps))[:-1]:
            half = size[:num_active] >> 1
            is_below = (
                self._low_parts(base[:num_active] + half) < target_low[:num_active]
            )
            base[:num_active] += (size[:num_active] - half) * is_below
            size = half
        positions[order] = base
        return positions

    def _low_parts(self, indices: np.ndarray) -> np.ndarray | int:
        if not self._low_bits:
            return 0
        bit_offset = indices * self._low_bits
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        parts = self._low_words.take(word_index) >> shift
        parts |= self._low_words[1:].take(word_index) << 64 - shift
        return parts.view(np.int64) & (1 << self._low_bits) - 1

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return np.flatnonzero(self._unary()) - np.arange(self._count)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start offset of each high-bits bucket, i.e. the number of values in lower buckets."""
        zero_positions = np.flatnonzero(~self._unary())
        return np.r_[0, zero_positions - np.arange(len(zero_positions)), self._count]

    def _unary(self) -> np.ndarray:
        return np.unpackbits(self._high, bitorder="little").view(bool)


@dataclass(frozen=True)
class TrieLevel:
    """One trie level, holding the children of every node in the previous level.

    ``pointers`` holds the offsets of each parent's children. Their sorted word ids are stored with
    the last value of the preceding range added, which makes the whole level monotonic.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def encode(cls, pointers: np.ndarray, word_ids: np.ndarray) -> TrieLevel:
        """Encode positive ``word_ids``, sorted ascending within each ``pointers`` range."""
        gaps = np.diff(word_ids, prepend=0)
        range_starts = pointers[pointers < len(word_ids)]
        gaps[range_starts] = word_ids[range_starts]
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(np.r_[0, np.cumsum(gaps)])
        )

    def find(
        self, parents: np.ndarray, word_ids: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each row of ``word_ids`` among the children of the corresponding parent.

        Return the indices of the matches in ``word_ids.values`` and their child node indices.
        """
        start = self.pointers[parents]
        end = self.pointers[parents + 1]
        base = self.words[start]
        last = self.words[end]
        query_counts = word_ids.lengths
        targets = np.repeat(base, query_counts) + word_ids.values
        in_range = np.flatnonzero(
            (word_ids.values > 0) & (targets <= np.repeat(last, query_counts))
        )
        positions = self.words.successor(targets[in_range])
        hits = np.flatnonzero(self.words[positions] == targets[in_range])
        return in_range[hits], positions[hits] - 1
