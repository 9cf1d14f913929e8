"""Weighted word shingles, their ProbMinHash signatures and their probability Jaccard similarity.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions" (2018); for equal weights it is the ordinary Jaccard index. The
signature is the interleaved variant in Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, find_run_offsets
from tallyhouse.llm.words import hash_whitespace_tokens

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class WeightedSets:
    """One set of distinct 64-bit ``elements`` per row, with a positive weight for each."""

    elements: RaggedArray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> WeightedSets:
        """Build each text's set of lower-cased word shingles, weighted by 1 + ln(occurrences).

        The logarithm keeps a frequently repeated line from outweighing the rest of a text. A text
        with fewer than ``width`` words produces one shingle, and a text without words has none.
        """
        shingles = hash_shingles(hash_whitespace_tokens(texts, pc.utf8_lower), width)
        for row in range(len(shingles)):
            shingles[row].sort()
        run_offsets = find_run_offsets(shingles.values, shingles.owners)
        elements = RaggedArray(
            shingles.values[run_offsets[:-1]],
            np.searchsorted(run_offsets, shingles.bounds),
        )
        return cls(elements, 1 + np.log(np.diff(run_offsets)))

    def signatures(self, slots: int) -> np.ndarray:
        """Compute a signature for each set, with one byte per slot.

        The fraction of matching slots approximates the similarity of two sets. Each element
        generates arrivals at random slots as a Poisson process with its weight as the rate, and
        each slot keeps the element that arrived first. An element stops once its latest arrival
        is past every slot's earliest arrival, usually after a single draw.
        """
        min_arrivals = np.full(len(self.elements) * slots, np.inf)
        slot_elements = np.zeros(len(min_arrivals), np.uint64)
        elements = self.elements.values
        row_idx = self.elements.owners
        rates = self.weights
        last_arrivals = np.zeros(len(elements))
        num_draws = 0
        while len(elements):
            draws = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
            )
            random_bits = mix64(elements + GOLDEN_GAMMA * draws[:, None])
            wait_times = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
            arrivals = last_arrivals + np.cumsum(wait_times, axis=0) / rates
            slot_idx = row_idx * slots + (
                (random_bits & 0xFFFFFF).view(np.int64) * slots >> 24
            )
            np.minimum.at(min_arrivals, slot_idx.ravel(), arrivals.ravel())
            min_idx = np.flatnonzero(arrivals == min_arrivals[slot_idx])
            slot_elements[slot_idx.ravel()[min_idx]] = elements[min_idx % len(elements)]

            active = np.flatnonzero(
                arrivals[-1] < min_arrivals.reshape(-1, slots).max(axis=1)[row_idx]
            )
            elements = elements[active]
            row_idx = row_idx[active]
            rates = rates[active]
            last_arrivals = arrivals[-1][active]
            num_draws = num_draws + len(draws)
        return mix64(
            slot_elements.reshape(-1, slots) + np.arange(slots, dtype=np.uint64)
        ).astype(np.uint8)

    def similarity(self, row: int, other: int) -> float:
        """Return the exact probability Jaccard: sum over shared i of 1 / sum_j max(xj/xi, yj/yi)."""
        x_weights, y_weights = (self._weight_rows[index] for index in (row, other))
        _, x_idx, y_idx = np.intersect1d(
            self.elements[row],
            self.elements[other],
            assume_unique=True,
            return_indices=True,
        )
        # Sorted by x/y, the maximum takes y for all earlier elements and x for all later ones.
        order = np.argsort(x_weights[x_idx] / y_weights[y_idx])
        x = x_weights[x_idx[order]]
        y = y_weights[y_idx[order]]
        x_suffix_sum = x_weights.sum() - np.cumsum(x)
        y_prefix_sum = y_weights.sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def reaching(self, threshold: float, row: int, others: np.ndarray) -> np.ndarray:
        """Return a mask of the ``others`` whose similarity to ``row`` is at least ``threshold``."""
        matches = self._upper_bounds(row, others) >= threshold - _ROUNDING_TOLERANCE
        for index in np.flatnonzero(matches):
            matches[index] = (
                self.similarity(row, others[index]) >= threshold - _ROUNDING_TOLERANCE
            )
        return matches

    def _upper_bounds(self, row: int, others: np.ndarray) -> np.ndarray:
        """Compute an upper bound on each similarity by merging all shared elements into one."""
        ids, weight_buffer = self._dense
        other_positions = self.elements.positions(others)
        weight_buffer[ids[row]] = self._weight_rows[row]
        x = weight_buffer[ids.values[other_positions.values]]
        weight_buffer[ids[row]] = 0
        y = self.weights[other_positions.values] * (x > 0)
        x_overlap = other_positions.holding(x).sums() / self._totals[row]
        y_overlap = other_positions.holding(y).sums() / self._totals[others]
        product = x_overlap * y_overlap
        return product / np.maximum(
            x_overlap + y_overlap - product, _ROUNDING_TOLERANCE
        )

    @cached_property
    def _dense(self) -> tuple[RaggedArray, np.ndarray]:
        """Dense element ids, and a scratch buffer with one weight per id."""
        ids, unique_elements = pd.factorize(self.elements.values)
        return self.elements.holding(ids), np.zeros(len(unique_elements))

    @cached_property
    def _weight_rows(self) -> RaggedArray:
        return self.elements.holding(self.weights)

    @cached_property
    def _totals(self) -> np.ndarray:
        return self._weight_rows.sums()


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive words; a shorter, non-empty row gives one hash."""
    row_idx = words.owners
    # Pad between rows with zeros so that a short row's shingle does not extend into the next row.
    positions = np.arange(len(row_idx)) + row_idx * (width - 1)
    padded = np.zeros(len(row_idx) + (len(words) + 1) * (width - 1), np.uint64)
    padded[positions] = words.values
    hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    last_start = np.maximum(words.bounds[1:] - width, words.bounds[:-1])
    return words.holding(mix64(hashes[positions])).where(
        np.arange(len(row_idx)) <= last_start[row_idx]
    )
