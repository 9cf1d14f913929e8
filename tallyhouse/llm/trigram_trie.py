"""One shard of a trigram model: an Elias-Fano trie with quantised smoothed probabilities.

For a word w following the words u and v, the model uses hierarchical Dirichlet smoothing (MacKay
and Peto, 1995), with a prior weight a that grows with the count of the context's rarest word::

    P(w | v)    = (c(v w)   + a(v)    P(w))     / (c(v)   + a(v))
    P(w | u, v) = (c(u v w) + a(u, v) P(w | v)) / (c(u v) + a(u, v))
                = backoff(u v) * (P(w | v) + c(u v w) / a(u, v))

The trie is keyed by v, w, u. The (v, w) node stores P(w | v) and backoff(v w), and the (u, v, w)
node stores the parenthesized term above. A text's probability is a product, so each token's cost
can include the next token's backoff. Scoring a token thus needs only the shard that holds (v, w).
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyhouse.llm.arrays import RaggedArray, find_run_offsets
from tallyhouse.llm.elias_fano import EliasFano, TrieLevel
from tallyhouse.llm.vocabulary import UNKNOWN_WORD_ID, WordCounts

_LEVELS = ("contexts", "pairs", "triples")
_CODES = ("pair_codes", "backoff_codes", "triple_codes")


@dataclass(frozen=True)
class Smoothing:
    """Prior weights and the 256-level log-probability quantisation grid shared by all shards.

    A context whose rarest word occurs c times has the weight ``strength * c ** growth``, which
    approximates the growth in the number of distinct words that follow it.
    """

    counts: WordCounts
    strength: float
    growth: float

    def prior(self, count: np.ndarray | int) -> np.ndarray:
        """Return the pseudo-count given to the lower-order distribution."""
        return self.strength * np.maximum(count, 1) ** self.growth

    def cost(self, probability: np.ndarray) -> np.ndarray:
        """Return -log10(probability) in integer units of `step`, so sums are exact in any order."""
        return np.rint(-np.log10(probability) / self.step).astype(np.int64)

    def quantise(self, probability: np.ndarray) -> np.ndarray:
        """Encode each probability's `cost` as one byte."""
        return (self.cost(probability) + self._zero_code).astype(np.uint8)

    def cost_of_code(self, codes: np.ndarray) -> np.ndarray:
        """Decode each byte produced by `quantise` back to its `cost`."""
        return codes.astype(np.int64) - self._zero_code

    @cached_property
    def step(self) -> float:
        """The grid spacing in log10. The quantisation error is at most half a step."""
        num_tokens = self.counts.tokens
        return (
            math.log10(1 + num_tokens + self.prior(num_tokens)) + self._highest
        ) / 254

    @cached_property
    def _highest(self) -> float:
        """The log10 upper bound of a trigram value, which excludes backoff and so can exceed 1."""
        return math.log10(1 + self.counts.tokens / self.prior(self.counts.tokens))

    @cached_property
    def _zero_code(self) -> int:
        return math.ceil(self._highest / self.step)


@dataclass(frozen=True)
class TrigramTrie:
    """A three-level trie with one byte per probability and backoff in the lower two levels."""

    contexts: TrieLevel
    pairs: TrieLevel
    triples: TrieLevel
    pair_codes: np.ndarray
    backoff_codes: np.ndarray
    triple_codes: np.ndarray

    @classmethod
    def build(
        cls, trigrams: np.ndarray, totals: np.ndarray, smoothing: Smoothing
    ) -> TrigramTrie:
        """Build a trie from (u, v, w, count) rows, summing the counts of duplicate trigrams.

        A text's first token has u = `UNKNOWN_WORD_ID` and counts only toward its bigram.
        ``totals`` has a (v, w, count) row for each bigram that is split across shards.
        """
        count_of = smoothing.counts.of
        padding = np.zeros((len(totals), 1), np.int64)
        u, v, w, count = np.vstack(
            [trigrams, np.hstack([padding, totals[:, :2], padding])]
        ).T
        order = _fast_lexsort(v, w, u)
        global_count = np.r_[np.zeros(len(trigrams), np.int64), totals[:, 2]][order]
        u = u[order]
        v = v[order]
        w = w[order]
        count = count[order]

        vw_offsets = find_run_offsets(v, w)
        uvw_offsets = find_run_offsets(v, w, u)
        bigram_count = np.maximum(
            RaggedArray(count, vw_offsets).sums(),
            RaggedArray(global_count, vw_offsets).sums(),
        )
        v = v[vw_offsets[:-1]]
        w = w[vw_offsets[:-1]]
        u = u[uvw_offsets[:-1]]
        trigram_count = RaggedArray(count, uvw_offsets).sums()[u != UNKNOWN_WORD_ID]
        u_by_bigram = RaggedArray(u, np.searchsorted(uvw_offsets, vw_offsets)).where(
            u != UNKNOWN_WORD_ID
        )

        v_count, w_count = count_of(v), count_of(w)
        prior = smoothing.prior(v_count)
        bigram_prob = (bigram_count + prior * smoothing.counts.probability(w_count)) / (
            v_count + prior
        )
        prior = smoothing.prior(np.minimum(v_count, w_count))
        backoff = np.where(
            w == smoothing.counts.end_id, 1, prior / (bigram_count + prior)
        )
        bigram_idx = u_by_bigram.owners
        prior = smoothing.prior(
            np.minimum(count_of(u_by_bigram.values), v_count[bigram_idx])
        )

        v_offsets = find_run_offsets(v)
        return cls(
            TrieLevel.encode(np.array([0, len(v_offsets) - 1]), v[v_offsets[:-1]]),
            TrieLevel.encode(v_offsets, w),
            TrieLevel.encode(u_by_bigram.bounds, u_by_bigram.values),
            smoothing.quantise(bigram_prob),
            smoothing.quantise(backoff),
            smoothing.quantise(bigram_prob[bigram_idx] + trigram_count / prior),
        )

    def costs(
        self, u: np.ndarray, v: np.ndarray, w: np.ndarray, smoothing: Smoothing
    ) -> np.ndarray:
        """Return the cost of each w given u and v, including the next token's backoff cost.

        Queries are sorted in trie order, so each context and bigram is looked up only once.
        """
        order = _fast_lexsort(v, w)
        u_by_bigram = RaggedArray(u[order], find_run_offsets(v[order], w[order]))
        v = v[order[u_by_bigram.bounds[:-1]]]
        w = w[order[u_by_bigram.bounds[:-1]]]
        w_by_context = RaggedArray(w, find_run_offsets(v))
        context_words = RaggedArray.from_lengths(
            v[w_by_context.bounds[:-1]], [len(w_by_context)]
        )

        context_hits, context_nodes = self.contexts.find(
            np.zeros(1, np.int64), context_words
        )
        bigram_hits, bigram_nodes = _lookup_children(
            self.pairs, context_nodes, w_by_context, context_hits
        )
        trigram_hits, trigram_nodes = _lookup_children(
            self.triples, bigram_nodes, u_by_bigram, bigram_hits
        )

        counts = smoothing.counts
        misses = np.delete(np.arange(len(w)), bigram_hits)
        v_count = counts.of(v[misses])
        backoff = 1 / (1 + v_count / smoothing.prior(v_count))
        bigram_costs, backoff_costs = np.zeros((2, len(w)), np.int64)
        bigram_costs[misses] = smoothing.cost(
            backoff * counts.probability(counts.of(w[misses]))
        )
        bigram_costs[bigram_hits] = smoothing.cost_of_code(
            self.pair_codes[bigram_nodes]
        )
        backoff_costs[bigram_hits] = smoothing.cost_of_code(
            self.backoff_codes[bigram_nodes]
        )

        sorted_costs = np.repeat(bigram_costs, u_by_bigram.lengths)
        sorted_costs[trigram_hits] = smoothing.cost_of_code(
            self.triple_codes[trigram_nodes]
        )
        costs = np.empty(len(order), np.int64)
        costs[order] = sorted_costs + np.repeat(backoff_costs, u_by_bigram.lengths)
        return costs

    def save(self, uri: str) -> None:
        """Write the trie to ``uri`` atomically. Task retries are idempotent."""
        sections = {name: getattr(self, name) for name in _CODES}
        for name in _LEVELS:
            sections[f"{name}.pointers"] = getattr(self, name).pointers.encoded
            sections[f"{name}.words"] = getattr(self, name).words.encoded
        columns = [
            RaggedArray.from_lengths(part, [len(part)]).to_binary()
            for part in sections.values()
        ]
        batch = pa.record_batch(columns, names=list(sections))
        file_system, path = fs.FileSystem.from_uri(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> TrigramTrie:
        """Memory-map a saved trie, or read it if it is not on a local file system."""
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)

        def read_section(name: str) -> np.ndarray:
            return RaggedArray.from_bytes(batch[name]).values

        levels = (
            TrieLevel(
                EliasFano(read_section(f"{name}.pointers")),
                EliasFano(read_section(f"{name}.words")),
            )
            for name in _LEVELS
        )
        return cls(*levels, *map(read_section, _CODES))


def _lookup_children(
    level: TrieLevel, parents: np.ndarray, words: RaggedArray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``rows`` of ``words`` under their parents; return the matched positions and nodes."""
    positions = words.positions(rows)
    hits, nodes = level.find(parents, positions.holding(words.values[positions.values]))
    return positions.values[hits], nodes


def _fast_lexsort(*columns: np.ndarray) -> np.ndarray:
    """Lexsort several times faster by sorting ids with their positions packed into the low bits."""
    order = positions = np.arange(len(columns[0]))
    bits = len(order).bit_length()
    for column in reversed(columns):
        order = order[np.sort(column[order] << bits | positions) & (1 << bits) - 1]
    return order
