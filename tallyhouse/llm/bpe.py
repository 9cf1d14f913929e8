"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes candidate tokens for each word. A candidate sequence equals the
exact BPE output if and only if every adjacent pair is compatible, meaning that no merge across
their boundary precedes the merges that build them. All pairs are checked in one batch, and only
words with an incompatible pair fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyhouse.config import ConfigError
from tallyhouse.llm.arrays import RaggedArray, find_run_offsets

# Vectorized loops iterate once per symbol of the longest word, so encode longer words separately.
LONG_WORD_THRESHOLD = 256

_NONE = -1


class BytePairEncoder:
    """Encodes words of base symbols using ``merges``: (left, right, result) ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        self._size = size
        self._no_merge = len(merges)
        self._merges = pd.Index(left * size + right)
        self._born = np.full(size, _NONE)
        self._born[self._results] = np.arange(len(merges))
        max_child_rank = np.maximum(self._born[left], self._born[right])
        if (
            len(set(self._results)) < len(merges)
            or (max_child_rank >= np.arange(len(merges))).any()
        ):
            raise ConfigError(
                "every token must come from one merge, after those of its parts"
            )
        self._left = np.arange(size)
        self._right = np.arange(size)
        self._left[self._results], self._right[self._results] = left, right

        token_symbols = [(symbol,) for symbol in range(size)]
        for left_id, right_id, merged_id in merges:
            token_symbols[merged_id] = token_symbols[left_id] + token_symbols[right_id]
        self._lengths = np.array([len(symbols) for symbols in token_symbols])
        self._edges, self._token_at = self._build_trie(token_symbols)

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Return the token ids of each word. Words must be non-empty."""
        short_rows = np.flatnonzero(words.lengths <= LONG_WORD_THRESHOLD)
        candidates = self.propose(words.take(short_rows))
        invalid_rows = np.flatnonzero(~self.verify(candidates))
        tokens = candidates.replacing(
            invalid_rows, self.merge(words.take(short_rows[invalid_rows]))
        )
        if len(short_rows) == len(words):
            return tokens
        long_rows = np.flatnonzero(words.lengths > LONG_WORD_THRESHOLD)
        merged = [self._merge_long(words[row].tolist()) for row in long_rows]
        long_tokens = RaggedArray.from_lengths(
            np.concatenate(merged), list(map(len, merged))
        )
        return words.replacing(short_rows, tokens).replacing(long_rows, long_tokens)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Generate candidate tokens for each word by left-to-right greedy longest match."""
        token_by_pos = np.full(len(words.values), _NONE)
        start, end = words.bounds[:-1], words.bounds[1:]
        while len(start):
            token_by_pos[start] = token = self._longest_match(words.values, start, end)
            start = start + self._lengths[token]
            active = start < end
            start, end = start[active], end[active]
        return words.holding(token_by_pos).where(token_by_pos != _NONE)

    def verify(self, tokens: RaggedArray) -> np.ndarray:
        """Check whether each row of candidate tokens matches the exact BPE output."""
        word_ids = tokens.owners
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        pair_codes, unique_pairs = pd.factorize(
            tokens.values[pair_starts] * self._size + tokens.values[pair_starts + 1]
        )
        compatible = self._compatible(*np.divmod(unique_pairs, self._size))
        is_valid = np.ones(len(tokens), bool)
        is_valid[word_ids[pair_starts[~compatible[pair_codes]]]] = False
        return is_valid

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE, merging each word's lowest-rank pair per step (leftmost on ties)."""
        tokens = words.values.astype(np.int64)
        pos = np.arange(len(tokens))
        word_ids = words.owners
        rank = np.append(self._rank(tokens[:-1], tokens[1:]), self._no_merge)
        while len(pos):
            offsets = find_run_offsets(word_ids)
            rank[offsets[1:] - 1] = self._no_merge
            best = np.minimum.reduceat(rank << 32 | np.arange(len(pos)), offsets[:-1])
            can_merge = best >> 32 < self._no_merge
            left = best[can_merge] & 0xFFFFFFFF
            tokens[pos[left]], tokens[pos[left + 1]] = self._results[rank[left]], _NONE
            # Ranks of pairs that cross a word boundary are reset at the start of the next step.
            rank[left - 1] = self._rank(tokens[pos[left - 1]], tokens[pos[left]])
            rank[left] = self._rank(
                tokens[pos[left]], tokens[pos.take(left + 2, mode="wrap")]
            )
            active = np.repeat(can_merge, np.diff(offsets))
            active[left + 1] = False
            pos = pos[active]
            word_ids = word_ids[active]
            rank = rank[active]
        return words.holding(tokens).where(tokens != _NONE)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._merges.get_indexer(left * self._size + right)
        return np.where(rank < 0, self._no_merge, rank)

    def _longest_match(
        self, symbols: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        longest = symbols[pos].astype(np.int64)
        indices = np.arange(len(pos))
        node = np.zeros(len(pos), np.int64)
        while len(indices):
            node = self._edges.get_indexer(node * self._size + symbols[pos]) + 1
            token = self._token_at[node]
            longest[indices[token != _NONE]] = token[token != _NONE]
            active = np.flatnonzero((node > 0) & (pos + 1 < end))
            indices = indices[active]
            node = node[active]
            pos = pos[active] + 1
            end = end[active]
        return longest

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no earlier merge spans each pair by undoing its merges in reverse order."""
        compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        rank_limit = np.full(len(left), self._no_merge)
        while len(indices):
            has_conflict = self._rank(left, right) < rank_limit
            compatible[indices[has_conflict]] = False
            active = ~has_conflict & (
                np.maximum(self._born[left], self._born[right]) != _NONE
            )
            indices = indices[active]
            left = left[active]
            right = right[active]
            undo_left = self._born[left] > self._born[right]
            # On a rank tie with the right token, the cross-boundary merge is leftmost so goes first.
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on a single word in O(n log n) time using a heap."""
        ranks = self._rank(np.array(tokens[:-1]), np.array(tokens[1:])).tolist() + [
            self._no_merge
        ]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._no_merge
        )
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._results[rank]), _NONE
            ranks[pos] = ranks[right] = self._no_merge
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(tokens):
                    pair_key = tokens[left] * self._size + tokens[next_pos[left]]
                    ranks[left] = self._no_merge
                    if pair_key in self._merges:
                        ranks[left] = self._merges.get_loc(pair_key)
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token != _NONE]

    def _build_trie(
        self, token_symbols: list[tuple[int, ...]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens whose symbols merge back into them; all others are unreachable."""
        merged = self.merge(
            RaggedArray.from_lengths(np.concatenate(token_symbols), self._lengths)
        )
        reachable = merged.values[merged.bounds[:-1]] == np.arange(self._size)
        edges, terminal_nodes = {}, []
        for token in np.flatnonzero(reachable):
            node = 0
            for symbol in token_symbols[token]:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        token_by_node = np.full(len(edges) + 1, _NONE)
        token_by_node[terminal_nodes] = np.flatnonzero(reachable)
        return pd.Index(list(edges)), token_by_node
