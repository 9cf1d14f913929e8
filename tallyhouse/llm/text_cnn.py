"""A convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for
Sentence Classification" (2014): hashed word embeddings, filters of several widths, global max
pooling, and a logistic output.

Max pooling propagates a gradient to only one word in hundreds, so a few thousand labels are not
enough to learn the discriminative words from a random initialisation. Each embedding is therefore
the word's log-count ratio between the classes, along a hash-selected direction, plus a learned
component. Training uses leave-one-out ratios that exclude each text's own label, which avoids
label leakage and matches what the network sees at inference time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import RaggedArray, find_run_offsets

DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
WORD_BUCKETS = 2**22
LEARNED_ROWS = 2**16

_WIDEST = max(FILTER_WIDTHS)
_SLAB_WORDS = 16_384


@dataclass(frozen=True)
class Network:
    """The convolution and output layers. Narrow filters are zero-padded to the maximum width."""

    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, positive_rate: float) -> Network:
        """Initialise each filter on one embedding dimension and the output at the base rate."""
        mask = _filter_mask()
        num_filters = mask.shape[1]
        base_weights = np.eye(DIMENSIONS)[
            np.arange(num_filters) % DIMENSIONS
        ] / mask.sum(axis=0)
        filters = (
            base_weights + rng.normal(0, 0.05, (_WIDEST, num_filters, DIMENSIONS))
        ) * mask
        prior_log_odds = np.log([positive_rate / (1 - positive_rate)])
        params = (
            filters,
            np.full(num_filters, -0.5),
            np.full(num_filters, 0.1),
            prior_log_odds,
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, which are updated in place."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def pool(
        self, table: np.ndarray, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each text and filter.

        ``texts`` holds row indices into the embedding ``table``, padded by `pad_sequences`.
        """
        pooled = np.zeros((len(texts), len(self.output)), np.float32)
        max_positions = np.zeros(pooled.shape, np.int64)
        num_windows = len(texts.values) - (_WIDEST - 1)
        text_ids = texts.owners
        for chunk_start in range(0, num_windows, _SLAB_WORDS):
            positions = np.arange(
                chunk_start, min(chunk_start + _SLAB_WORDS, num_windows)
            )
            embedded = table.take(
                texts.values[chunk_start : positions[-1] + _WIDEST], axis=0
            )
            windows = np.hstack(
                [
                    embedded[offset : offset + len(positions)]
                    for offset in range(_WIDEST)
                ]
            )
            activations = np.hstack(self.filters) @ windows.T
            activations[:, text_ids[positions] != text_ids[positions + _WIDEST - 1]] = (
                -np.inf
            )
            bounds = find_run_offsets(text_ids[positions])
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                text_id = text_ids[chunk_start + start]
                argmax = activations[:, start:end].argmax(axis=1)
                max_activations = (
                    activations[np.arange(len(argmax)), start + argmax]
                    + self.filter_bias
                )
                is_new_max = max_activations > pooled[text_id]
                pooled[text_id, is_new_max] = max_activations[is_new_max]
                max_positions[text_id, is_new_max] = (
                    chunk_start + start + argmax[is_new_max]
                )
        return pooled, max_positions

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of pooled activations."""
        logit = (pooled.astype(np.float64) * self.output).sum(axis=1) + self.output_bias
        return np.exp(-np.logaddexp(0, -logit))

    def gradients(
        self,
        table: np.ndarray,
        texts: RaggedArray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the weighted log loss.

        Returns the parameter gradients, the affected ``table`` row indices, and their gradients.
        """
        pooled, max_positions = self.pool(table, texts)
        logit_grads = (self.probability(pooled) - labels) * weights
        activation_grads = logit_grads[:, None] * self.output * (pooled > 0)
        token_ids = texts.values[max_positions + np.arange(_WIDEST)[:, None, None]]
        filter_grads = (
            np.einsum("tf,otfd->ofd", activation_grads, table[token_ids])
            * _filter_mask()
        )
        embedding_grads = np.einsum("tf,ofd->otfd", activation_grads, self.filters)
        param_grads = [
            filter_grads,
            activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum()[None],
        ]
        return param_grads, token_ids.ravel(), embedding_grads.reshape(-1, DIMENSIONS)


@dataclass(frozen=True)
class TextCnn:
    """A trained classifier, with a log-count ratio for each of the `WORD_BUCKETS`."""

    ratios: np.ndarray
    learned: np.ndarray
    network: Network

    def predict(self, words: RaggedArray) -> np.ndarray:
        """Return the positive-class probability for each row of word buckets."""
        ids, buckets = pd.factorize(words.values, size_hint=2**16)
        table = embed(buckets, self.ratios[buckets], self.learned)
        return self.network.probability(
            self.network.pool(table, pad_sequences(words.holding(ids + 1)))[0]
        )


def embed(
    buckets: np.ndarray, ratios: np.ndarray, learned_embeddings: np.ndarray
) -> np.ndarray:
    """Build an embedding table from learned vectors and log-count ratios. Row 0 is zero padding."""
    table = np.zeros((len(buckets) + 1, DIMENSIONS), np.float32)
    table[1:] = learned_embeddings.take(buckets % LEARNED_ROWS, axis=0)
    table[1:, 0] += ratios
    table[np.arange(1, len(table)), 1 + buckets % (DIMENSIONS - 1)] += ratios
    return table


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(_WIDEST)[:, None] < widths)[:, :, None]


def pad_sequences(texts: RaggedArray) -> RaggedArray:
    """Right-pad each text with index 0 so that the widest filter can start at its last word."""
    ends = np.repeat(texts.bounds[1:], _WIDEST - 1)
    return RaggedArray.from_lengths(
        np.insert(texts.values, ends, 0), texts.lengths + _WIDEST - 1
    )
