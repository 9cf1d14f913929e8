"""Distributed training of a `TextCnn` on Spark using iterative parameter mixing (McDonald, Hall and
Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).

Texts are hash-partitioned by content into shards of a few megabytes, and shards are assigned to
training rounds (waves). In each round, every shard starts from the same model and runs gradient
steps over all its texts, then Spark averages the parameter deltas. Only per-bucket sums are
collected to the driver, so the collected data is bounded by the model size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tallyhouse.llm.staging import store
from tallyhouse.llm.tasks import Columns, map_slices
from tallyhouse.llm.text_cnn import (
    DIMENSIONS,
    LEARNED_ROWS,
    WORD_BUCKETS,
    Network,
    TextCnn,
    embed,
    pad_sequences,
)

_SHARD_TEXTS = 4_096
_SHARD_BYTES = 8 * 1024 * 1024
_WAVES = 5
_LEAST_STEPS = 600
_BATCH_TEXTS = 32
_LEARNING_RATE = 0.03
_EMBEDDING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_PRIOR_TEXTS = 8
# Multiples of this value sum exactly in any order, so the model is independent of partitioning.
_GRAIN = 2.0**-24


class CnnTrainer:
    """Trains a `TextCnn` on rows with a hash ``key``, a 0/1 ``label``, a ``weight`` and ``words``.

    ``words`` is a binary column of packed 32-bit hash buckets. Keys must be unique per label, and
    weights must be in (0, 1]. Texts are split into ``folds`` cross-validation folds by key.
    """

    def __init__(self, texts: DataFrame, folds: int):
        texts = texts.withColumn("weight", F.ceil(F.col("weight") / _GRAIN) * _GRAIN)
        aggregates = F.count("*"), F.sum(F.octet_length("words")), F.sum("weight")
        label_stats = np.zeros((2, len(aggregates)))
        for label, *stats in texts.groupBy("label").agg(*aggregates).collect():
            label_stats[label] = stats
        num_rows, num_bytes, self._class_weights = label_stats.T
        self._shard_count = math.ceil(
            max(num_rows.sum() / _SHARD_TEXTS, num_bytes.sum() / _SHARD_BYTES, 1)
        )

        fold = F.pmod(F.xxhash64("key"), F.lit(folds)).alias("fold")
        record = F.struct("key", "label", "weight", fold, "words")
        self._shards = store(
            texts.withColumn("shard", F.pmod("key", F.lit(self._shard_count)))
            .repartition(self._shard_count, "shard")
            .groupBy("shard")
            .agg(F.sort_array(F.collect_list(record)).alias("texts")),
            "training-shards",
        )
        self._context = texts.sparkSession.sparkContext
        self._counts = self._count_words()
        self._shared_counts = self._context.broadcast(self._counts)

    def train(self, held_out_fold: int | None = None) -> ModelParameters:
        """Train on all texts outside ``held_out_fold``.

        If either class is missing, the model predicts only the base rate.
        """
        negative, positive = self._class_weights
        parameters = ModelParameters.initial(
            (positive + 0.1) / (negative + positive + 1)
        )
        if negative and positive:
            for round_index in range(_WAVES):
                self._mix(parameters, round_index, held_out_fold)
        else:
            parameters.network.output[:] = 0
        return parameters

    def classifier(self, parameters: ModelParameters) -> TextCnn:
        """Build a classifier from trained ``parameters`` and the word counts of all texts."""
        ratios = self._counts.ratios(*self._counts.texts_with)
        return TextCnn(ratios, parameters.learned, parameters.network)

    def unbiased_scores(self, fold_parameters: Sequence[ModelParameters]) -> DataFrame:
        """Return the ``key``, ``label``, ``weight`` and out-of-fold ``score`` of every text.

        Each text is scored with the parameters trained without its fold, and with its own label
        excluded from the word counts.
        """
        counts_bc = self._shared_counts
        parameters_bc = self._context.broadcast(fold_parameters)

        def score_shard(row: pa.RecordBatch) -> Columns:
            shard = _Shard.of(row)
            scores = np.zeros(len(shard.keys))
            for fold, parameters in enumerate(parameters_bc.value):
                text_indices = np.flatnonzero(shard.folds == fold)
                network = parameters.network
                for start in range(0, len(text_indices), _BATCH_TEXTS):
                    batch = text_indices[start : start + _BATCH_TEXTS]
                    inputs = shard.embedded(batch, counts_bc.value, parameters.learned)
                    scores[batch] = network.probability(network.pool(*inputs)[0])
            return [shard.keys, shard.labels, shard.weights, scores]

        schema = "key long, label int, weight double, score double"
        return map_slices(self._shards, score_shard, schema, slice_bytes=1)

    def _count_words(self) -> _WordCounts:
        schema = "bucket int, negative double, positive double"
        bucket_totals = (
            map_slices(
                self._shards, lambda row: _Shard.of(row).counts(), schema, slice_bytes=1
            )
            .groupBy("bucket")
            .agg(F.sum("negative").cast("float"), F.sum("positive").cast("float"))
        )
        buckets, *label_totals = (
            column.to_numpy() for column in bucket_totals.toArrow().columns
        )
        doc_freqs = np.zeros((2, WORD_BUCKETS), np.float32)
        doc_freqs[:, buckets] = label_totals
        positive_rate = (self._class_weights[1] + 1) / (self._class_weights.sum() + 2)
        return _WordCounts(doc_freqs, float(positive_rate))

    def _mix(
        self, parameters: ModelParameters, round_index: int, held_out_fold: int | None
    ) -> None:
        """Run one training round and add the mean shard delta to ``parameters`` in place.

        Shards are reused across rounds when there are fewer shards than rounds.
        """
        counts_bc = self._shared_counts
        parameters_bc = self._context.broadcast(parameters)

        def compute_deltas(row: pa.RecordBatch) -> Columns:
            shard = _Shard.of(row)
            initial = parameters_bc.value
            updated = ModelParameters(initial.table.copy(), initial.shapes)
            text_indices = np.flatnonzero(shard.folds != held_out_fold)
            if len(text_indices):
                _run_gradient_steps(
                    updated, shard, text_indices, counts_bc.value, round_index
                )
            rows = np.flatnonzero((updated.table != initial.table).any(axis=1))
            delta = (updated.table[rows] - initial.table[rows]).astype(np.float64)
            return [rows, *(np.round(delta / _GRAIN) * _GRAIN).T]

        num_groups = min(_WAVES, self._shard_count)
        shards = self._shards.where(
            F.col("shard") % num_groups == round_index % num_groups
        )
        delta_cols = [f"change_{n}" for n in range(DIMENSIONS)]
        schema = ", ".join(["row long", *(f"{name} double" for name in delta_cols)])
        delta_sums = (
            map_slices(shards, compute_deltas, schema, slice_bytes=1)
            .groupBy("row")
            .agg(F.count("*"), *(F.sum(name).cast("float") for name in delta_cols))
        )
        rows, shard_counts, *totals = (
            column.to_numpy() for column in delta_sums.toArrow().columns
        )
        parameters_bc.destroy()
        parameters.table[rows] += np.column_stack(totals) / shard_counts.max(initial=1)


@dataclass(frozen=True)
class ModelParameters:
    """All trainable parameters in one table: the learned embeddings, then the network weights."""

    table: np.ndarray
    shapes: list[tuple[int, ...]]

    @classmethod
    def initial(cls, positive_rate: float) -> ModelParameters:
        """Create zeroed embeddings and a network initialized to the base rate."""
        tensors = Network.initial(np.random.default_rng(0), positive_rate).parameters
        flat = np.concatenate([tensor.ravel() for tensor in tensors])
        flat = np.pad(flat, (LEARNED_ROWS * DIMENSIONS, -len(flat) % DIMENSIONS))
        return cls(flat.reshape(-1, DIMENSIONS), [tensor.shape for tensor in tensors])

    @property
    def learned(self) -> np.ndarray:
        """The learned part of the embeddings, as a view of the table."""
        return self.table[:LEARNED_ROWS]

    @property
    def network(self) -> Network:
        """The layers after the embedding layer, as views of the table."""
        tensors = RaggedArray(
            self.table[LEARNED_ROWS:].ravel(),
            lengths_to_offsets([*map(math.prod, self.shapes)]),
        )
        return Network(
            *(tensors[n].reshape(shape) for n, shape in enumerate(self.shapes))
        )


@dataclass(frozen=True)
class _WordCounts:
    """Weighted document frequencies by label and word bucket, and the weighted positive rate."""

    texts_with: np.ndarray
    share: float

    def ratios(self, negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        smoothed_positive = positive / self.share + _PRIOR_TEXTS
        return np.log(smoothed_positive / (negative / (1 - self.share) + _PRIOR_TEXTS))


@dataclass(frozen=True)
class _Shard:
    """A group of training texts that a task processes as one unit."""

    keys: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray
    words: RaggedArray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> _Shard:
        *numeric_cols, words_col = row["texts"].flatten().flatten()
        packed = RaggedArray.from_bytes(words_col)
        buckets = packed.values.view(np.int32)
        words = RaggedArray(buckets, packed.bounds // buckets.itemsize)
        return cls(*(column.to_numpy() for column in numeric_cols), words)

    def counts(self) -> Columns:
        """Return the shard's distinct buckets and their weighted document frequencies by label."""
        ids, buckets = pd.factorize(self.words.values, size_hint=2**16)
        words = self.words.holding(ids)
        doc_freqs = np.zeros((2, len(buckets)))
        for i, label in enumerate(self.labels):
            doc_freqs[label, words[i]] += self.weights[i]
        return [buckets, *doc_freqs]

    def embedded(
        self,
        text_indices: np.ndarray,
        counts: _WordCounts,
        learned_embeddings: np.ndarray,
    ) -> tuple[np.ndarray, RaggedArray]:
        """Embed each word of the selected texts using leave-one-out word counts.

        A full count of 1 is subtracted even for a down-weighted text, because its near duplicates
        contributed the remaining weight.
        """
        words = self.words.take(text_indices)
        labels = np.repeat(self.labels[text_indices], words.lengths)
        leave_one_out_counts = np.maximum(
            counts.texts_with[:, words.values] - [1 - labels, labels], 0
        )
        table = embed(
            words.values, counts.ratios(*leave_one_out_counts), learned_embeddings
        )
        return table, pad_sequences(words.holding(np.arange(1, len(table))))


def _run_gradient_steps(
    parameters: ModelParameters,
    shard: _Shard,
    text_indices: np.ndarray,
    counts: _WordCounts,
    round_index: int,
) -> None:
    """Run one round of Adam steps in place, covering every selected text at least once."""
    network = parameters.network
    rng = np.random.default_rng(round_index)
    num_steps = max(_LEAST_STEPS // _WAVES, math.ceil(len(text_indices) / _BATCH_TEXTS))
    num_epochs = math.ceil(num_steps * _BATCH_TEXTS / len(text_indices))
    order = np.concatenate([rng.permutation(text_indices) for _ in range(num_epochs)])
    moments = [np.zeros((2, *tensor.shape)) for tensor in network.parameters]
    weights = shard.weights / shard.weights[text_indices].mean() / _BATCH_TEXTS
    for step, batch in enumerate(np.resize(order, (num_steps, _BATCH_TEXTS))):
        gradients, rows, row_gradients = network.gradients(
            *shard.embedded(batch, counts, parameters.learned),
            shard.labels[batch],
            weights[batch],
        )
        lr_scale = 1 - (round_index + step / num_steps) / _WAVES
        for tensor, gradient, moment in zip(
            network.parameters, gradients, moments, strict=True
        ):
            gradient = gradient + _WEIGHT_DECAY * tensor
            tensor -= lr_scale * _LEARNING_RATE * _adam_step(moment, gradient, step + 1)
        embedding_rows = (
            shard.words.take(batch).values[rows[rows > 0] - 1] % LEARNED_ROWS
        )
        np.subtract.at(
            parameters.learned,
            embedding_rows,
            lr_scale * _EMBEDDING_RATE * row_gradients[rows > 0],
        )


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    )
