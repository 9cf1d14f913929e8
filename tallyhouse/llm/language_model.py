"""Text scoring with a corpus-wide trigram model, stored as sharded Elias-Fano tries.

No training n-grams are pruned. The number of shards grows with the corpus, so no process ever
holds the full model. Fitting and scoring each shuffle the tokens once, sharded by their last two
words and packed into about six bytes each. A model's folder contains::

    vocabulary/          Parquet: every word with its count and id
    tries/<shard>.trie   written and read by the tasks through pyarrow's file systems
    model.json           the settings; written last to mark the model as complete
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.config import ConfigError
from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    pack_varints,
    find_run_offsets,
    unpack_varints,
)
from tallyhouse.llm.staging import store
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_slices,
    get_shuffle_partitions,
)
from tallyhouse.llm.trigram_trie import Smoothing, TrigramTrie
from tallyhouse.llm.vocabulary import (
    UNKNOWN_WORD_ID,
    Vocabulary,
    WordCounts,
    resolve_word_ids,
)
from tallyhouse.sources import files

SHARD_TOKENS = 1_000_000
# Any bigram beyond this limit has under a millionth of the tokens and stays in one shard.
MAX_SPLIT_PAIRS = 2**20

_BLOCK_SCHEMA = "shard int, grams binary"
# Encoded tokens take under two bytes each, so token slices use a lower byte limit than text.
_TOKEN_SLICE_BYTES = SLICE_BYTES // 4


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning of trigrams into shards by their last two words.

    A hot bigram, too frequent for one shard, is salted with the trigram's first word to spread it
    over consecutive shards. ``split_pairs`` has one (v, w, count) row per hot bigram, and at most
    twice as many rows as there are shards.
    """

    shards: int
    piece_tokens: int
    split_pairs: np.ndarray

    def shard_of(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram."""
        shard_key = _pair_hash(v, w)
        split_idx = self._split_index.get_indexer(shard_key)
        hot_rows = np.flatnonzero(split_idx >= 0)
        shard_key[hot_rows] += u[hot_rows] % self._pieces[split_idx[hot_rows]]
        return shard_key % self.shards

    def split_pairs_in(self, shard: int) -> np.ndarray:
        """Return the salted bigrams that are partly stored in ``shard``."""
        salt = (shard - self._split_index.to_numpy()) % self.shards
        return self.split_pairs[salt < self._pieces]

    @cached_property
    def _split_index(self) -> pd.Index:
        return pd.Index(_pair_hash(self.split_pairs[:, 0], self.split_pairs[:, 1]))

    @cached_property
    def _pieces(self) -> np.ndarray:
        return -(-self.split_pairs[:, 2] // self.piece_tokens)


@dataclass(frozen=True)
class TrigramModel:
    """A fitted trigram model stored in ``folder``."""

    folder: str
    vocabulary: Vocabulary
    smoothing: Smoothing
    layout: ShardLayout

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        vocabulary: Vocabulary,
        folder: str,
        strength: float = 10.0,
        growth: float = 0.7,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TrigramModel:
        """Fit a model on the ``encoded`` texts that `build_vocabulary` counted in ``folder``.

        Duplicate texts count each time. Scores do not depend on ``shard_tokens``, which only
        bounds the work per task. A model fitted on empty input gives every text probability one.
        """
        if strength <= 0 or not 0 <= growth <= 1:
            raise ConfigError(
                "the prior needs a positive strength and a growth from 0 to 1"
            )
        spark = encoded.sparkSession
        layout = _plan_shard_layout(encoded, vocabulary.counts, shard_tokens)
        smoothing = Smoothing(vocabulary.counts, strength, growth)
        model = cls(folder, vocabulary, smoothing, layout)
        model._write_tries(encoded)
        settings = {
            "strength": strength,
            "growth": growth,
            "shards": layout.shards,
            "piece_tokens": layout.piece_tokens,
            "split_pairs": layout.split_pairs.tolist(),
        }
        files.publish_text(spark, folder, "model.json", json.dumps(settings))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load a fitted model from ``folder``."""
        settings = json.loads(files.read_text(spark, f"{folder}/model.json"))
        vocabulary = Vocabulary(spark.read.parquet(f"{folder}/vocabulary"))
        split_pairs = np.array(settings["split_pairs"], np.int64).reshape(-1, 3)
        return cls(
            folder,
            vocabulary,
            Smoothing(vocabulary.counts, settings["strength"], settings["growth"]),
            ShardLayout(settings["shards"], settings["piece_tokens"], split_pairs),
        )

    def score(self, encoded: DataFrame) -> DataFrame:
        """Score texts that were ``encoded`` with this model's vocabulary.

        The passthrough columns are followed by ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (the unigram log10 probability) and ``score`` (the trigram
        log10 probability). Texts are not truncated, and a null or empty text is scored as just its
        end token. Duplicate rows and null ids are preserved, and empty input returns no rows.
        """
        return (
            self._unigram_scores(encoded)
            .join(self._costs(encoded), "row")
            .withColumn("score", -F.col("cost") * self.smoothing.step)
            .drop("row", "cost")
        )

    def _write_tries(self, encoded: DataFrame) -> None:
        spark = encoded.sparkSession
        folder = files.to_pyarrow_uri(spark, self.folder)
        params_bc = spark.sparkContext.broadcast((self.smoothing, self.layout))

        def count_trigrams(batch: pa.RecordBatch) -> Columns:
            smoothing, layout = params_bc.value
            u, v, w = _extract_trigrams(
                resolve_word_ids(batch["tokens"]), smoothing.counts.end_id
            )
            order = np.argsort(_pair_hash(u, _pair_hash(v, w)))
            run_offsets = find_run_offsets(u[order], v[order], w[order])
            u, v, w = (words[order[run_offsets[:-1]]] for words in (u, v, w))
            shards, trigrams = _group_by_shard(
                layout.shard_of(u, v, w), [u, v, w, np.diff(run_offsets)]
            )
            return shards, _pack_blocks(trigrams)

        def write_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
            smoothing, layout = params_bc.value
            for start, end in pairwise(bounds):
                shard = batch["shard"][start].as_py()
                trigram_counts = _unpack_blocks(batch["grams"][start:end], 4).values
                trie = TrigramTrie.build(
                    trigram_counts, layout.split_pairs_in(shard), smoothing
                )
                trie.save(_trie_path(folder, shard))
            return [batch["shard"].take(bounds[:-1])]

        files.make_folder(spark, f"{self.folder}/tries")
        count_blocks = map_slices(
            encoded.select("tokens"), count_trigrams, _BLOCK_SCHEMA, _TOKEN_SLICE_BYTES
        )
        empty_blocks = spark.range(self.layout.shards).select(
            F.col("id").cast("int"), F.lit(b"")
        )
        blocks = count_blocks.union(empty_blocks)
        store(
            map_groups(
                blocks, ["shard"], write_shards, "shard int", [], self.layout.shards
            ),
            "tries",
        )

    def _costs(self, encoded: DataFrame) -> DataFrame:
        """Shuffle each token to its shard, look up its cost, and sum the costs by ``row``.

        Lookup requests and responses are both shuffled as one packed block per shard and
        ``asker``, the id of the input slice they came from.
        """
        folder = files.to_pyarrow_uri(encoded.sparkSession, self.folder)
        params_bc = encoded.sparkSession.sparkContext.broadcast(
            (self.smoothing, self.layout)
        )
        trie_cache = {}

        def build_requests(batch: pa.RecordBatch) -> Columns:
            smoothing, layout = params_bc.value
            batch = batch.sort_by("row")
            word_ids = resolve_word_ids(batch["tokens"])
            u, v, w = _extract_trigrams(word_ids, smoothing.counts.end_id)
            row_ids = np.repeat(batch["row"].to_numpy(), word_ids.lengths)
            shards, trigrams = _group_by_shard(
                layout.shard_of(u, v, w), [u, v, w, row_ids]
            )
            trigrams.values[:, 3] = _delta_encode(
                trigrams.holding(trigrams.values[:, 3])
            )
            return shards, _pack_blocks(trigrams), np.full(len(shards), row_ids[0])

        def look_up_costs(batch: pa.RecordBatch) -> Columns:
            trigrams = _unpack_blocks(batch["grams"], 4)
            shards = batch["shard"].to_numpy()
            costs = []
            for start, end in pairwise(find_run_offsets(shards)):
                if shards[start] not in trie_cache:
                    trie_cache.clear()
                    trie_cache[shards[start]] = TrigramTrie.open(
                        _trie_path(folder, shards[start])
                    )
                u, v, w, _ = trigrams.values[
                    trigrams.bounds[start] : trigrams.bounds[end]
                ].T
                costs.append(
                    trie_cache[shards[start]].costs(u, v, w, params_bc.value[0])
                )
            row_deltas = trigrams.holding(trigrams.values[:, 3])
            row_costs = RaggedArray(
                np.concatenate(costs),
                find_run_offsets(_delta_decode(row_deltas), row_deltas.owners),
            )
            sums = np.column_stack(
                [row_deltas.values[row_costs.bounds[:-1]], row_costs.sums(np.int64)]
            )
            sums[:, 1] = _zigzag_encode(sums[:, 1])
            return batch["asker"], _pack_blocks(
                RaggedArray(sums, np.searchsorted(row_costs.bounds, trigrams.bounds))
            )

        rows = encoded.select("row", "tokens")
        requests = map_slices(
            rows, build_requests, f"{_BLOCK_SCHEMA}, asker long", _TOKEN_SLICE_BYTES
        )
        # Rebalancing spreads the requests for a hot shard across several tasks.
        sorted_requests = requests.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        responses = map_slices(
            sorted_requests,
            look_up_costs,
            "asker long, sums binary",
            _TOKEN_SLICE_BYTES,
        )
        return store(
            map_groups(responses, ["asker"], _sum_shard_costs, "row long, cost long"),
            "costs",
        )

    def _unigram_scores(self, encoded: DataFrame) -> DataFrame:
        counts_bc = encoded.sparkSession.sparkContext.broadcast(self.smoothing.counts)

        def score_slice(batch: pa.RecordBatch) -> Columns:
            word_ids = resolve_word_ids(batch["tokens"])
            counts = counts_bc.value.of(word_ids.values)
            return [
                *batch.drop_columns("tokens").columns,
                word_ids.lengths,
                word_ids.holding(counts > 0).sums(np.int64),
                np.full(len(word_ids), counts_bc.value.tokens),
                word_ids.holding(np.log10(counts_bc.value.probability(counts))).sums(),
            ]

        score_ddl = "n_tokens long, n_known long, train_tokens long, base_score double"
        schema = StructType(
            [*encoded.drop("tokens").schema, *StructType.fromDDL(score_ddl)]
        )
        return map_slices(encoded, score_slice, schema, _TOKEN_SLICE_BYTES)


def build_vocabulary(docs: DataFrame, folder: str) -> Vocabulary:
    """Build the vocabulary in a new model ``folder`` by counting words in the training ``docs``."""
    return Vocabulary.count(docs, f"{folder}/vocabulary")


def _plan_shard_layout(
    encoded: DataFrame, counts: WordCounts, shard_tokens: int
) -> ShardLayout:
    """Choose the number of shards, and count the hot bigrams that would fill over half a shard."""
    spark = encoded.sparkSession
    num_shards = max(
        get_shuffle_partitions(spark), math.ceil(counts.tokens / shard_tokens)
    )
    split_threshold = counts.tokens // (2 * num_shards) + 1
    # A bigram can only exceed the threshold if both of its words do.
    first_rare_id = counts.first_ids[1:][counts.counts[1:] <= split_threshold].min(
        initial=counts.words + 1
    )
    end_id = counts.end_id

    def count_bigrams(batch: pa.RecordBatch) -> Columns:
        _, v, w = _extract_trigrams(resolve_word_ids(batch["tokens"]), end_id)
        is_frequent = np.maximum(v, w) < first_rare_id
        bigrams, bigram_counts = np.unique(
            v[is_frequent] * first_rare_id + w[is_frequent], return_counts=True
        )
        return [*np.divmod(bigrams, first_rare_id), bigram_counts]

    tokens = encoded.select("tokens")
    hot_bigrams = (
        map_slices(tokens, count_bigrams, "v long, w long, n long", _TOKEN_SLICE_BYTES)
        .groupBy("v", "w")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > split_threshold)
        .orderBy(F.desc("n"), "v", "w")
        .take(min(2 * num_shards, MAX_SPLIT_PAIRS))
    )
    return ShardLayout(
        num_shards, split_threshold, np.array(hot_bigrams, np.int64).reshape(-1, 3)
    )


def _sum_shard_costs(answers: pa.RecordBatch, bounds: np.ndarray) -> Columns:
    sums = _unpack_blocks(answers["sums"], 2)
    codes, row_ids = pd.factorize(
        _delta_decode(sums.holding(sums.values[:, 0])), size_hint=2**12
    )
    return row_ids, np.bincount(codes, _zigzag_decode(sums.values[:, 1])).astype(
        np.int64
    )


def _extract_trigrams(
    word_ids: RaggedArray, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigram (u, v, w) ending at each token w. The initial context is (unknown, end)."""
    starts = word_ids.bounds[:-1]
    v = np.roll(word_ids.values, 1)
    v[starts] = end_id
    u = np.roll(v, 1)
    u[starts] = UNKNOWN_WORD_ID
    return u, v, word_ids.values


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        mix64(first.view(np.uint64) * GOLDEN_GAMMA + second.view(np.uint64)) >> 2
    ).view(np.int64)


def _group_by_shard(
    shard_ids: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct shard ids and the rows of ``columns`` for each, preserving row order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    bounds = find_run_offsets(shard_ids[order])
    rows = np.column_stack([column[order] for column in columns])
    return shard_ids[order[bounds[:-1]]].astype(np.int32), RaggedArray(rows, bounds)


def _pack_blocks(blocks: RaggedArray) -> pa.Array:
    return pack_varints(
        RaggedArray(blocks.values.ravel(), blocks.bounds * blocks.values.shape[1])
    )


def _unpack_blocks(blocks: pa.Array, num_columns: int) -> RaggedArray:
    decoded = unpack_varints(blocks)
    return RaggedArray(
        decoded.values.reshape(-1, num_columns), decoded.bounds // num_columns
    )


def _zigzag_encode(signed: np.ndarray) -> np.ndarray:
    """Zigzag-encode integers. A shard's partial cost can be negative, but varints are unsigned."""
    return signed << 1 ^ signed >> 63


def _zigzag_decode(encoded: np.ndarray) -> np.ndarray:
    return encoded >> 1 ^ -(encoded & 1)


def _delta_encode(ascending: RaggedArray) -> np.ndarray:
    deltas = np.diff(ascending.values, prepend=0)
    deltas[ascending.bounds[:-1]] = ascending.values[ascending.bounds[:-1]]
    return deltas


def _delta_decode(deltas: RaggedArray) -> np.ndarray:
    sums = np.cumsum(deltas.values)
    return sums - np.repeat((sums - deltas.values)[deltas.bounds[:-1]], deltas.lengths)


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard}.trie"
