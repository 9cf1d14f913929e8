"""Build a vocabulary with ids in descending frequency order, and encode texts as word ids.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each word is
identified by a 64-bit hash. The vocabulary is a table of any size. Only its head is broadcast: up
to `HEAD_WORDS` words that occur more than once. All other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    get_list_offsets,
    pack_varints,
    unpack_varints,
)
from tallyhouse.llm.staging import (
    eager_shuffle_cleanup,
    with_row_id,
    store,
    stored_briefly,
)
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_slices,
    map_texts,
    valid_utf8_text,
)
from tallyhouse.llm.words import hash_whitespace_tokens
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_row_number

HEAD_WORDS = 2**20
UNKNOWN_WORD_ID = 0

_END_HASH = 0


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded counts by word id.

    Ids are in descending frequency order, so only the first id of each count is stored. A corpus
    of N tokens has fewer than sqrt(2N) distinct counts.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    end_id: int

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each word id, or zero for `UNKNOWN_WORD_ID`."""
        counts = self._head.take(word_ids, mode="clip")
        tail_idx = np.flatnonzero(word_ids >= len(self._head))
        counts[tail_idx] = self._search(word_ids[tail_idx])
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for ``counts`` with add-one-half smoothing."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def _search(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, word_ids, "right") - 1]

    @cached_property
    def _head(self) -> np.ndarray:
        return self._search(np.arange(min(self.words + 1, HEAD_WORDS)))


@dataclass(frozen=True)
class Vocabulary:
    """A materialized ``table`` of ``word`` hash, ``count`` and 1-based ``word_id``."""

    table: DataFrame

    @classmethod
    def count(cls, docs: DataFrame, path: str) -> Vocabulary:
        """Count all tokens in ``text`` and write the vocabulary to a new directory at ``path``."""
        spark = docs.sparkSession
        texts = docs.select(valid_utf8_text())
        partial = map_slices(
            texts, _count_slice_tokens, "word long, count long", 2 * SLICE_BYTES
        )
        totals = partial.groupBy("word").agg((-F.sum("count")).alias("rarity"))
        with stored_briefly(
            totals, "word-counts"
        ) as word_counts, eager_shuffle_cleanup(spark):
            ranked = with_row_number(word_counts, "word_id", ["rarity", "word"])
            ranked.select(
                "word", F.abs("rarity").alias("count"), "word_id"
            ).write.parquet(path)
        return cls(spark.read.parquet(path))

    @cached_property
    def counts(self) -> WordCounts:
        """The counts by word id."""
        histogram = (
            self.table.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        counts, num_words = (column.to_numpy() for column in histogram.columns)
        end_id = (
            self.table.where(F.col("word") == _END_HASH)
            .agg(F.max("word_id"))
            .first()[0]
        )
        return WordCounts(
            first_ids=np.r_[UNKNOWN_WORD_ID, np.cumsum(num_words) - num_words + 1],
            counts=np.r_[0, counts],
            tokens=int(counts @ num_words),
            words=int(num_words.sum()),
            end_id=end_id or UNKNOWN_WORD_ID,
        )

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[Column | str],
        head_words: int = HEAD_WORDS,
    ) -> DataFrame:
        """Materialize ``keep``, a unique ``row`` id and encoded ``tokens`` for `resolve_word_ids`."""
        in_head = (F.col("word_id") <= head_words) & (F.col("count") > 1)
        head_vocab = self.table.where(in_head).select("word", "word_id")
        head_hashes = head_vocab.toArrow().sort_by("word_id")["word"].to_numpy()
        head_index_bc = docs.sparkSession.sparkContext.broadcast(pd.Index(head_hashes))

        def encode_head(texts: pa.Array) -> Columns:
            tokens = _hash_tokens(texts)
            ids = head_index_bc.value.get_indexer(tokens.values) + 1
            return (
                pack_varints(tokens.holding(ids)),
                tokens.where(ids == UNKNOWN_WORD_ID).to_lists(),
            )

        head_encoded = map_texts(
            docs, encode_head, "head_ids binary, rare_words array<long>", keep
        )
        with stored_briefly(with_row_id(head_encoded), "drafts") as staged:
            rare_words = staged.select(
                "row", F.posexplode("rare_words").alias("gap", "word")
            )
            tail_vocab = self.table.where(~in_head).select("word", "word_id")
            tail_matches = (
                lookup_join(rare_words, tail_vocab, "word", row_id="row")
                .groupBy("row")
                .agg(F.collect_list(F.struct("gap", "word_id")).alias("fillings"))
            )
            encoded = staged.join(
                tail_matches.hint("shuffle_hash"), "row", "left"
            ).select(
                *staged.columns[: len(keep)],
                "row",
                F.struct("head_ids", "fillings").alias("tokens"),
            )
            return store(encoded, "encoded")


def resolve_word_ids(tokens: pa.StructArray) -> RaggedArray:
    """Unpack the head word ids of encoded texts and fill in the ids of rare words."""
    ids = unpack_varints(tokens.field("head_ids"))
    gap_positions = ids.holding(np.arange(len(ids.values))).where(
        ids.values == UNKNOWN_WORD_ID
    )
    tail_matches = tokens.field("fillings")
    gap_idx, word_id = (field.to_numpy() for field in tail_matches.flatten().flatten())
    gap_offsets = np.repeat(
        gap_positions.bounds[:-1], np.diff(get_list_offsets(tail_matches))
    )
    ids.values[gap_positions.values[gap_offsets + gap_idx]] = word_id
    return ids


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    words = hash_whitespace_tokens(texts, pc.ascii_lower)
    with_end_tokens = np.insert(
        words.values.view(np.int64), words.bounds[1:], _END_HASH
    )
    return RaggedArray.from_lengths(with_end_tokens, words.lengths + 1)


def _count_slice_tokens(batch: pa.RecordBatch) -> Columns:
    return np.unique(_hash_tokens(batch["text"]).values, return_counts=True)
