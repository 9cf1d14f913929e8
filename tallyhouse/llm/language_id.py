"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts, up to ``order`` long, seen in its training texts.
A byte is encoded in the longest context in which it was seen, after an escape from each longer one.
Escapes follow method C (Moffat, 1990), and bytes that a longer context has ruled out are
excluded. The statistics are not updated during scoring. The predicted language is the one that
encodes a text's lower-cased UTF-8 in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import ConfigError
from tallyhouse.llm.arrays import RaggedArray, find_run_offsets
from tallyhouse.llm.staging import bounded_sample
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_slices,
    map_texts,
    valid_utf8_text,
)

UNDETERMINED = "und"
SAMPLE_BYTES = 4 * 1024 * 1024
TOTAL_SAMPLE_BYTES = 64 * 1024 * 1024
MAX_ORDER = 6

# An n-gram packs a context and the next byte into one integer, with the last byte least
# significant. Texts are left-padded with this start byte, which never occurs in UTF-8.
_START = 0xFF


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths, in bits, of the observed bytes and escapes for contexts of one length."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language, ordered from the empty context to the longest."""

    depths: list[_ContextLevel]

    @classmethod
    def from_counts(
        cls, max_order_ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build the tree from the counts of the n-grams with a context of ``order`` bytes.

        The bytes seen in a context are a subset of those seen in the next shorter one, so the
        bits saved by excluding them can be precomputed and subtracted from the escape cost.
        """
        levels = []
        parent_counts = None
        parent_totals = None
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _ngram_suffix(max_order_ngrams, length + 1), return_inverse=True
            )
            byte_counts = RaggedArray(
                np.bincount(inverse, counts), find_run_offsets(ngrams >> 8)
            )
            starts = byte_counts.bounds[:-1]
            totals = byte_counts.sums() + byte_counts.lengths
            escape_prob = byte_counts.lengths / totals
            if length == 0:
                escape_prob /= 256 - byte_counts.lengths
            else:
                parent_idx = levels[-1].grams.get_indexer(_ngram_suffix(ngrams, length))
                excluded = byte_counts.holding(parent_counts[parent_idx]).sums()
                escape_prob /= 1 - excluded / parent_totals[parent_idx[starts]]
            parent_counts = byte_counts.values
            parent_totals = np.repeat(totals, byte_counts.lengths)
            ngram_bits = np.log2(parent_totals / byte_counts.values)
            contexts = pd.Index(ngrams[starts] >> 8)
            levels.append(
                _ContextLevel(
                    pd.Index(ngrams), ngram_bits, contexts, -np.log2(escape_prob)
                )
            )
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.flatnonzero(_ngram_suffix(ngrams, 1) != _START)
        for length, level in reversed(list(enumerate(self.depths))):
            suffixes = _ngram_suffix(ngrams[pending], length + 1)
            idx = level.grams.get_indexer(suffixes)
            bits[pending[idx >= 0]] += level.gram_bits[idx[idx >= 0]]
            pending = pending[idx < 0]
            context_idx = level.contexts.get_indexer(suffixes[idx < 0] >> 8)
            bits[pending[context_idx >= 0]] += level.escape_bits[
                context_idx[context_idx >= 0]
            ]
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one context tree per training language."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_bytes: int = SAMPLE_BYTES,
        total_sample_bytes: int = TOTAL_SAMPLE_BYTES,
    ) -> LanguageIdentifier:
        """Fit the model on the rows that have both ``text`` and ``lang``.

        For each language, distinct whole texts are sampled by hash up to ``sample_bytes``, or an
        equal share of ``total_sample_bytes`` if that is less. This bounds the model size and
        avoids a bias toward languages with more data.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ConfigError(f"the order must be from 0 to {MAX_ORDER}")
        labelled = docs.select("lang", "text").dropna().where(F.col("text") != "")
        num_languages = docs.agg(F.count_distinct("lang")).first()[0]
        bytes_per_lang = min(sample_bytes, total_sample_bytes // max(num_languages, 1))
        sample = bounded_sample(
            labelled, "text", "lang", bytes_per_lang, F.octet_length("text")
        )

        def count_ngrams(batch: pa.RecordBatch) -> Columns:
            parts = []
            for lang in batch["lang"].unique():
                for chunk in _iter_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unpadded = chunk.values[_ngram_suffix(chunk.values, 1) != _START]
                    ngrams, counts = np.unique(unpadded, return_counts=True)
                    parts.append(
                        [
                            pa.repeat(lang, len(ngrams)),
                            pa.array(ngrams),
                            pa.array(counts),
                        ]
                    )
            return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]

        texts = sample.select("lang", valid_utf8_text())
        ngram_counts = (
            map_slices(texts, count_ngrams, "lang string, gram long, count long")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas()
        )
        trees = {
            lang: ContextTree.from_counts(
                group["gram"].to_numpy(), group["count"].to_numpy(), order
            )
            for lang, group in ngram_counts.groupby("lang")
        }
        return cls(trees, order)

    def identify(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``lang_pred``, its posterior ``score`` and ``bits_per_byte``.

        Prediction uses only ``text``, without truncation. A text that is null or has no letters,
        or any text if the model is empty, is `UNDETERMINED` with score 0 and null bits. Ties go
        to the language that sorts first. Duplicate rows and null ids are preserved, and empty
        input returns no rows.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, bits_per_byte double"
        return map_texts(
            docs, lambda texts: model_bc.value._predict(texts), schema, keep
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length, in bits, of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in _iter_byte_ngrams(texts, self.order):
            codes, unique_ngrams = pd.factorize(chunk.values, size_hint=2**16)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += chunk.holding(
                    tree.bits(unique_ngrams).take(codes)
                ).sums()
        return bits

    def _predict(self, texts: pa.Array) -> Columns:
        count = len(texts)
        if not self.trees:
            return (
                pa.repeat(UNDETERMINED, count),
                np.zeros(count),
                pa.nulls(count, pa.float64()),
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        byte_lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        return (
            pc.if_else(
                has_letter, pc.take(list(self.trees), bits.argmin(axis=1)), UNDETERMINED
            ),
            pc.if_else(has_letter, posterior, 0.0),
            pc.if_else(has_letter, min_bits / byte_lengths, None),
        )


def _iter_byte_ngrams(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield the n-gram at every byte of each text, including padding, in chunks of bounded size."""
    binary_type = pa.large_binary()
    lowered = pc.utf8_lower(texts.fill_null("")).cast(binary_type)
    padding = pa.scalar(bytes([_START]) * 8, binary_type)
    separator = pa.scalar(b"", binary_type)
    padded = RaggedArray.from_bytes(
        pc.binary_join_element_wise(padding, lowered, separator)
    )
    windows = np.ndarray(len(padded.values) - 7, ">i8", padded.values, strides=(1,))
    for start in range(0, len(windows), SLICE_BYTES):
        ngrams = _ngram_suffix(windows[start : start + SLICE_BYTES], order + 1)
        yield RaggedArray(ngrams, np.clip(padded.bounds - start, 0, len(ngrams)))


def _ngram_suffix(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (1 << 8 * count) - 1
