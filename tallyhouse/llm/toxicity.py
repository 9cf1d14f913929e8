"""Toxicity scoring with a convolutional classifier and per-language thresholds.

A score depends only on the document's text. Its ``lang`` just selects the threshold at which the
document is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RaggedArray, mix64
from tallyhouse.llm.cnn_training import CnnTrainer
from tallyhouse.llm.probminhash import hash_shingles
from tallyhouse.llm.staging import hint_build_side, document_key, store, stored_briefly
from tallyhouse.llm.tasks import Columns, map_texts, limit_arrow_batch_size
from tallyhouse.llm.text_cnn import WORD_BUCKETS, TextCnn
from tallyhouse.llm.words import hash_alphanumeric_tokens
from tallyhouse.session import run_concurrently

DEFAULT_THRESHOLD = 0.3

_CALIBRATION_FOLDS = 3
_MIN_CALIBRATION_LABELS = 10
_THRESHOLD_GRID = np.arange(1, 20) / 20
_NUM_MINHASHES = 4
_ID_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with calibrated thresholds for the languages that had enough labels."""

    classifier: TextCnn
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on all ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Every labelled text is used, untruncated, for word counts, gradient updates and calibration
        of its language's threshold by cross-validated F1. Duplicates and near duplicates share the
        weight of one text. A document with conflicting labels is treated as toxic. If either class
        is missing, every text scores the base rate.
        """
        with limit_arrow_batch_size(docs.sparkSession):
            with stored_briefly(
                _tokenize_labelled_docs(docs, labels), "labelled"
            ) as labelled:
                trainer = CnnTrainer(
                    _downweight_near_duplicates(labelled), _CALIBRATION_FOLDS
                )
                langs = store(
                    labelled.select("key", "label", "lang").distinct(), "languages"
                )
            holdouts = [None, *range(_CALIBRATION_FOLDS)]
            full_model, *fold_models = run_concurrently(
                docs.sparkSession, trainer.train, holdouts
            )
            scored = trainer.unbiased_scores(fold_models)
            histogram = _score_histogram(
                scored.join(langs.hint("shuffle_hash"), ["key", "label"])
            )
        return cls(trainer.classifier(full_model), calibrate_thresholds(histogram))

    def score(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep``, a ``score`` in [0, 1], the language's ``threshold`` and ``rejected``.

        Texts are never truncated, and null texts or texts without words score 0. A null or
        uncalibrated ``lang`` uses `DEFAULT_THRESHOLD`, and a score equal to the threshold is
        rejected. Duplicate rows and rows with null ids are preserved, columns not in ``keep`` are
        dropped, and empty input produces empty output.
        """
        classifier_bc = docs.sparkSession.sparkContext.broadcast(self.classifier)
        by_lang = (
            F.when(F.col("lang") == lang, value)
            for lang, value in self.thresholds.items()
        )
        threshold = F.coalesce(*by_lang, F.lit(DEFAULT_THRESHOLD)).alias("threshold")

        def score_texts(texts: pa.Array) -> Columns:
            words = _hash_words_to_buckets(texts)
            return [classifier_bc.value.predict(words) * (words.lengths > 0)]

        scored = map_texts(docs, score_texts, "score double", [*keep, threshold])
        is_rejected = (F.col("score") >= F.col("threshold")).alias("rejected")
        return scored.select(
            *scored.columns[: len(keep)], "score", "threshold", is_rejected
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of ``docs`` that `score` rejects, preserving all columns.

        Texts are sent to Python once and never returned, so wide rows use no extra worker memory.
        """
        # Rows with the same id and text can still differ in language, and therefore in threshold.
        key = F.struct(document_key().alias("identity"), "lang").alias("key")
        with limit_arrow_batch_size(docs.sparkSession):
            rejected = store(
                self.score(docs, [key]).where("rejected").select("key"), "rejected"
            )
        keyed_docs = docs.select(key, F.struct("*").alias("document"))
        return keyed_docs.join(hint_build_side(rejected), "key", "left_anti").select(
            "document.*"
        )


def calibrate_thresholds(scores: pd.DataFrame) -> dict[str, float]:
    """Select each language's threshold by weighted F1, breaking ties toward the default.

    ``scores`` has ``lang``, ``toxic``, ``score`` and ``weight``, the number of texts that the row
    represents. Languages with too few texts of either class are omitted.
    """
    candidates = sorted(
        _THRESHOLD_GRID, key=lambda cutoff: abs(cutoff - DEFAULT_THRESHOLD)
    )
    thresholds = {}
    for lang, group in scores.groupby("lang"):
        toxic_weight = (group.weight * group.toxic).to_numpy()
        if (
            min(toxic_weight.sum(), (group.weight - toxic_weight).sum())
            >= _MIN_CALIBRATION_LABELS
        ):
            rejected = group.score.to_numpy() >= np.array(candidates)[:, None]
            f1 = (
                rejected
                @ toxic_weight
                / (rejected @ group.weight.to_numpy() + toxic_weight.sum())
            )
            thresholds[lang] = float(candidates[np.argmax(f1.round(9))])
    return thresholds


def _score_histogram(scored: DataFrame) -> pd.DataFrame:
    """Sum weights by language, class and highest threshold met, which is enough to compute F1."""
    cutoffs_met = (
        F.when(F.col("score") >= cutoff, cutoff) for cutoff in _THRESHOLD_GRID.tolist()
    )
    score_bin = F.greatest(F.lit(0.0), *cutoffs_met).alias("score")
    groups = scored.groupBy("lang", F.col("label").alias("toxic"), score_bin)
    return groups.agg(F.sum("weight").alias("weight")).toArrow().to_pandas()


def _tokenize_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute hashed ``words``, a MinHash ``sketch`` and a content ``key`` per labelled document."""
    doc_labels = labels.where(F.col("toxic").isin(0, 1)).dropna(subset="doc_id")
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    doc_labels = store(doc_labels, "labels")
    texts = _prefilter_by_ids(
        docs.select("doc_id", "text", "lang").dropna(subset="doc_id"), doc_labels
    )
    schema = "words binary, sketch array<long>"
    hashed = map_texts(texts, _tokenize_and_sketch, schema, ["doc_id", "lang"])
    labelled = hashed.join(doc_labels.hint("shuffle_hash"), "doc_id")
    return labelled.select(
        F.xxhash64("words").alias("key"), "label", "lang", "words", "sketch"
    )


def _prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep ``docs`` whose ``doc_id`` is in ``ids``, without a shuffle. May keep false positives.

    Broadcasts a single-hash Bloom filter, whose size is bounded regardless of the number of ids.
    """
    id_hash = F.xxhash64(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType))
    word_idx = F.pmod(id_hash, F.lit(_ID_FILTER_WORDS)).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(id_hash, 58)
    )
    bitmap = ids.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("bits"))
    joined = docs.select("*", word_idx).join(F.broadcast(bitmap), "word")
    return joined.where(F.col("bits").bitwiseAND(bit_mask) != 0).select(*docs.columns)


def _downweight_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Deduplicate texts within each class and downweight near duplicates.

    A text gets weight 1 / n when half of its MinHashes are each shared by at least n texts.
    Otherwise, many variants of one toxic text would make its harmless words look toxic.
    """
    text_key = ["key", "label"]
    minhash_key = ["label", "slot", "least"]
    sketches = labelled.select(*text_key, "sketch").distinct()
    hashes = sketches.select(*text_key, F.posexplode("sketch").alias("slot", "least"))
    collisions = store(
        hashes.groupBy(*minhash_key).count().where(F.col("count") > 1), "shared-hashes"
    )
    cluster_size = F.get(
        F.sort_array(F.collect_list("count"), asc=False), _NUM_MINHASHES // 2 - 1
    )
    sizes = (
        hashes.join(hint_build_side(collisions), minhash_key)
        .groupBy(*text_key)
        .agg(cluster_size.alias("family"))
    )
    deduplicated = labelled.select(*text_key, "words").dropDuplicates(text_key)
    joined = deduplicated.join(
        hint_build_side(store(sizes, "families")), text_key, "left"
    )
    return joined.select(
        *text_key, (1 / F.coalesce("family", F.lit(1))).alias("weight"), "words"
    )


def _tokenize_and_sketch(texts: pa.Array) -> Columns:
    words = _hash_words_to_buckets(texts)
    shingles = hash_shingles(words, 5)
    salts = np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
    minhashes = np.zeros((len(words), _NUM_MINHASHES), np.uint64)
    for row in range(len(words)):
        minhashes[row] = mix64(shingles[row] + salts).min(axis=1, initial=2**64 - 1)
    sketches = RaggedArray.from_lengths(
        minhashes.view(np.int64).ravel(), np.full(len(words), _NUM_MINHASHES)
    )
    return [words.to_binary(), sketches.to_lists()]


def _hash_words_to_buckets(texts: pa.Array) -> RaggedArray:
    words = hash_alphanumeric_tokens(texts)
    return words.holding((words.values % WORD_BUCKETS).astype(np.int32))
