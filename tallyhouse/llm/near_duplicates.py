"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for every text, and collapse exact duplicates into one node.
2. Compare the full signatures of nodes that share a band, and connect those that could reach the
   threshold into candidate groups.
3. Fetch only the candidates' texts, once each, and link them by exact similarity.

A cluster is a connected component of the verified links. Shared boilerplate can put a large part
of a corpus into one bucket or group even when the texts are not similar. These oversized groups
are split by `prefix_filter` before comparison, which loses no links.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.linking import SimilarityPredicate, link_within_groups
from tallyhouse.llm.prefix_filter import possible_links
from tallyhouse.llm.probminhash import WeightedSets
from tallyhouse.llm.staging import (
    hint_build_side,
    document_key,
    with_document_key,
    store,
    store_with_row_id,
)
from tallyhouse.llm.tasks import SLICE_BYTES, Columns, map_texts, valid_utf8_text
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join

_SIGNATURES_PER_BLOCK = 1024
_TEXTS_PER_BLOCK = 512
_TEXT_BYTES_PER_BLOCK = 2 * 1024 * 1024
# The estimate for a pair at the threshold falls below this margin about once in 100,000 times.
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band once in 17,000 times. A
    bucket or group of more than ``throng`` texts goes through the prefix filter.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    throng: int = 8192

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    def sign(self, texts: pa.Array) -> Columns:
        """Compute the ProbMinHash signature of each text."""
        signatures = WeightedSets.of_shingles(texts, self.shingle_words).signatures(
            self.slots
        )
        return [
            RaggedArray(
                signatures.ravel(), np.arange(len(texts) + 1) * self.slots
            ).to_binary()
        ]

    def estimate(self, batch: pa.RecordBatch) -> SimilarityPredicate:
        """Return a predicate that uses ``signature`` to test if rows might reach the threshold."""
        signatures = RaggedArray.from_bytes(batch["signature"]).values.reshape(
            -1, self.slots
        )
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.slots)
        min_matches = self.slots * (self.threshold - _STANDARD_ERRORS * std_error)

        def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
            return (signatures[others] == signatures[row]).sum(
                axis=1, dtype=np.uint16
            ) >= min_matches

        return is_candidate

    def verify(self, batch: pa.RecordBatch) -> SimilarityPredicate:
        """Return a predicate that checks exact ``text`` similarity for rows passing `estimate`."""
        is_candidate = self.estimate(batch)
        shingle_sets = WeightedSets.of_shingles(batch["text"], self.shingle_words)

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            matches = is_candidate(row, others)
            if matches.any():
                matches[matches] = shingle_sets.reaching(
                    self.threshold, row, others[matches]
                )
            return matches

        return is_similar


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``cluster_id`` and a ``kept`` flag for each row of ``docs``.

    A cluster's id is its smallest ``doc_id``, with nulls sorted last. Exactly one row with that
    id is kept, even when rows or ids are duplicated. Texts are compared in full; a text shorter
    than a shingle matches only texts with the same words. A text that is null or has no words
    matches nothing and is kept. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, config).select("key.doc_id", "cluster_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `find_near_duplicates` keeps, with all their columns."""
    duplicate_keys = store(
        _assign_clusters(docs, config)
        .groupBy("key")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .where(~F.col("all_stay")),
        "dropped",
    )
    # The number of duplicate keys grows with the corpus, so skip the size check for a broadcast join.
    deduplicated = with_document_key(docs).join(
        duplicate_keys.hint("shuffle_hash"), "key", "left_anti"
    )
    keys_to_restore = duplicate_keys.where("one_stays")
    if not keys_to_restore.isEmpty():
        exact_duplicates = with_document_key(docs).join(
            hint_build_side(store(keys_to_restore, "repeated")), "key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("document.*")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    digest = F.when(F.col("text").rlike(r"\S"), F.unhex(F.md5("text")))
    id_columns = [document_key().alias("key"), digest.alias("digest")]
    signatures = map_texts(
        docs, config.sign, "signature binary", id_columns, SLICE_BYTES // 2
    )
    rows = store_with_row_id(signatures, "signatures")
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key", "row")
    unique_texts = store(
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("best"), F.first("signature").alias("signature"))
        .withColumn("node", F.col("best.row")),
        "texts",
    )
    candidates = find_connected_components(_estimate_links(unique_texts, config))
    roots = find_connected_components(
        _verify_links(docs, unique_texts, candidates, config)
    )

    clustered = unique_texts.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clustered = store(clustered.select("digest", "best", "node", "root"), "classes")
    representatives = clustered.groupBy("root").agg(F.min("best").alias("keeper"))
    digest_lookup = lookup_join(
        clustered, representatives, "root", row_id="node"
    ).select("digest", "keeper")
    return lookup_join(
        rows.drop("signature"), digest_lookup, "digest", row_id="row", how="left"
    ).select(
        "key",
        F.coalesce("keeper.key.doc_id", "key.doc_id").alias("cluster_id"),
        (F.col("row") == F.coalesce("keeper.row", "row")).alias("kept"),
    )


def _estimate_links(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_width = config.band_slots
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_width + 1, band_width)
        )
        for band in range(config.bands)
    ]
    node_buckets = texts.select(
        "node", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    representative = F.when(F.count("*") > config.throng, F.min("node")).alias("leader")
    bucket_sizes = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("count"), representative
    )
    shared_buckets = store(bucket_sizes.where("count > 1").drop("count"), "buckets")
    members = (
        lookup_join(
            node_buckets,
            shared_buckets.where("leader IS NULL").drop("leader"),
            "bucket",
            row_id="node",
        )
        .join(texts.select("node", "signature"), "node")
        .withColumnRenamed("bucket", "group")
        .withColumn("load", F.lit(1 / _SIGNATURES_PER_BLOCK))
    )
    links = link_within_groups(members, config.estimate)
    oversized_buckets = shared_buckets.dropna()
    if oversized_buckets.isEmpty():
        return links
    oversized_members = lookup_join(
        node_buckets, store(oversized_buckets, "throngs"), "bucket", row_id="node"
    )
    return links.union(oversized_members.select("node", "leader"))


def _verify_links(
    docs: DataFrame, texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidate_keys = (
        _roots_to_groups(candidates)
        .join(texts, "node")
        .select("group", "node", "best.key", "signature")
    )
    byte_load = F.octet_length("text") / _TEXT_BYTES_PER_BLOCK
    members = (
        docs.select(document_key().alias("key"), "text")
        .join(hint_build_side(store(candidate_keys, "suspects")), "key")
        .dropDuplicates(["node"])
        .select("group", "node", "signature", valid_utf8_text())
        .withColumn(
            "load",
            F.least(F.greatest(byte_load, F.lit(1 / _TEXTS_PER_BLOCK)), F.lit(1)),
        )
    )
    group_sizes = candidates.groupBy(F.col("root").alias("group")).count()
    oversized_groups = group_sizes.where(F.col("count") >= config.throng).select(
        "group"
    )
    if not oversized_groups.isEmpty():
        members = _split_oversized_groups(
            store(members, "members"), store(oversized_groups, "throngs"), config
        )
    return link_within_groups(members, config.verify)


def _split_oversized_groups(
    members: DataFrame, oversized_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split ``oversized_groups`` by prefix filtering, dropping their members with no possible match."""
    oversized_members = store(
        lookup_join(members, oversized_groups, "group", row_id="node", how="left_semi"),
        "thronged",
    )
    links = possible_links(oversized_members, config.threshold, config.shingle_words)
    regrouped = oversized_members.drop("group").join(
        _roots_to_groups(find_connected_components(links)), "node"
    )
    return lookup_join(
        members, oversized_groups, "group", row_id="node", how="left_anti"
    ).unionByName(regrouped)


def _roots_to_groups(roots: DataFrame) -> DataFrame:
    """Return every ``node``, including roots, with its component's root as its ``group``."""
    self_loops = roots.select("root", "root").toDF("node", "root").distinct()
    return roots.union(self_loops).withColumnRenamed("root", "group")
