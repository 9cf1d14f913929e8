"""Detect short test items inside long documents using only built-in Spark functions.

The containment of an item in a document is the fraction of the item's distinct word shingles that
also occur in the document. Their Jaccard similarity can be tiny, so fixed-length sketches would
miss these matches. Instead, items are partitioned by size, with a sketch length per partition:

- An item's sketch is its bottom-k MinHash. A partition's k exceeds the number of unmatched
  shingles allowed for its largest item, so a document that contains an item must hit its sketch.
- A document is searched only against partitions whose items it is large enough to contain. Its
  sketch holds every hash up to the maximum in the item sketches, so it grows with the document.
- Candidate pairs with enough hits are verified on the shingle text. The search has no false
  negatives, and verification removes false positives from hash collisions. Each candidate document
  is shingled once regardless of how many items it matches, so the cost of a page that reprints a
  whole benchmark depends only on its length.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import ConfigError
from tallyhouse.llm.staging import (
    hint_build_side,
    document_key,
    with_document_key,
    store,
    store_with_row_id,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8

# Require several hits so that a single common phrase does not make a document a candidate.
_EXTRA_SKETCH_HASHES = 3
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return every (document, test item) pair whose containment is at least ``threshold``.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id`` and ``text``. Text is tokenized
    into lowercase runs of letters and digits, ignoring punctuation and whitespace. The result has
    ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.

    Texts are not truncated. Null texts and texts shorter than one shingle never match. Duplicate
    rows in either input count once, null ids are preserved, and other columns are ignored. The
    result is empty if either input is empty.
    """
    matches = _find_containment_matches(docs, items, threshold, shingle_words)
    return matches.select(
        "key.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` reports, preserving all columns."""
    contaminated_keys = store(
        _find_containment_matches(docs, items, threshold, shingle_words).select("key"),
        "leaks",
    )
    return (
        with_document_key(docs)
        .join(hint_build_side(contaminated_keys), "key", "left_anti")
        .select("document.*")
    )


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ConfigError("the containment threshold must be above 0 and at most 1")
    texts = docs.select(document_key().alias("key"), "text")
    shingled_items = _shingle_items(items, threshold, shingle_words)
    candidates = store(
        _find_candidate_pairs(
            texts, _build_sketches(shingled_items, threshold), shingle_words
        ),
        "candidates",
    )
    return _verify_candidates(candidates, texts, shingled_items, shingle_words)


def _shingle_items(items: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return each distinct ``item`` with its ``shingles`` and minimum match count (``needed``)."""
    fraction = Fraction(threshold).limit_denominator(10**6)
    size = F.size("shingles").cast("long")
    shingled_items = (
        items.select("item_id", _words(F.col("text")).alias("words"))
        .distinct()
        .select(
            "item_id",
            F.array_distinct(_build_shingles(F.col("words"), shingle_words)).alias(
                "shingles"
            ),
        )
        .where(size > 0)
        .withColumns(
            {
                "item_shingles": size,
                "needed": F.ceil(size * fraction.numerator / fraction.denominator),
            }
        )
    )
    return store_with_row_id(shingled_items, "test-items").withColumnRenamed(
        "row", "item"
    )


def _build_sketches(shingled_items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and sketch ``hash``, with the minimum hit count for a candidate.

    Size partition p holds the items with more than 2**(p-1) and at most 2**p shingles.
    """
    size = F.col("item_shingles")
    max_item_size = F.pow(2, F.ceil(F.log2(size)))
    sketch_length = (
        F.ceil(max_item_size * (1 - threshold)) + _EXTRA_SKETCH_HASHES
    ).cast("int")
    hashes = _hash_shingles(F.col("shingles"))
    sketched_items = shingled_items.withColumn(
        "sketch", F.slice(F.array_sort(hashes), 1, sketch_length)
    )
    sketches = sketched_items.select(
        "item",
        F.floor(max_item_size / 2 * threshold).alias("smallest_container"),
        (F.size("sketch") - (size - F.col("needed"))).alias("hits_needed"),
        F.explode("sketch").alias("hash"),
    )
    return store(sketches, "sketches")


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (document ``key``, ``item``) pairs whose sketches share enough hashes."""
    max_hash = sketches.agg(F.max("hash")).first()[0]
    document_sketches = _explode_shingles(texts, shingle_words).where(
        F.col("hash") <= F.lit(max_hash)
    )
    return (
        document_sketches.join(broadcast_if_small(sketches), "hash")
        .where(F.col("size") >= F.col("smallest_container"))
        .groupBy("key", "item", "hits_needed")
        .agg(F.count_distinct("hash").alias("hits"))
        .where(F.col("hits") >= F.col("hits_needed"))
        .select("key", "item")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingled_items: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Keep the ``candidates`` whose document has at least ``needed`` of the item's shingles."""
    candidate_docs = texts.join(
        hint_build_side(candidates.select("key")), "key", "left_semi"
    )
    item_hashes = shingled_items.select(
        F.explode(_hash_shingles(F.col("shingles"))).alias("hash")
    ).distinct()
    doc_shingles = (
        lookup_join(
            _explode_shingles(candidate_docs, shingle_words),
            item_hashes,
            "hash",
            row_id="key",
            how="left_semi",
        )
        .select("key", "shingle")
        .distinct()
    )
    return (
        lookup_join(candidates, shingled_items, "item", row_id="key")
        .withColumn("shingle", F.explode("shingles"))
        .join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "item_id", "item_shingles", "needed")
        .agg(F.count("*").alias("shared_shingles"))
        .where(F.col("shared_shingles") >= F.col("needed"))
    )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per ``shingle`` with its ``hash`` and the text's shingle count (``size``)."""
    words, start = F.col("words"), F.col("start")
    window = [words[start + offset] for offset in range(shingle_words)]
    # Explode positions so that hashing uses codegen, which higher-order array functions do not.
    return (
        texts.select("key", _words(F.col("text")).alias("words"))
        .select(
            "key",
            "words",
            F.explode(_shingle_start_indices(words, shingle_words)).alias("start"),
        )
        .select(
            "key",
            (F.size(words) - (shingle_words - 1)).alias("size"),
            F.xxhash64(*window).alias("hash"),
            F.concat_ws(" ", *window).alias("shingle"),
        )
    )


def _hash_shingles(shingles: Column) -> Column:
    return F.transform(shingles, lambda shingle: F.xxhash64(F.split(shingle, " ")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _shingle_start_indices(words: Column, shingle_words: int) -> Column:
    return F.when(
        F.size(words) >= shingle_words,
        F.sequence(F.lit(0), F.size(words) - shingle_words),
    )


def _build_shingles(words: Column, shingle_words: int) -> Column:
    return F.transform(
        _shingle_start_indices(words, shingle_words),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(shingle_words))
        ),
    )
