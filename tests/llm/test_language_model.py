"""Tests for the sharded trigram model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.elias_fano import EliasFano, TrieLevel
from tallyhouse.llm.language_model import TrigramModel, build_vocabulary
from tests.builders import collect_tuples
from tests.comparison import collect_spark_rows
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)

END = None


def trigrams(text):
    tokens = [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), END]
    return list(zip(["nothing", END, *tokens], [END, *tokens], tokens, strict=False))


class ReferenceLanguageModel:
    def __init__(self, texts):
        self.triples = Counter(ngram for text in texts for ngram in trigrams(text))
        self.pairs = Counter(ngram[1:] for ngram in self.triples.elements())
        self.words = Counter(ngram[2] for ngram in self.triples.elements())
        self.tokens = self.words.total()

    def unigram(self, w):
        return (self.words[w] + 0.5) / (self.tokens + 0.5 * (len(self.words) + 1))

    def probability(self, u, v, w):
        prior = 10 * max(self.words[v], 1) ** 0.7
        bigram_prob = (self.pairs[v, w] + prior * self.unigram(w)) / (
            self.words[v] + prior
        )
        if v is END:
            return bigram_prob
        prior = 10 * max(min(self.words[u], self.words[v]), 1) ** 0.7
        return (self.triples[u, v, w] + prior * bigram_prob) / (
            self.pairs[u, v] + prior
        )

    def check(self, row, text, step):
        ngrams = trigrams(text)
        num_known = sum(self.words[w] > 0 for _, _, w in ngrams)
        assert (row["n_tokens"], row["n_known"]) == (len(ngrams), num_known)
        assert row["train_tokens"] == self.tokens
        base_score = sum(math.log10(self.unigram(w)) for _, _, w in ngrams)
        assert row["base_score"] == pytest.approx(base_score, abs=1e-6)
        exact_score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        assert row["score"] == pytest.approx(exact_score, abs=step * len(ngrams))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**62), min_size=1),
    st.integers(0, 2**62),
)
def test_elias_fano_supports_random_access_and_successor_queries(numbers, extra_target):
    numbers = np.sort(numbers)
    sequence = EliasFano(EliasFano.encode(numbers).encoded.copy())
    assert (sequence[np.arange(len(sequence))] == numbers).all()
    targets = np.r_[numbers, numbers + 1, numbers // 2, extra_target]
    assert (sequence.successor(targets) == np.searchsorted(numbers, targets)).all()


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(1, 9)), min_size=1))
def test_trie_level_finds_words_only_under_their_parent(children):
    nodes = [
        (parent, word)
        for parent, words in enumerate(children)
        for word in sorted(words)
    ]
    pointers = np.cumsum([0, *map(len, children)])
    level = TrieLevel.encode(pointers, np.array([word for _, word in nodes], np.int64))
    queries = [(parent, word) for parent in range(len(children)) for word in range(20)]
    query_words = RaggedArray.from_lengths(
        np.array(queries)[:, 1], [20] * len(children)
    )
    hits, node_ids = level.find(np.arange(len(children)), query_words)
    assert (
        [queries[hit] for hit in hits]
        == [nodes[node_id] for node_id in node_ids]
        == nodes
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_scores_match_reference_with_skewed_bigrams_rare_words_and_edge_case_rows(
    spark, tmp_path
):
    skewed_text = " ".join(f"{word} of the" for word in generate_text(1, 1500).split())
    train_texts = [
        skewed_text,
        generate_text(2, 900),
        generate_text(2, 900),
        "A\tb\x0bÉ é",
        "",
        None,
    ]
    short_texts = [
        f"{word} of the" for word in generate_text(7, 40).split()
    ] + generate_text(2, 40).split()
    texts = [
        *train_texts,
        *short_texts,
        "unseen of the words",
        generate_text(3, 100_000),
        "a B",
        "a B",
    ]
    train_df = with_conflicting_columns(documents(spark, train_texts))
    vocabulary = build_vocabulary(train_df, str(tmp_path))
    encoded = vocabulary.encode(train_df, [], head_words=20)
    TrigramModel.fit(encoded, vocabulary, str(tmp_path), shard_tokens=800)

    model = TrigramModel.load(spark, str(tmp_path))
    reference = ReferenceLanguageModel(train_texts)
    assert model.layout.shards == 8 and len(model.layout.split_pairs) == 1
    eval_df = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    rows = collect_spark_rows(
        model.score(model.vocabulary.encode(eval_df, ["text"], head_words=100))
    )
    assert sort_nulls_first((row["text"],) for row in rows) == sort_nulls_first(
        (text,) for text in texts
    )
    for row in rows:
        reference.check(row, row["text"], model.smoothing.step)


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceLanguageModel([generate_text(0, 300), "th er th er on"])
    for context in [
        (b"th", b"er"),
        (b"new", b"er"),
        (b"th", b"new"),
        (END, b"th"),
        ("", END),
    ]:
        total = sum(
            reference.probability(*context, w) for w in [*reference.words, b"new"]
        )
        assert total == pytest.approx(1)


def test_model_is_compact_and_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )

    rows = collect_spark_rows(jobs.trigram_scores(spark, str(data_dir), str(tmp_path)))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["held_out"] == (row["doc_id"] in held_out_ids)
        reference.check(row, texts[row["doc_id"]], step=0.02)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
    stored_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "tries").iterdir()
    )
    assert stored_bytes < 4 * (len(reference.pairs) + len(reference.triples))


def test_model_trained_on_empty_corpus_returns_zero_scores(spark, tmp_path):
    vocabulary = build_vocabulary(documents(spark, []), str(tmp_path))
    empty_encoded = vocabulary.encode(documents(spark, []), ["doc_id"])
    model = TrigramModel.fit(empty_encoded, vocabulary, str(tmp_path))
    assert model.score(empty_encoded).isEmpty()
    scored = model.score(vocabulary.encode(documents(spark, ["a b"]), ["doc_id"]))
    assert collect_tuples(scored) == [(0, 3, 0, 0, 0.0, 0.0)]
