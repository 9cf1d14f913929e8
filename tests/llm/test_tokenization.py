"""Tests for speculative byte-pair encoding against naive BPE and the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import struct
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.config import ConfigError
from tallyhouse.llm import jobs
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.bpe import LONG_WORD_THRESHOLD, BytePairEncoder
from tallyhouse.llm.tokenization import (
    DEFAULT_FILE,
    WordTokenizer,
    decode_documents,
    encode_documents,
)
from tallyhouse.sources.tables import local_table
from tests.builders import collect_tuples
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer(spark):
    return WordTokenizer.load(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_bpe_merge(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], n) for n, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        (_, merged_id), pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(8))
def test_verify_accepts_correct_proposals_and_rejects_incorrect_ones(seed):
    rng, merges = Random(seed), []
    while len(merges) < 25:
        pair = tuple(
            min(rng.randrange(len(merges) + 2) for _ in range(3)) for _ in range(2)
        )
        if all(merge[:2] != pair for merge in merges):
            merges.append((*pair, len(merges) + 2))
    words = [rng.choices([0, 1], k=rng.randint(1, 12)) for _ in range(300)]
    words.append(rng.choices([0, 1], k=LONG_WORD_THRESHOLD + 50))
    expected = [reference_bpe_merge(word, merges) for word in words]

    encoder = BytePairEncoder(merges, 27)
    symbols = RaggedArray.from_lists(pa.array(words))
    assert encoder.encode(symbols).to_lists().to_pylist() == expected
    proposed = encoder.propose(symbols)
    is_correct = [
        ids == expected_ids
        for ids, expected_ids in zip(proposed.to_lists().to_pylist(), expected)
    ]
    assert encoder.verify(proposed).tolist() == is_correct
    assert 0 < np.mean(is_correct) < 1


EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "ΑΣ",
    "é",
    "İ",
    "\x1c",
    "\x85",
    " ",
]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text()).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_library_on_arbitrary_text(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    expected = [encode_token_ids(library, text) for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(expected, False)


def test_latin_character_tokenization_matches_library(tokenizer, library):
    texts = [
        f"a{character}b {character}{character}1."
        for character in map(chr, range(0x400))
    ]
    actual = tokenizer.encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [encode_token_ids(library, text) for text in texts]


def test_token_digests_match_library_on_sample_documents(spark, data_root, library):
    def build_expected_row(doc):
        ids = encode_token_ids(library, doc["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    assert sorted(collect_tuples(jobs.token_digests(spark, str(data_dir)))) == sorted(
        map(build_expected_row, docs)
    )


def test_edge_case_rows_are_encoded_and_decoded(spark, tokenizer, library):
    texts = [None, "", " \n", "Same", "Same", "ab" * 20_000, generate_text(0, 30_000)]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    encoded = encode_documents(docs, tokenizer)
    expected = [encode_token_ids(library, text) for text in texts]
    assert collect_tuples(encoded, "token_ids") == [(ids,) for ids in expected]
    decoded = collect_tuples(decode_documents(encoded, tokenizer))
    assert decoded == [(None, library.decode(ids, False)) for ids in expected]

    rows = [(1, None), (2, [None, -5, 10**6, 0])]
    invalid_ids_df = local_table(spark, rows, "n int, token_ids array<int>")
    assert collect_tuples(decode_documents(invalid_ids_df, tokenizer, ["n"])) == [
        (1, ""),
        (2, "!"),
    ]
    assert encode_documents(documents(spark, []), tokenizer).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ConfigError, match="word ends"):
        WordTokenizer.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
