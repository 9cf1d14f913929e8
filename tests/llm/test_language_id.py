"""Tests for context trees against a byte-by-byte PPM reference and on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, language_id
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.sources.tables import read_table
from tests.builders import collect_tuples
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

NGRAM_ORDER = 3
TRAINING_TEXTS = {
    "de": [generate_text(0, 200, "de"), "Ä"],
    "en": [generate_text(1, 300)],
    "twin": [generate_text(1, 300)],
}


def steps(text):
    padded = b"\xff" * NGRAM_ORDER + text.lower().encode()
    for pos in range(NGRAM_ORDER, len(padded)):
        yield [
            padded[pos - length : pos] for length in range(NGRAM_ORDER, -1, -1)
        ], padded[pos]


def reference_bits(train_texts, text):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for train_text in train_texts for step in steps(train_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0
    for contexts, byte in steps(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    texts, langs = zip(
        *rows, rows[0], ("no language", None), (None, "xx"), ("", "yy"), strict=True
    )
    docs = with_conflicting_columns(documents(spark, texts, langs=langs))
    return LanguageIdentifier.fit(docs, NGRAM_ORDER)


def test_code_lengths_match_reference_across_slices(model, monkeypatch):
    monkeypatch.setattr(language_id, "SLICE_BYTES", 37)
    texts = [
        generate_text(5, 40),
        "",
        generate_text(6, 30, "de").upper(),
        "x",
        "日本 th\x00er",
    ]
    expected = [
        [reference_bits(train_texts, text) for train_texts in TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"sch", b"zch", b"zzz", b"\xff\xff\xff"])
def test_probabilities_sum_to_one_for_each_context(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.r_[0, np.arange(255)]
    assert np.exp2(-model.trees["de"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_ties(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 😀",
        generate_text(7, 400_000, "de"),
        generate_text(8, 30),
        generate_text(8, 30),
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * 6))
    assert collect_tuples(model.identify(docs), "lang_pred", "score") == (
        [("und", 0.0)] * 3 + [("de", 1.0)] + [("en", 0.5)] * 2
    )


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(documents(spark, []))
    assert collect_tuples(model.identify(documents(spark, ["words"]))) == [
        (0, "und", 0.0, None)
    ]
    assert model.identify(documents(spark, [])).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, DOCUMENTS)
    predictions_df = jobs.language_predictions(spark, data_dir).join(docs, "doc_id")
    rows = collect_tuples(predictions_df, "doc_id", "held_out", "lang_pred", "lang")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert (
        np.mean(
            [lang_pred == lang for _, held_out, lang_pred, lang in rows if held_out]
        )
        >= 0.97
    )
