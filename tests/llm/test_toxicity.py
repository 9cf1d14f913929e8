"""The convolutional classifier. The insults in these texts are made up for the test."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm import cnn_training, jobs, text_cnn
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.tables import LABELS
from tallyhouse.llm.text_cnn import DIMENSIONS, Network
from tallyhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    calibrate_thresholds,
)
from tallyhouse.sources.tables import local_table, read_table
from tests.builders import collect_tuples
from tests.comparison import compute_roc_auc, collect_spark_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    generate_texts_with_rare_insults,
)


@pytest.fixture
def parts():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(np.float64) for param in Network.initial(rng, 0.3).parameters)
    )
    embeddings = np.vstack([np.zeros(DIMENSIONS), rng.normal(size=(60, DIMENSIONS))])
    token_ids = [[*range(1, 41), 0, 0], [0, 0], [41, 0, 0], [*range(42, 61), 0, 0]]
    return (
        network,
        embeddings,
        RaggedArray.from_lengths(np.concatenate(token_ids), list(map(len, token_ids))),
    )


def test_max_pooling_covers_all_windows_across_chunks(parts, monkeypatch):
    network, embeddings, texts = parts
    monkeypatch.setattr(text_cnn, "_SLAB_WORDS", 7)
    pooled, _ = network.pool(embeddings, texts)
    for i in range(len(texts)):
        embedded = embeddings[texts[i]]
        windows = [embedded[start : start + 3] for start in range(len(embedded) - 2)]
        conv_outputs = [
            np.einsum("ofd,od->f", network.filters, window) for window in windows
        ]
        activations = [output + network.filter_bias for output in conv_outputs]
        assert pooled[i] == pytest.approx(
            np.max([0 * pooled[i], *activations], axis=0), abs=1e-5
        )


def test_gradients_match_finite_differences(parts):
    network, embeddings, texts = parts
    labels = np.array([1, 0, 1, 0])
    weights = np.array([1.0, 2.0, 0.5, 1.0])

    def compute_loss():
        probabilities = network.probability(network.pool(embeddings, texts)[0])
        return -weights @ np.log(np.where(labels, probabilities, 1 - probabilities))

    param_grads, token_ids, token_grads = network.gradients(
        embeddings, texts, labels, weights
    )
    embedding_grads = np.zeros(embeddings.shape)
    np.add.at(embedding_grads, token_ids, token_grads)
    for param, gradient in zip(
        [*network.parameters, embeddings], [*param_grads, embedding_grads]
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        param += step
        perturbed_loss = compute_loss()
        param -= step
        assert perturbed_loss - compute_loss() == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_thresholds_are_calibrated_per_language():
    scores = {
        "en": (0.1, 0.9),
        "de": (0.52, 0.58),
        "fr": (0.02, 0.12),
        None: (0.6, 0.7),
    }
    rows = [
        (lang, toxic, 1.0, pair[toxic])
        for lang, pair in scores.items()
        for toxic in (0, 1)
    ]
    rare_lang_rows = [("es", 0, 1.0, 0.6), ("es", 1, 1.0, 0.7)]
    calibration_pdf = pd.DataFrame(
        rows * 10 + rare_lang_rows, columns=["lang", "toxic", "weight", "score"]
    )
    assert calibrate_thresholds(calibration_pdf) == {
        "en": DEFAULT_THRESHOLD,
        "de": 0.55,
        "fr": 0.1,
    }


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, LABELS).selectExpr(
        "doc_id", "toxic = 1 AS toxic"
    )
    rows = collect_spark_rows(
        jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [row for row in rows if row["held_out"]]
    assert compute_roc_auc(held_out, "toxic") >= 0.95
    assert np.mean([row["toxic"] for row in held_out if row["predicted"]]) >= 0.9
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) >= 0.85


def test_model_handles_edge_case_rows(spark):
    insults = [" grumbo ", " ", " ", " ", " "]
    train_texts = [
        generate_text(n, 30) + insults[n % 5] + generate_text(-n, 9, "de")
        for n in range(200)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(202)]
    labels += [(0, 1, 0), (1, 1, None), (2, 1, 7), (None, 1, 1), (999, 1, 1)]
    fitted_model = ToxicityModel.fit(
        with_conflicting_columns(documents(spark, [*train_texts, "", None])),
        with_conflicting_columns(local_table(spark, labels, LABELS.schema)),
    )
    model = ToxicityModel(fitted_model.classifier, {"lenient": 1.1})

    clean_rows = [
        (None, None),
        ("", "en"),
        (generate_text(300, 50), "xx"),
        ("GRUMBO!", "lenient"),
    ] * 2
    toxic_rows = [("GRUMBO!", None), (f"{generate_text(301, 200_000)},grumbo", "en")]
    texts, langs = zip(*clean_rows, *toxic_rows, strict=True)
    docs_df = with_conflicting_columns(
        documents(spark, texts, langs=langs, ids=[None] * len(texts))
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "text", "lang", "score") == [
        (*row, "my score") for row in clean_rows
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_model_fitted_without_labels_rejects_no_documents(spark):
    docs_df = documents(spark, ["some words", None])
    model = ToxicityModel.fit(docs_df, local_table(spark, [], LABELS.schema))
    assert collect_tuples(model.score(docs_df), "rejected") == [(False,), (False,)]


def make_toxicity_labels(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "int(id % 2) AS toxic")


def test_training_and_calibration_use_all_labels(spark):
    texts = generate_texts_with_rare_insults(28_000, insults=2_000)
    train_texts = texts[:24_000]
    test_texts = texts[24_000:]
    langs = ["just enough"] * 20 + ["too few"] * 18 + ["en"] * (len(train_texts) - 38)
    docs_df = documents(spark, train_texts, langs=langs)
    model = ToxicityModel.fit(docs_df, make_toxicity_labels(spark, len(train_texts)))
    predictions = collect_tuples(
        model.score(documents(spark, test_texts)), "doc_id", "rejected"
    )
    assert [doc_id for doc_id, rejected in predictions if rejected != doc_id % 2] == []
    assert set(model.thresholds) == {"just enough", "en"}


def test_scores_are_invariant_to_ids_languages_duplicates_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(cnn_training, "_SHARD_TEXTS", 40)
    texts = generate_texts_with_rare_insults(400, insults=20)
    docs_df = documents(spark, texts)
    duplicated_texts = texts[100:] + texts + texts[:2] * 500
    variant_df = documents(
        spark, duplicated_texts, langs=["de"] * len(duplicated_texts)
    ).repartition(7)
    labels_df = make_toxicity_labels(spark, len(duplicated_texts))
    expected_df, actual_df = (
        ToxicityModel.fit(df, labels_df).score(docs_df) for df in (docs_df, variant_df)
    )
    assert collect_tuples(expected_df, "doc_id", "score") == collect_tuples(
        actual_df, "doc_id", "score"
    )
