"""The five stages together. The insult and the credential are made up for the test."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from tallyhouse.llm.staging import store
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyhouse.llm.tasks import SLICE_BYTES
from tallyhouse.llm.tokenization import WordTokenizer
from tests.builders import collect_tuples, write_tables
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    generate_texts_with_rare_insults,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item_text = generate_text(500, 25, "fr")
    original = generate_text(501, 300)
    texts = [generate_text(n, 40) + " grumbo" * (n % 4 == 0) for n in range(120)]
    texts += [f"{original} grumbo", original, original, replace_words(original, 1, 0)]
    texts += [
        f"{generate_text(502, 99)} {item_text}",
        "use password=made-up-12345 here",
        None,
        "",
    ]
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(120)]
    data_dir = write_tables(
        tmp_path, {LABELS: labels, BENCHMARK: [{"item_id": 1, "text": item_text}]}
    )

    docs = with_conflicting_columns(documents(spark, texts))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filters:
        output_df = store(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            n
            for (n,) in set(collect_tuples(docs, "doc_id"))
            - set(collect_tuples(output_df, "doc_id"))
        }
        docs = output_df
    assert dropped_ids == {
        "toxicity": set(range(0, 121, 4)),
        "near_duplicates": {122, 123},
        "decontamination": {124},
        "secrets": set(),
    }
    redacted = "use [REDACTED] here"
    assert collect_tuples(docs.where("doc_id = 125"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    encoded = dict(
        collect_tuples(tokenize(spark, docs, data_dir), "doc_id", "token_ids")
    )
    assert (
        encoded[125]
        == WordTokenizer.load(spark).encode(pa.array([redacted]))[0].tolist()
    )
    assert (len(encoded), encoded[126], encoded[127]) == (94, [], [])


def test_toxicity_stage_trains_on_all_labels(spark, tmp_path):
    texts = generate_texts_with_rare_insults(28_000, insults=2_000)
    labels = [{"doc_id": n, "toxic": n % 2} for n in range(24_000)]
    data_dir = write_tables(tmp_path, {LABELS: labels})
    filtered_df = corpus_pipeline.remove_toxic(spark, documents(spark, texts), data_dir)
    assert sorted(n for (n,) in collect_tuples(filtered_df, "doc_id")) == list(
        range(0, len(texts), 2)
    )


def test_toxicity_stage_limits_arrow_batch_size_and_prunes_columns(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    texts = [generate_text(n, 40) + " grumbo" * (n % 4 == 0) for n in range(120)]
    texts += [f"{text} " * 100 for text in texts] * 4
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(120)]
    docs = with_conflicting_columns(documents(spark, texts))
    map_in_arrow = type(docs).mapInArrow
    input_schemas = []

    def check_batch_size(batch):
        if batch.nbytes > 2 * SLICE_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def spy_map_in_arrow(df, func, schema):
        input_schemas.append(df.schema.simpleString())
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    filtered_df = corpus_pipeline.remove_toxic(
        spark, docs, write_tables(tmp_path, {LABELS: labels})
    )
    assert sorted(collect_tuples(filtered_df)) == sorted(
        collect_tuples(docs.where("doc_id % 4 > 0"))
    )
    assert input_schemas and not any("blob" in schema for schema in input_schemas)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    data_dir = write_tables(tmp_path, {DOCUMENTS: [], LABELS: [], BENCHMARK: []})
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
