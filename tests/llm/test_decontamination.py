"""Tests for containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm import jobs, sql
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.sources.tables import local_table
from tests.builders import collect_tuples, write_tables
from tests.comparison import assert_same_rows, collect_spark_rows, query_duckdb
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_sql(spark, data_dir):
    expected = query_duckdb(data_dir, sql.BENCHMARK_CONTAMINATION_SQL)
    assert_same_rows(
        collect_spark_rows(jobs.benchmark_contamination(spark, data_dir)), expected
    )
    return expected


def test_sample_corpus_matches_reference_sql(spark, data_root):
    assert assert_matches_sql(spark, str(data_root / "sf0.01"))


@pytest.mark.usefixtures("nothing_is_small")
def test_no_false_negatives_near_threshold_in_any_size_partition(spark, tmp_path):
    rng = Random(0)
    items = [
        generate_text(n, length)
        for n, length in enumerate([5, 6, 9, 12, 14, 20, 21, 36, 37, 304])
    ]
    texts = []
    for n in range(400):
        words = rng.choice(items).split()
        prefix = words[: 4 + round((len(words) - 4) * rng.uniform(0.7, 1))]
        split_index = rng.choice([0, 0, len(prefix) // 2])
        padding = generate_text(1000 + n, rng.choice([0, 1, 300]), "de")
        texts.append(" ".join([*prefix[split_index:], padding, *prefix[:split_index]]))
    benchmark = [{"item_id": n, "text": text} for n, text in enumerate(items)]
    data_dir = write_tables(
        tmp_path, {DOCUMENTS: make_document_rows(texts), BENCHMARK: benchmark}
    )
    expected = assert_matches_sql(spark, data_dir)
    assert 100 < len(expected) < 350 and any(
        row["containment"] == 0.8 for row in expected
    )


def test_document_containing_benchmark_twice_matches_each_item_once(spark):
    items = [(n, " ".join(f"q{n}w{word}" for word in range(30))) for n in range(2000)]
    docs = documents(spark, ["\n".join(text for _, text in items * 2)])
    matches_df = find_contamination(docs, local_table(spark, items, BENCHMARK.schema))
    assert sorted(collect_tuples(matches_df)) == [
        (0, item_id, 26, 26, 1.0) for item_id, _ in items
    ]


def test_handles_edge_case_rows(spark):
    item_text = generate_text(0, 20, "fr")
    reformatted = item_text.upper().replace(" ", "!!\n")
    contaminated = [
        (1, reformatted),
        (1, reformatted),
        (None, f"{generate_text(1, 100_000)} {item_text}"),
    ]
    clean = [
        (1, generate_text(2, 50)),
        (None, None),
        (2, ""),
        (3, "too short to count"),
        (3, item_text[:40]),
    ]
    ids, texts = zip(*contaminated, *clean, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids=ids))
    rows = [
        (None, item_text),
        (None, item_text),
        (5, None),
        (6, ""),
        (7, "too short to count"),
    ]
    benchmark_df = with_conflicting_columns(local_table(spark, rows, BENCHMARK.schema))

    actual = sort_nulls_first(collect_tuples(find_contamination(docs, benchmark_df)))
    assert actual == [(None, None, 16, 16, 1.0), (1, None, 16, 16, 1.0)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sort_nulls_first(
        collect_tuples(clean_df, "doc_id", "text")
    ) == sort_nulls_first(clean)


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = local_table(spark, [], BENCHMARK.schema)
    assert (
        drop_contaminated(
            documents(spark, [generate_text(0, 20)]), benchmark_df
        ).count()
        == 1
    )
