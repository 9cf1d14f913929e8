"""Tests for partitioning documents into contiguous shards balanced by byte size."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.config import ConfigError
from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import plan_shards, write_shards
from tallyhouse.llm.tables import DOCUMENTS
from tests.builders import collect_tuples, write_tables
from tests.llm.corpus import make_document_rows, documents, with_conflicting_columns


def test_shards_match_global_cumulative_sum_and_are_written_in_order(spark, tmp_path):
    rng = Random(0)
    texts = ["é" * rng.randrange(200) for _ in range(1000)]
    rows = make_document_rows(texts)
    data_dir = write_tables(tmp_path, {DOCUMENTS: rng.sample(rows, len(rows))})
    actual = sorted(
        collect_tuples(
            jobs.balanced_shards(spark, data_dir, target=str(tmp_path / "shards"))
        )
    )

    sizes = [len(text.encode()) + 8 for text in texts]
    expected = []
    row_counts = Counter()
    shard_bytes = Counter()
    for doc_id, (size, end_offset) in enumerate(
        zip(sizes, accumulate(sizes), strict=True)
    ):
        shard = (2 * end_offset - size) * 24 // (2 * sum(sizes))
        checksum = zlib.crc32(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                checksum,
                "bytes",
                shard,
                row_counts[shard],
                None,
                end_offset - size,
            )
        )
        row_counts[shard] += 1
        shard_bytes[shard] += size
    assert actual == expected
    assert all(
        abs(shard_bytes[shard] - sum(sizes) / 24) <= max(sizes) for shard in range(24)
    )

    written_shards = [
        pq.read_table(tmp_path / "shards" / f"shard={n}")["document"] for n in range(24)
    ]
    assert [
        doc["text"] for shard in written_shards for doc in shard.to_pylist()
    ] == texts


def test_edge_case_rows_are_each_assigned_shard_and_slot(spark):
    texts = [None, "", "x" * 1_000_000, *["same"] * 300]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, None, 9, *[5] * 300])
    )
    plan = sorted(
        collect_tuples(
            plan_shards(docs, 1000), "byte_offset", "shard", "slot", "size", "doc_id"
        )
    )
    assert [row[3:] for row in plan] == [(8, None)] * 2 + [(12, 5)] * 300 + [
        (1_000_008, 9)
    ]
    slots_by_shard = {
        shard: [row[2] for row in rows]
        for shard, rows in groupby(plan, lambda row: row[1])
    }
    assert list(slots_by_shard) == [0, 1, 2, 3, 501]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_duplicate_rows_are_written_to_planned_positions(spark, tmp_path):
    texts = [None, None, "first", *["same"] * 600, "last"]
    langs = [f"lang{n}" for n in range(len(texts))]
    docs = documents(spark, texts, ids=[None, None, 1, *[5] * 600, 9], langs=langs)
    plan = plan_shards(docs, 4)
    write_shards(with_conflicting_columns(docs), plan, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assignments = sorted(
        collect_tuples(written_df.select("shard", "slot", "document.doc_id"))
    )
    assert assignments == sorted(collect_tuples(plan, "shard", "slot", "doc_id"))
    assert sorted(
        lang for (lang,) in collect_tuples(written_df.select("document.lang"))
    ) == sorted(langs)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert plan_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ConfigError):
        plan_shards(documents(spark, []), 0)
