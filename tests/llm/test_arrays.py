"""Tests for array helpers and for splitting task input into slices and complete groups."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RaggedArray, pack_varints, unpack_varints
from tallyhouse.llm.staging import bounded_sample
from tallyhouse.llm.tasks import map_groups, map_texts
from tallyhouse.llm.words import hash_alphanumeric_tokens, hash_whitespace_tokens
from tests import builders
from tests.builders import collect_tuples


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    packed = pack_varints(RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int64()))))
    assert unpack_varints(packed).to_lists().to_pylist() == rows
    assert unpack_varints(packed[1:]).to_lists().to_pylist() == rows[1:]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAÉ. \t\n\x0b\x0c\r\x1c\xa0\x00")))
def test_tokens_are_split_on_ascii_whitespace(texts):
    hashed = hash_whitespace_tokens(pa.array(texts, pa.string()), pc.ascii_lower)
    words = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    assert hashed.to_lists().to_pylist() == [
        list(map(xxhash.xxh3_64_intdigest, w)) for w in words
    ]


def test_alphanumeric_tokens_ignore_case_and_punctuation():
    hashed = hash_alphanumeric_tokens(
        pa.array(["Été,x1 -- (b)!", "été x1 b", "?!", None])
    )
    first, second, *others = hashed.to_lists().to_pylist()
    assert (first, others) == (second, [[], []])


def test_groups_are_not_split_across_batches(spark):
    df = spark.range(100).select(F.floor(F.sqrt("id")).alias("group"))

    def compute_group_sizes(batch, offsets):
        return batch["group"].take(offsets[:-1]), np.diff(offsets)

    with builders.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        actual = collect_tuples(
            map_groups(df, ["group"], compute_group_sizes, "group long, size long")
        )
    assert sorted(actual) == [(group, 2 * group + 1) for group in range(10)]


def test_invalid_utf8_reaches_tasks_as_replacement_characters(spark):
    # These bytes are intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_tuples(
        map_texts(docs, lambda texts: [texts], "seen string", ["doc_id"])
    ) == [(1, "a�")]


def test_bounded_sample_respects_budget_keeps_small_strata_and_deduplicates(spark):
    stratum = F.when(F.col("id") < 10, "small").otherwise("large").alias("stratum")
    df = spark.range(3000).select(F.least("id", F.lit(2000)).alias("id"), stratum)
    sample = collect_tuples(bounded_sample(df, "id", "stratum", budget=100, weight=2))
    assert sorted(sample)[:10] == [(n, "small", 10) for n in range(10)]
    assert len(sample) == len(set(sample)) == 60
