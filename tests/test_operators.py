"""Tests for skew-resistant operators: correctness against naive versions and partition balance."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import joins, ordering
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.decoding import (
    build_string_schema,
    with_json_object,
    with_missing_key_flag,
)
from tallyhouse.operators.distribution import summarize_distribution
from tallyhouse.sources.tables import local_table
from tests.builders import settings, collect_tuples
from tests.comparison import assert_same_rows, get_physical_plan, collect_spark_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 0, a third have a null key, and half share a ``day``."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    day = F.when(F.col("id") % 2 == 0, 5).otherwise(F.pmod(F.hash("id"), 10))
    return spark.range(ROW_COUNT).select("id", key.alias("key"), day.alias("day"))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(700).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted_df = joins.lookup_join(skewed, lookup_df, "key", row_id="id", how=how)
    assert Counter(collect_tuples(salted_df)) == Counter(
        collect_tuples(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_conf):
        joined_df = joins.lookup_join(skewed, lookup_df, "key", row_id="id", how="left")
        partition_sizes = Counter(
            collect_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < ROW_COUNT / 10


@pytest.mark.parametrize("limit, salted", [("100000", False), ("1000", True)])
def test_lookup_join_salts_only_above_broadcast_threshold(spark, skewed, limit, salted):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = joins.lookup_join(
            skewed, spark.range(1000).toDF("key"), "key", row_id="id"
        )
        assert ("_salt" in get_physical_plan(joined_df)) == salted


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("size, broadcast", [(1000, True), (10**8, False)])
def test_broadcast_if_small_checks_table_size(spark, skewed, size, broadcast):
    lookup_df = joins.broadcast_if_small(spark.range(size).toDF("key"))
    assert (
        "BroadcastHashJoin" in get_physical_plan(skewed.join(lookup_df, "key"))
    ) == broadcast


@pytest.mark.parametrize("limit", ["-1", "500000", "10000000"])
def test_lookup_join_batch_result_is_independent_of_broadcast_threshold(
    spark, skewed, limit
):
    lookup_df = spark.range(0, 10**6, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        rows = collect_tuples(
            joins.lookup_join_batch(skewed, lookup_df, "key", row_id="id"),
            "key",
            "value",
        )
    assert len(rows) == ROW_COUNT
    assert all(
        value == (None if key is None or key % 2 else -key) for key, value in rows
    )


def test_as_of_join_matches_latest_strictly_earlier_record(spark, skewed):
    history_rows = [
        (key, day, f"{key}/{day}") for key in (0, 1, 4, None) for day in (2, 5, 7)
    ]
    history_df = local_table(spark, history_rows, "key bigint, day int, note string")
    joined_df = joins.as_of_join(skewed, history_df, "key", "day", row_id="id")
    rows = collect_tuples(joined_df, "key", "day", "note")
    assert len(rows) == ROW_COUNT
    for key, day, note in set(rows):
        earlier_notes = [
            text
            for k, d, text in history_rows
            if key is not None and k == key and d < day
        ]
        assert note == max(earlier_notes, default=None)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_unseen_keeps_only_new_keys(spark, limit):
    batch_df = local_table(
        spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], "key string, n int"
    )
    stored_df = local_table(spark, [("b",), ("b",), ("z",)], "key string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        new_rows = collect_tuples(joins.unseen(batch_df, stored_df, ["key"]))
    assert sorted(new_rows) == [("a", 1), ("a", 2), ("c", 4)]


def test_running_aggregates_match_window_functions(skewed):
    value = F.when(F.col("id") % 7 != 0, F.hash("id"))
    actual_df = ordering.with_running_aggregates(
        skewed,
        ["key"],
        ["day", "id"],
        total=ordering.running_sum(value),
        low=ordering.running_min(value),
        high=ordering.running_max(value),
    )
    window = Window.partitionBy("key").orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "total": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
            "low": F.min(value).over(preceding_window),
            "high": F.max(value).over(preceding_window),
        }
    )
    assert_same_rows(collect_spark_rows(actual_df), collect_spark_rows(expected_df))


def test_assign_range_blocks_splits_hot_keys(skewed):
    blocks_df = ordering.assign_range_blocks(skewed, ["key"], ["day", "id"])
    assert (
        max(Counter(collect_tuples(blocks_df, "key", "_block")).values())
        < ROW_COUNT / 10
    )


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    name_col = F.concat(
        F.elt(F.col("id") % 3 + 1, *map(F.lit, '"😀ｚ')), F.md5(F.hex("id"))
    )
    timestamp_col = F.timestamp_micros(F.pmod(F.hash("id"), 3000))
    df = spark.range(5000).select(timestamp_col.alias("moment"), name_col.alias("name"))
    expected = [
        (*row, 2**40 + n) for n, row in enumerate(sorted(collect_tuples(df)), start=1)
    ]
    for partitioned_df in (df.coalesce(1), df.repartition(13)):
        numbered_df = ordering.with_row_number(
            partitioned_df, "n", ["moment", "name"], after=2**40
        )
        assert sorted(collect_tuples(numbered_df)) == expected


def test_first_and_last_per_key_return_whole_rows(spark):
    rows = [(1, None, "x"), (1, 2, None), (1, 3, "y"), (None, 1, "z")]
    df = local_table(spark, rows, "key int, rank int, note string")
    first_df = ordering.first_per_key(df, ["key"], ordering.nulls_last("rank"))
    assert set(collect_tuples(first_df)) == {(1, 2, None), (None, 1, "z")}
    assert set(collect_tuples(ordering.last_per_key(df, ["key"], ["rank"]))) == {
        rows[2],
        rows[3],
    }


def test_summarize_distribution_returns_exact_statistics(spark):
    rng = Random(1)
    cents = {
        "single": [5],
        "half a cent": [101, 102],
        "far apart": [-(10**15) + 1, 10**15 - 1],
        "around zero": [-1, 0, 0, 1, 2, 3],
        "ties": [7] * 50 + [8] * 50,
        "one band": [10**12 + rng.randrange(999) for _ in range(500)],
        "wide": [int(rng.gauss(0, 10**7)) for _ in range(2001)],
    }
    groups = {
        key: [Decimal(value) / 100 for value in values] for key, values in cents.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = local_table(spark, rows, "key string, value decimal(15,2)")
    expected = [
        {
            "key": key,
            "count": len(values),
            "avg": float(statistics.mean(values)),
            "min": min(values),
            "max": max(values),
            "median": float(statistics.median(values)),
        }
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_spark_rows(summarize_distribution(df, "key", "value")), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = Random(2)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2500)] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-9, -9),
    ]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)
    ]

    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    roots_df = find_connected_components(
        local_table(spark, edges * 2, "a bigint, b bigint")
    )
    assert sorted(collect_tuples(roots_df)) == sorted(expected)


def test_with_json_object_parses_only_a_single_valid_object(spark):
    # The invalid inputs include intentionally malformed JSON.
    valid = {
        '{"a": 1}': "1",
        ' {"a": "x", "a": "y"} ': "y",
        "{}": None,
        '{"a": [1]}': "[1]",
    }
    invalid = [
        "",
        "null",
        "1",
        '""',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '{"b": "\\q"}',
    ]
    invalid += [
        '{"a": 1}],"x":[1',
        '{"a": 1}],"closed":true} junk',
        '{"a": 1},{"a": "b"}]} junk',
    ]
    df = local_table(spark, [(text,) for text in [*valid, *invalid]], "text string")
    decoded = dict(
        collect_tuples(
            with_json_object(df, "value", F.col("text"), build_string_schema(["a"]))
        )
    )
    assert decoded == {text: {"a": a} for text, a in valid.items()} | dict.fromkeys(
        invalid
    )


def test_missing_key_flag_distinguishes_missing_key_from_null_value(spark):
    present = [
        '{"a": null}',
        '{"a" : null}',
        '{"\\u0061": null}',
        ' {"a": null, "b": {}}',
    ]
    missing = [
        "{}",
        '{"b": "a"}',
        '{"b": {"a": null}}',
        '{"b": [{"a": 1}]}',
        '{"x\\"a": null}',
    ]
    df = local_table(spark, [(text,) for text in present + missing], "text string")
    decoded_df = with_json_object(
        df, "value", F.col("text"), build_string_schema(["a"])
    )
    missing_key_df = with_missing_key_flag(decoded_df, "text", "value", ["a"]).where(
        "lacks_key"
    )
    assert [text for (text,) in collect_tuples(missing_key_df, "text")] == missing
