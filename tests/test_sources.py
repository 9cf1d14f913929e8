"""Tests for config, work directories and connectors. Addresses, credentials and documents are fake."""

from __future__ import annotations
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import ConfigError, read_config_file, get_config_section
from tallyhouse.session import cached
from tallyhouse.sources import exports, topics
from tallyhouse.sources.tables import local_table
from tallyhouse.sources.text_files import read_numbered_lines
from tests.builders import (
    publish_messages,
    override_library_settings,
    settings,
    collect_tuples,
)
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "name, text",
    [
        (
            "s.toml",
            '[topic]\nname = "pay"\nfailOnDataLoss = false\nkafka.client.id = 7\n',
        ),
        (
            "s.yaml",
            "topic:\n  name: pay\n  failOnDataLoss: false\n  kafka.client.id: 7\n",
        ),
    ],
)
def test_config_file_is_parsed_into_sections(spark, tmp_path, name, text):
    if name.endswith("yaml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    with settings(spark, read_config_file(str(tmp_path / name))):
        section = get_config_section(spark, "topic")
    assert section == {"name": "pay", "failOnDataLoss": "false", "kafka.client.id": "7"}


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cached_coalesces_small_result_and_restores_session_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        original_conf = spark.conf.getAll
        with cached(spark.range(1000).groupBy(F.col("id") % 400).count()) as counts_df:
            assert (
                len(set(collect_tuples(counts_df.select(F.spark_partition_id())))) < 10
            )
        assert not counts_df.is_cached
        assert spark.conf.getAll == original_conf


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "big +%.csv": [f"line {n}" for n in range(3000)],
        "small.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = collect_tuples(read_numbered_lines(spark, str(tmp_path)))
    expected = [
        (name, n + 1, text) for name in files for n, text in enumerate(files[name])
    ]
    assert sorted(actual) == expected


def test_lines_round_trip_through_kafka_records(spark):
    rows = [("a.json", 1, "é"), ("b.json", 1, "")]
    lines_df = local_table(
        spark, rows, "source_file string, line_no long, payload string"
    )
    kafka_df = topics.to_kafka_records(lines_df).withColumns(
        {
            "partition": F.length("value"),
            "offset": F.lit(5),
            "timestamp": F.current_timestamp(),
        }
    )
    assert collect_tuples(
        topics.from_kafka_records(kafka_df), "message_id", "source_file", "payload"
    ) == [
        (2 * 2**48 + 5, "a.json", "é"),
        (5, "b.json", ""),
    ]


def test_topic_from_config_selects_folder_or_kafka_topic(spark):
    assert (
        topics.topic_from_config(spark, "/data").path == "/data/stream_messages.parquet"
    )
    kafka_conf = {
        "topic.servers": "broker.example:9092",
        "topic.maxOffsetsPerTrigger": "5000",
    }
    with override_library_settings(spark, kafka_conf):
        topic = topics.topic_from_config(spark, "")
    assert topic.name == "finance"
    assert topic.options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "5000",
    }


def test_folder_topic_stream_is_not_repartitioned_by_initial_size(spark, tmp_path):
    data_dir = publish_messages(tmp_path, [Random(0).randbytes(1_000_000).hex()])
    assert "Exchange" not in get_physical_plan(
        topics.topic_from_config(spark, data_dir).stream()
    )


def test_export_overwrites_only_previous_export_and_only_on_success(spark, tmp_path):
    def write_export(name, *values):
        with exports.replacing(spark, str(tmp_path), name) as staging_path:
            make_numbers_df(spark, *values).write.parquet(staging_path)
            assert values, "a failure made up for the test"

    write_export("out", 1)
    write_export("out", 2)
    with pytest.raises(AssertionError):
        write_export("out")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [(2,)]
    Path(tmp_path, "theirs").mkdir()
    with pytest.raises(ConfigError, match="not an export"):
        write_export("theirs", 3)


def make_numbers_df(spark, *values):
    return local_table(spark, [(value,) for value in values], "n bigint")
