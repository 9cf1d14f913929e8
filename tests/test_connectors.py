"""Tests for the options passed to the Kafka and MongoDB connectors, using file-backed stubs.

All addresses are fake.
"""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from tallyhouse.sources.topics import topic_from_config
from tallyhouse.streaming import jobs
from tests.builders import override_library_settings, payload, collect_tuples

KAFKA_BROKER_OPTIONS = {"kafka.bootstrap.servers": "broker.example:9092"}
KAFKA_SOURCE_OPTIONS = {
    **KAFKA_BROKER_OPTIONS,
    "subscribe": "finance",
    "includeHeaders": "true",
}
MONGO_OPTIONS = {
    "connection.uri": "mongodb://documents.example",
    "database": "bank",
    "collection": "all",
}


@pytest.fixture
def service(spark, tmp_path, monkeypatch):
    """Record read and write options and store written rows, duplicating those sent to Kafka."""
    calls = SimpleNamespace(reads=[], writes=[])
    storage_dir = str(tmp_path / "service")

    class ConnectorStub:
        def __init__(self, delegate, format_name):
            self.real = delegate
            self.given = {"format": format_name}

        def options(self, **options):
            self.given |= options
            return self

        def mode(self, mode):
            return self.options(mode=mode)

        def schema(self, schema):
            return self

        def load(self):
            calls.reads.append(self.given)
            if isinstance(self.real, DataStreamReader):
                self.real.schema(spark.read.parquet(storage_dir).schema)
            return self.real.parquet(storage_dir)

        def save(self):
            calls.writes.append(self.given)
            df = self.real._df
            if self.given["format"] == "kafka":
                metadata_cols = {
                    "partition": F.lit(len(calls.writes)),
                    "timestamp": F.current_timestamp(),
                }
                metadata_cols["offset"] = F.monotonically_increasing_id()
                df = df.union(df).withColumns(metadata_cols)
            df.write.parquet(storage_dir, mode="append")

    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):

        def patched_format(self, name, original_format=io_class.format):
            return (
                ConnectorStub(self, name)
                if name in ("kafka", "mongodb")
                else original_format(self, name)
            )

        monkeypatch.setattr(io_class, "format", patched_format)
    return calls


def test_deduplicates_resent_records_and_reads_backlog_from_earliest_offset(
    spark, service, tmp_path
):
    (tmp_path / "spool").mkdir()
    (tmp_path / "spool" / "a.json").write_text(
        f"{payload()}\n{payload()}\né\n", "utf-8"
    )
    topic_config = {
        "topic.servers": "broker.example:9092",
        "topic.maxOffsetsPerTrigger": "5000",
    }
    with override_library_settings(spark, topic_config):
        forwarded_rows = collect_tuples(
            jobs.forward_spool(spark, str(tmp_path / "spool"))
        )
        volume_df = jobs.stream_volume_metrics(spark, "", lateness="1 day")
        age_counts = collect_tuples(jobs.stream_age_distribution(spark, ""))
        topic_from_config(spark, "").stream()

    assert sorted(forwarded_rows) == [
        ("finance", "a.json", line) for line in (payload(), payload(), "é")
    ]
    assert (collect_tuples(volume_df, "transaction_count"), age_counts) == (
        [(2,)],
        [(30, 2)],
    )
    assert service.writes == [
        {"format": "kafka", "topic": "finance", **KAFKA_BROKER_OPTIONS}
    ]
    batch_options = {
        "format": "kafka",
        "startingOffsets": "earliest",
        **KAFKA_SOURCE_OPTIONS,
    }
    stream_options = batch_options | {"maxOffsetsPerTrigger": "5000"}
    assert service.reads == [
        batch_options,
        stream_options,
        stream_options,
        stream_options | {"startingOffsets": "latest"},
    ]
