"""Tests for delivery to a time-series service, using stub endpoints. The URL and token are fake."""

from __future__ import annotations

import gzip
import io
import urllib.error
import urllib.request
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.config import ConfigError
from tallyhouse.sources import point_service
from tallyhouse.sources.point_service import (
    BulkWriter,
    DeliveryError,
    FolderEndpoint,
    HttpEndpoint,
    Reply,
)
from tallyhouse.sources.topics import MESSAGES, topic_from_config
from tallyhouse.streaming import sql
from tallyhouse.streaming.delivery import AmountPointDelivery, PointDelivery
from tests.builders import (
    ABSENT,
    publish_messages,
    override_library_settings,
    make_dataframe,
    make_message_rows,
    payload,
    collect_tuples,
)
from tests.comparison import query_duckdb

ENDPOINT = HttpEndpoint(
    "https://points.example/", "the bank", "finance", "made-up-token"
)


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr(point_service, "time", SimpleNamespace(sleep=delays.append))
    return delays


def stub_endpoint(*responses):
    """Create an endpoint that returns the given responses in order, then always returns 204."""
    response_iter = iter(responses)

    def endpoint(body, request_id):
        endpoint.bodies.append(body)
        return next(response_iter, Reply(204))

    endpoint.bodies = []
    return endpoint


def test_batches_lines_into_requests():
    endpoint = stub_endpoint()
    assert (
        BulkWriter(endpoint, lines_per_request=2).write(["a", "é", "c"]) == [None] * 3
    )
    assert endpoint.bodies == ["a\né".encode(), b"c"]


def test_retries_transient_errors_with_backoff(pauses):
    endpoint = stub_endpoint(
        Reply(503), Reply(point_service.NO_ANSWER), Reply(429, retry_after=60)
    )
    assert BulkWriter(endpoint).write(["a"]) == [None]
    assert 1 <= pauses[0] < pauses[1] <= 3 and pauses[2] == 60


def test_raises_on_auth_failure_or_exhausted_retries(pauses):
    with pytest.raises(DeliveryError, match="after 1 attempts: 401"):
        BulkWriter(stub_endpoint(Reply(401))).write(["a"])
    with pytest.raises(DeliveryError, match="after 3 attempts: 500"):
        BulkWriter(lambda *_: Reply(500), attempts=3).write(["a"])
    assert len(pauses) == 2


def test_rejects_only_invalid_lines():
    def validating_endpoint(body, request_id):
        return (
            Reply(413)
            if len(body) > 8
            else Reply(400, "no") if b"bad" in body else Reply(204)
        )

    assert BulkWriter(validating_endpoint).write(["a", "b", "bad", "c"]) == [
        None,
        None,
        "400 no",
        None,
    ]


def test_http_endpoint_sends_authenticated_gzip_post(monkeypatch):
    sent_requests = []

    def urlopen(request, timeout):
        sent_requests.append(request)
        return nullcontext(SimpleNamespace(status=204, url=request.full_url))

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert ENDPOINT(b"m f=1 1", "1") == Reply(204)
    (request,) = sent_requests
    assert request.get_method() == "POST"
    assert request.full_url == (
        "https://points.example/api/v2/write?org=the+bank&bucket=finance&precision=ns"
    )
    assert request.get_header("Authorization") == "Token made-up-token"
    assert gzip.decompress(request.data) == b"m f=1 1"
    assert "made-up-token" not in repr(ENDPOINT)


def test_http_endpoint_converts_failures_to_replies(monkeypatch):
    def call_endpoint(outcome):
        def urlopen(request, timeout):
            if isinstance(outcome, Exception):
                raise outcome
            return nullcontext(outcome)

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return ENDPOINT(b"", "1")

    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", {"Retry-After": "7"}, io.BytesIO(b"slow down")
    )
    assert call_endpoint(rate_limit_error) == Reply(429, "slow down", 7)
    assert call_endpoint(TimeoutError()).status == point_service.NO_ANSWER
    assert (
        call_endpoint(SimpleNamespace(status=200, url="https://login.example")).status
        == 302
    )


def test_delivery_resumes_after_outage_and_stores_rejected_lines(spark, tmp_path):
    received_dir = tmp_path / "received"
    outage_flag = tmp_path / "outage"
    received_dir.mkdir()
    outage_flag.write_text("on")

    def endpoint(body, request_id):
        if outage_flag.read_text() == "on":
            return Reply(503)
        if b"T9" in body:
            return Reply(422, "unwanted")
        return FolderEndpoint(received_dir.as_uri())(body, request_id)

    data_dir = publish_messages(
        tmp_path, [*(payload(transaction_id=f"T{n}") for n in range(10)), ""]
    )
    writer = BulkWriter(endpoint, attempts=2, first_pause_seconds=0)
    delivery = PointDelivery(spark, str(tmp_path / "target"), writer)
    with pytest.raises(StreamingQueryException, match="no delivery after 2 attempts"):
        delivery.run(topic_from_config(spark, data_dir).stream())
    assert delivery.result().isEmpty()

    outage_flag.write_text("off")
    delivery.run(topic_from_config(spark, data_dir).stream())
    assert collect_tuples(delivery.result(), "delivered_points", "refused_points") == [
        (9, 1)
    ]
    ((rejected_line,),) = collect_tuples(delivery.refused_lines(), "refused_line")
    delivered_lines = [
        line
        for file in Path(received_dir).iterdir()
        for line in file.read_text().splitlines()
    ]
    expected = [
        row["line"] for row in query_duckdb(data_dir, sql.POINT_LINE_EXPORT_SQL)
    ]
    assert sorted([*delivered_lines, rejected_line]) == sorted(expected)


def test_batch_replay_is_idempotent_and_preserves_identical_amount_points(spark, store):
    escaped_payload = payload(transaction_type="a b,é\n", branch=ABSENT)
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        make_message_rows([escaped_payload] * 7 + [payload(transaction_type="")]),
    )
    delivery = AmountPointDelivery(spark, store.root)
    delivery.service = replace(delivery.service, lines_per_request=2)
    for num_partitions in (1, 3):
        with store.load() as load:
            delivery.apply(
                load, delivery.transform(messages_df).repartition(num_partitions)
            )
    suffix = " amount=12.50 1703930400000000000"
    expected_lines = [f"transactions{suffix}"] + [
        rf"transactions,type=a\ b\,é\n{suffix}"
    ] * 7
    assert sorted(collect_tuples(delivery.outbox_lines())) == [
        ("finance", line) for line in expected_lines
    ]


def test_incomplete_service_config_fails_fast(spark, tmp_path):
    with override_library_settings(spark, {"points.url": "https://points.example"}):
        with pytest.raises(
            ConfigError, match="points.org, points.bucket, points.token"
        ):
            PointDelivery(spark, str(tmp_path))
