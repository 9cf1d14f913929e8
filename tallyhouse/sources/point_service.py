"""Bulk line protocol writes from Spark tasks to a time-series service.

Point writes are idempotent and request batching is deterministic, so it is always safe to retry
a request, a task or an entire batch.
"""

from __future__ import annotations

import gzip
import http.client
import math
import random
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_ANSWER = 0

# Status codes for a rejected payload, and those that are retryable in addition to 5xx.
_REFUSALS = (400, 413, 422)
_PASSING_TROUBLE = (NO_ANSWER, 408, 429)


class DeliveryError(RuntimeError):
    """Raised when retries are exhausted or the service rejects all writes from this client."""


class Reply(NamedTuple):
    """An endpoint's response to a single request."""

    status: int
    detail: str = ""
    retry_after: float | None = None


@dataclass(frozen=True)
class HttpEndpoint:
    """An HTTP endpoint that implements the InfluxDB v2 write API."""

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    timeout_seconds: float = 30

    def __call__(self, body: bytes, request_id: str) -> Reply:
        query = urllib.parse.urlencode(
            {"org": self.org, "bucket": self.bucket, "precision": "ns"}
        )
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/api/v2/write?{query}",
            data=gzip.compress(body, compresslevel=1),
            headers={
                "Content-Type": "text/plain; charset=utf-8",
                "Content-Encoding": "gzip",
            },
        )
        request.add_unredirected_header("Authorization", f"Token {self.token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                if response.url != request.full_url:
                    # A redirect turns the POST into a GET and drops the request body.
                    return Reply(http.client.FOUND, f"redirected to {response.url}")
                return Reply(response.status)
        except urllib.error.HTTPError as error:
            delay = error.headers.get("Retry-After", "")
            detail = error.read().decode("utf-8", "replace")
            return Reply(
                error.code, detail, float(delay) if delay.isdecimal() else None
            )
        except (OSError, http.client.HTTPException) as error:
            return Reply(NO_ANSWER, str(error))


@dataclass(frozen=True)
class FolderEndpoint:
    """A file-backed endpoint that writes each request to a text file in an existing directory.

    Files are named by request ID, so a retry overwrites its file and duplicate lines are preserved.
    """

    uri: str

    def __call__(self, body: bytes, request_id: str) -> Reply:
        file_system, folder = FileSystem.from_uri(self.uri)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            file.write(body)
        file_system.move(temp_path, f"{folder}/request{request_id}.txt")
        return Reply(http.client.NO_CONTENT)


@dataclass(frozen=True)
class BulkWriter:
    """Sends lines in bulk requests, retrying transient failures with exponential backoff."""

    endpoint: Callable[[bytes, str], Reply]
    lines_per_request: int = 5000
    attempts: int = 6
    first_pause_seconds: float = 1

    def deliver(self, points: DataFrame) -> DataFrame:
        """Return ``points`` with a ``refusal`` column that is null if the ``line`` was accepted.

        ``points`` should be cached. Rows are assigned to requests by their unique ``message_id``,
        regardless of partitioning. Lines are sent every time the result is evaluated.
        """
        schema = StructType([*points.schema, StructField("refusal", StringType())])
        arrow_schema = to_arrow_schema(schema)

        def send_batch(batch: pa.Table) -> pa.Table:
            batch = batch.drop_columns("parcel").sort_by("message_id")
            errors = self.write(batch["line"].to_pylist(), str(batch["message_id"][0]))
            return pa.table([*batch.columns, errors], schema=arrow_schema)

        num_batches = max(math.ceil(points.count() / self.lines_per_request), 1)
        batched_df = points.withColumn(
            "parcel", F.pmod(F.xxhash64("message_id"), num_batches)
        )
        return batched_df.groupBy("parcel").applyInArrow(send_batch, schema)

    def write(self, lines: Sequence[str], name: str = "") -> list[str | None]:
        """Send lines and return each line's error or None. ``name`` is the request ID prefix."""
        size, errors = self.lines_per_request, []
        for start in range(0, len(lines), size):
            errors += self._write_or_split(
                lines[start : start + size], f"{name}+{start}"
            )
        return errors

    def _write_or_split(
        self, lines: Sequence[str], request_id: str
    ) -> list[str | None]:
        """Send lines, recursively bisecting a rejected request to isolate the invalid lines."""
        response = self._post("\n".join(lines).encode("utf-8"), request_id)
        if response.status not in _REFUSALS:
            return [None] * len(lines)
        if len(lines) == 1:
            return [f"{response.status} {response.detail}"]
        mid = len(lines) // 2
        left_errors = self._write_or_split(lines[:mid], f"{request_id}a")
        return left_errors + self._write_or_split(lines[mid:], f"{request_id}b")

    def _post(self, body: bytes, request_id: str) -> Reply:
        for attempt in range(1, self.attempts + 1):
            reply = self.endpoint(body, request_id)
            if 200 <= reply.status < 300 or reply.status in _REFUSALS:
                return reply
            is_retryable = reply.status >= 500 or reply.status in _PASSING_TROUBLE
            if not is_retryable or attempt == self.attempts:
                break
            # Add jitter so tasks do not all retry at the same time.
            backoff = (
                self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(1, 1.5)
            )
            time.sleep(max(backoff, reply.retry_after or 0))
        raise DeliveryError(
            f"no delivery after {attempt} attempts: {reply.status} {reply.detail}"
        )
