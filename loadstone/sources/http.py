"""Send HTTP requests in parallel from the executors, recording failures as rows."""

from __future__ import annotations

import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadstone.sources.filesystem import TemporaryTables

# Takes a request row and a timeout in seconds, and returns the status and the body. It raises
# an exception if no response is received.
Service = Callable[[Mapping[str, Any], float], tuple[int, str | None]]

_RESPONSE_FIELDS = (
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
)
_RESPONSE_TYPES = (pa.timestamp("us", "UTC"), pa.int32(), pa.string())

# Maximum number of responses that a task buffers in memory before emitting a batch.
_RESPONSES_PER_BATCH = 256


def http_get(request: Mapping[str, Any], timeout: float) -> tuple[int, str]:
    """GET the request's `url` and return the status and body, even for an HTTP error status."""
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        status = response.status or 200
        body = response.read()
    try:
        return status, body.decode(charset, errors="replace")
    except (LookupError, ValueError):
        return status, body.decode(errors="replace")


@dataclass(frozen=True)
class Fetcher:
    """A distributed HTTP client that makes at most `tasks * connections` concurrent requests.

    Attributes:
        service: The callable that executes a request.
        timeout: The request timeout in seconds.
        tasks: The number of Spark tasks; defaults to one per cluster core.
        connections: The number of concurrent requests per task.
        requests_per_task: The requests per task in each slice. A crash loses at most one slice.
    """

    service: Service = http_get
    timeout: float = 10.0
    tasks: int | None = None
    connections: int = 4
    requests_per_task: int = 2048

    def fetch_in_slices(
        self, requests: DataFrame, keep_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Split the requests into slices and yield the `fetch` result for each in turn.

        Write each result before requesting the next. The requests are materialized first, so they
        can safely depend on previously landed data.
        """
        spark = requests.sparkSession
        with closing(TemporaryTables(spark)) as temp_tables:
            slice_size = self._task_count(requests) * self.requests_per_task
            rebalanced = requests.hint("rebalance").sortWithinPartitions(*keep_cols)
            staged = temp_tables.hold(rebalanced, rows_per_file=slice_size)
            for file in sorted(staged.inputFiles()):
                yield self.fetch(
                    spark.read.schema(staged.schema).parquet(unquote(file)), keep_cols
                )

    def fetch(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each request's `keep_cols`, followed by `fetched_at`, `http_status` and `body`.

        A request that raises any exception gets a null status and body, and is not retried. Every
        evaluation of the result resends the requests, so write it once before anything reads it.
        """

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.connections) as pool:
                for batch in batches:
                    for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                        request_batch = batch.slice(start, _RESPONSES_PER_BATCH)
                        responses = zip(*pool.map(self._ask, request_batch.to_pylist()))
                        columns = [
                            *request_batch.select(keep_cols).columns,
                            *map(pa.array, responses, _RESPONSE_TYPES),
                        ]
                        yield pa.record_batch(columns, schema.names)

        schema = StructType(
            [*requests.select(*keep_cols).schema.fields, *_RESPONSE_FIELDS]
        )
        repartitioned = requests.repartition(self._task_count(requests), *keep_cols)
        return repartitioned.mapInArrow(fetch_batches, schema)

    def _task_count(self, requests: DataFrame) -> int:
        return self.tasks or requests.sparkSession.sparkContext.defaultParallelism

    def _ask(
        self, request: Mapping[str, Any]
    ) -> tuple[datetime, int | None, bytes | None]:
        try:
            status, body = self.service(request, self.timeout)
            response = int(status), (
                None if body is None else body.encode(errors="replace")
            )
        except Exception as error:
            # An uncaught exception would fail the task and lose responses that cannot be refetched.
            logging.getLogger(__name__).info(
                "No answer from %s: %r", request.get("url"), error
            )
            response = None, None
        return datetime.now(timezone.utc), *response
