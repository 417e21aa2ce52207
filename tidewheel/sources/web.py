"""HTTP helpers for calling web services from Spark tasks."""

import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewheel.session import get_default_task_count

T = TypeVar("T")

TIMEOUT_SECONDS = 120
PAUSE_SECONDS = 1.0
RESPONSE_COLUMNS = "reply_body string, seconds double, error string"


def http_text(
    url: str, data: bytes | None = None, headers: Mapping[str, str] | None = None
) -> str:
    """Send a GET request to ``url``, or a POST if ``data`` is given, and return the decoded response body."""
    request = urllib.request.Request(url, data, dict(headers or {}))
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode(response.headers.get_content_charset() or "utf-8")


def call_with_retries(func: Callable[[], T], attempts: int) -> T:
    """Call ``func``, retrying with exponential backoff. Raise the last exception if all attempts fail."""
    for attempt in range(1, attempts):
        try:
            return func()
        except Exception:
            time.sleep(PAUSE_SECONDS * (2**attempt - 1))
    return func()


def fetch_per_row(
    requests_df: DataFrame,
    fetch_fn: Callable[[dict[str, Any]], str],
    attempts: int,
    max_connections: int,
) -> DataFrame:
    """Call ``fetch_fn`` for each row and add ``reply_body``, ``seconds`` and ``error`` columns.

    At most ``max_connections`` calls run concurrently. Failed calls are retried with exponential backoff; if all
    attempts fail, the row has the last error and a null body. Calls must be idempotent because Spark reruns lost
    tasks. Materialize the result before reusing it to avoid repeating the requests.
    """

    def try_fetch(request: dict[str, Any]) -> tuple[str | None, str | None]:
        try:
            return call_with_retries(partial(fetch_fn, request), attempts), None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                start_time = time.perf_counter()
                body, error = try_fetch(request)
                yield (
                    batch.slice(row_index, 1)
                    .append_column("reply_body", pa.array([body], pa.string()))
                    .append_column(
                        "seconds", pa.array([time.perf_counter() - start_time])
                    )
                    .append_column("error", pa.array([error], pa.string()))
                )

    schema = StructType([*requests_df.schema, *StructType.fromDDL(RESPONSE_COLUMNS)])
    n_partitions = min(
        get_default_task_count(requests_df.sparkSession), max_connections
    )
    return requests_df.repartition(n_partitions, *requests_df.columns).mapInArrow(
        fetch_partition, schema
    )
