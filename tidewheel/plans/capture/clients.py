"""Clients that fetch state changes from the live history service or replay recorded replies."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import quote_plus, urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.numbers import floor_div
from tidewheel.functions.times import to_epoch
from tidewheel.plans.capture.replies import explode_replies
from tidewheel.session import create_literal_table, repartition_small_scan
from tidewheel.sources.web import fetch_per_row, http_text

MISSING_API_KEY_ERROR = "Not sent: there is no API key for this server"


class HistoryClient(Protocol):
    """Client interface that takes a DataFrame of requests, so implementations can distribute them over the cluster."""

    def servers(self) -> DataFrame:
        """Return the ``server_name`` of every server that can be queried."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch entries for each request's ``server_name`` from ``window_start`` to ``window_end``, inclusive.

        Returns the output of ``explode_replies`` with the request columns, a ``reply_id``, the call duration in
        ``seconds`` and an ``error`` if the call failed.
        """


@dataclass(frozen=True)
class ServiceClient:
    """HTTP client for live servers. ``url`` has a ``{server}`` placeholder; ``api_keys`` is keyed by server name.

    A body that is not valid JSON was truncated or replaced in transit, and counts as a failed attempt. A request
    for a server without an API key fails without being sent.
    """

    spark: SparkSession
    url: str
    api_keys: Mapping[str, str] = field(repr=False)
    get: Callable[[str], str] = http_text
    attempts: int = 3
    max_connections: int = 64

    def servers(self) -> DataFrame:
        return create_literal_table(
            self.spark, [(server,) for server in self.api_keys], "server_name string"
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        url = self.url
        api_keys = dict(self.api_keys)
        http_get = self.get

        def send_request(request: dict[str, Any]) -> str:
            api_key = api_keys[request["server_name"]]
            query = {
                "apikey": api_key,
                "starttime": request["_from"],
                "endtime": request["_to"],
                "format": "json",
            }
            try:
                body = http_get(
                    f"{url.format(server=request['server_name'])}?{urlencode(query)}"
                )
            except Exception as exc:
                # Redact the API key: errors are written to a log table, and some include the request URL.
                raise ConnectionError(
                    str(exc).replace(quote_plus(api_key), "***")
                ) from None
            try:
                json.loads(body)
            except json.JSONDecodeError as exc:
                raise ConnectionError(
                    f"The reply is cut off or not JSON: {exc}"
                ) from None
            return body

        has_api_key = F.col("server_name").isin(list(api_keys))
        bounds = {
            "_from": to_epoch(F.col("window_start")),
            "_to": to_epoch(F.col("window_end")),
        }
        requests = requests.withColumns(bounds)
        unsent = requests.where(~has_api_key).withColumns(
            {"seconds": F.lit(0.0), "error": F.lit(MISSING_API_KEY_ERROR)}
        )
        replies = fetch_per_row(
            requests.where(has_api_key),
            send_request,
            self.attempts,
            self.max_connections,
        )
        replies = replies.unionByName(unsent, allowMissingColumns=True)
        return explode_replies(
            replies.withColumn("reply_id", F.xxhash64("server_name", *bounds)).drop(
                *bounds
            )
        )


@dataclass(frozen=True)
class RecordedClient:
    """Client that replays a table of stored replies, to rebuild a dataset or test a job offline.

    A request returns its server's recorded entries whose timestamps fall within its window. Malformed replies and
    entries without a timestamp are assigned to the single request that contains the end of their recorded window.
    """

    replies: DataFrame

    def servers(self) -> DataFrame:
        return self.replies.select("server_name").distinct()

    def fetch(self, requests: DataFrame) -> DataFrame:
        start = F.col("window_start")
        end = F.col("window_end")
        max_window_seconds = (
            requests.agg(F.max(to_epoch(end) - to_epoch(start))).first()[0] or 1
        )

        def to_time_bucket(timestamp: Column) -> Column:
            return floor_div(to_epoch(timestamp), max_window_seconds)

        recorded = self.replies.select(
            "reply_id", "server_name", "reply_body", end.alias("_recorded_end")
        )
        entries = explode_replies(repartition_small_scan(recorded, "reply_id"))
        event_time = F.coalesce("state_ts", "_recorded_end")
        # Join on window-sized time buckets so an entry is compared with two or three requests, not all of its server's.
        bucketed_requests = requests.withColumn(
            "_slot", F.explode(F.sequence(to_time_bucket(start), to_time_bucket(end)))
        )
        return (
            entries.withColumn("_slot", to_time_bucket(event_time))
            .join(bucketed_requests, ["server_name", "_slot"])
            .where(
                event_time.between(start, end)
                & (F.isnotnull("state_ts") | (event_time > start))
            )
            .drop("_slot", "_recorded_end")
            .selectExpr("*", "double(NULL) AS seconds", "string(NULL) AS error")
        )
