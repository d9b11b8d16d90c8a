"""REST feed source: one GET per monthly feed, landed as payload rows.

A PySpark Python data source (``spark.read.format("voltaic_feeds")``) with
one input partition per feed, so requests run on executors in parallel.
The access key travels as a query parameter and is stripped from any error
message.  The transport is replaceable: ``http`` (the default, standard
library only) or ``file`` (reads ``<folder>/<feed>.json``, for tests and
replays), or any ``module:function`` taking ``(url, params, timeout)`` and
returning ``(status, body)``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import os
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Endpoint path of each monthly feed, relative to the base URL.
FEED_ENDPOINTS = {
    "generation": "/electricity-generation/monthly",
    "capacity": "/installed-capacity/monthly",
    "demand": "/electricity-demand/monthly",
    "emissions": "/power-sector-emissions/monthly",
    "carbon_intensity": "/carbon-intensity/monthly",
}
DEFAULT_TIMEOUT_SECONDS = 120
SCHEMA = "payload_id bigint, feed string, fetched_at timestamp_ntz, status int, body string"


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def file_transport(folder: str):
    def get(url: str, params: dict, timeout: float) -> tuple[int, str]:
        feed = next(name for name, endpoint in FEED_ENDPOINTS.items() if url.endswith(endpoint))
        path = os.path.join(folder, f"{feed}.json")
        if not os.path.exists(path):
            return 404, '{"error": {"message": "not found"}}'
        with open(path, encoding="utf-8") as f:
            return 200, f.read()
    return get


def _resolve(transport: str, folder: str | None):
    if transport == "http":
        return http_transport
    if transport == "file":
        return file_transport(folder or ".")
    module, _, fn = transport.partition(":")
    return getattr(importlib.import_module(module), fn)


def payload_id(feed: str, fetched_at: dt.datetime) -> int:
    """A stable 63-bit id of a response from its feed and fetch time."""
    digest = hashlib.sha256(f"{feed}|{fetched_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


class _FeedPartition(InputPartition):
    def __init__(self, feed: str):
        super().__init__(feed)
        self.feed = feed


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        feeds = self.options.get("feeds", ",".join(FEED_ENDPOINTS)).split(",")
        return [_FeedPartition(f.strip()) for f in feeds if f.strip()]

    def read(self, partition):
        opts = self.options
        base = opts["base_url"].rstrip("/")
        key = opts.get("api_key", "")
        timeout = float(opts.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        get = _resolve(opts.get("transport", "http"), opts.get("folder"))
        feed = partition.feed
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = get(base + FEED_ENDPOINTS[feed], {"api_key": key}, timeout)
        except Exception as exc:
            message = str(exc).replace(key, "***") if key else str(exc)
            raise RuntimeError(f"request for feed {feed} failed: {message}") from None
        yield (payload_id(feed, fetched_at), feed, fetched_at, int(status), body)


class FeedSource(DataSource):
    """``spark.read.format("voltaic_feeds").option("base_url", ...).option("api_key", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "voltaic_feeds"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(dict(self.options))


def fetch_feeds(spark: SparkSession, base_url: str, api_key: str, feeds: list[str] | None = None,
                transport: str = "http", folder: str | None = None, timeout: float | None = None) -> DataFrame:
    """One payload row per feed request, fetched on executors."""
    spark.dataSource.register(FeedSource)
    reader = (spark.read.format("voltaic_feeds").option("base_url", base_url).option("api_key", api_key)
              .option("transport", transport).option("feeds", ",".join(feeds or FEED_ENDPOINTS)))
    if folder:
        reader = reader.option("folder", folder)
    if timeout:
        reader = reader.option("timeout", str(timeout))
    return reader.load()


def land_responses(payloads: DataFrame, path: str) -> None:
    """Append fetched responses to the landed-responses table at ``path``."""
    payloads.write.mode("append").parquet(path)
