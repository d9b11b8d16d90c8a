"""Latest reported month per feed and country, tracked as responses land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.plans.versions import VersionedTable
from voltaic.schemas import PAYLOADS_SCHEMA
from voltaic.sources.payloads import normalise_records
from voltaic.streaming.common import merge_sink, read_stream


def freshness_updates(payload_stream: DataFrame) -> DataFrame:
    """Streaming per feed and country: latest period, last fetch and record count."""
    recs = normalise_records(payload_stream)
    return recs.groupBy("feed", "country_code").agg(
        F.max(F.make_date("year", "month", F.lit(1))).alias("latest_period"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_records"))


def start_freshness_stream(spark: SparkSession, payloads_path: str, folder: str,
                           max_files_per_trigger: int | None = None):
    """Start the stream continuously; the table under ``folder``/freshness stays current."""
    stream = read_stream(spark, payloads_path, PAYLOADS_SCHEMA, max_files_per_trigger)
    return merge_sink(freshness_updates(stream), os.path.join(folder, "freshness"),
                      os.path.join(folder, "progress"), ["feed", "country_code"], "feed",
                      order=["last_seen"], available_now=False)


def run_freshness_stream(spark: SparkSession, payloads_path: str, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the available responses, then return the freshness table."""
    stream = read_stream(spark, payloads_path, PAYLOADS_SCHEMA, max_files_per_trigger)
    table = os.path.join(folder, "freshness")
    query = merge_sink(freshness_updates(stream), table, os.path.join(folder, "progress"),
                       ["feed", "country_code"], "feed", order=["last_seen"])
    query.awaitTermination()
    return VersionedTable(spark, table, "feed").read().select("feed", "country_code", "latest_period", "last_seen", "n_records")
