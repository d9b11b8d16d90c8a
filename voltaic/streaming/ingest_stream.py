"""Generation records upserted continuously as responses land.

The stream keeps, per key, the record from the response with the latest
``fetched_at`` (then the greatest payload id, then the greatest value) in
its aggregation state, so a response that arrives late but was fetched
earlier never replaces a newer one.  Each micro-batch merges its changed
keys into the raw table in one commit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.plans.versions import VersionedTable
from voltaic.schemas import FEEDS, PAYLOADS_SCHEMA, RAW_COLUMNS
from voltaic.sources.payloads import normalise_records
from voltaic.streaming.common import merge_sink, read_stream


def latest_record_updates(payload_stream: DataFrame, feed: str = "generation") -> DataFrame:
    """Streaming latest record per key, in the raw columns."""
    spec = FEEDS[feed]
    recs = normalise_records(payload_stream, feed)
    pick = F.max(F.struct("fetched_at", "payload_id", "value", "country_name", "is_aggregate_series"))
    return recs.groupBy(*spec.key).agg(pick.alias("_p")).select(
        *spec.key, *[F.col(f"_p.{c}").alias(c) for c in ("fetched_at", "value", "country_name",
                                                         "is_aggregate_series")]
    ).select(*RAW_COLUMNS)


def start_ingest_stream(spark: SparkSession, payloads_path: str, stored: DataFrame, folder: str,
                        feed: str = "generation", max_files_per_trigger: int | None = None):
    """Start the continuous upsert; the raw table under ``folder``/table stays current."""
    spec = FEEDS[feed]
    table = os.path.join(folder, "table")
    kept = VersionedTable(spark, table)
    if kept.last_commit() is None:
        kept.create(stored.select(*RAW_COLUMNS))
    stream = read_stream(spark, payloads_path, PAYLOADS_SCHEMA, max_files_per_trigger)
    return merge_sink(latest_record_updates(stream, feed), table, os.path.join(folder, "progress"),
                      spec.key, "year", order=["fetched_at", "value"], available_now=False)


def run_ingest_stream(spark: SparkSession, payloads_path: str, stored: DataFrame, folder: str,
                      feed: str = "generation", max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the available responses into the raw table kept in ``folder``; return the table.

    The table starts as a copy of ``stored`` the first time the folder is used.
    """
    spec = FEEDS[feed]
    table = os.path.join(folder, "table")
    kept = VersionedTable(spark, table)
    if kept.last_commit() is None:
        kept.create(stored.select(*RAW_COLUMNS))
    stream = read_stream(spark, payloads_path, PAYLOADS_SCHEMA, max_files_per_trigger)
    query = merge_sink(latest_record_updates(stream, feed), table, os.path.join(folder, "progress"),
                       spec.key, "year", order=["fetched_at", "value"])
    query.awaitTermination()
    return kept.read().select(*RAW_COLUMNS)
