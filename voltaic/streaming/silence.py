"""Alarms for countries that have gone silent on a feed, raised while responses stream in.

A country reports whenever a response holds a row of it.  It is silent once the
clock, the latest fetch of any response, has passed its last report by more than
the feed's limit.  Limits are whole months, so of all reports in one calendar
month only the first and the last can border a silence.  Those are the state:
two times per feed, country and month, however many responses there are.  Late
responses fall into place there, and withdraw or split the silences they refute.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.plans.versions import TableSet
from voltaic.schemas import FEEDS, PAYLOADS_SCHEMA
from voltaic.session import materialize
from voltaic.sources.payloads import normalise_records
from voltaic.streaming.common import read_stream

KEYS = ["feed", "country_code", "silent_since"]


def find_silences(reports: DataFrame, clock) -> DataFrame:
    """One row per silence: its last report before, when the limit was passed, and the next report if there is one."""
    limit = None
    for spec in FEEDS.values():
        months = F.make_ym_interval(F.lit(0), F.lit(spec.freshness_months))
        limit = F.when(F.col("feed") == spec.name, months) if limit is None else limit.when(F.col("feed") == spec.name, months)
    times = reports.select("feed", "country_code", F.explode(F.array_distinct(F.array("first", "last"))).alias("silent_since"))
    after = Window.partitionBy("feed", "country_code").orderBy("silent_since")
    spans = times.withColumn("resumed_at", F.lead("silent_since").over(after)).withColumn("alarm_at", F.col("silent_since") + limit)
    return spans.where(F.coalesce("resumed_at", F.lit(clock).cast("timestamp_ntz")) > F.col("alarm_at")).select(*KEYS, "alarm_at", "resumed_at")


def apply_responses(store: TableSet, batch: DataFrame) -> None:
    """Add the reports of some responses, move the clock, and bring the alarms up to date, in one commit.

    ``raised`` lists every alarm that was ever raised, once; ``alarms`` those that stand.
    """
    latest = batch.agg(F.max("fetched_at")).first()[0]
    if latest is None:
        return
    found = normalise_records(batch).select("feed", "country_code", F.trunc(F.to_date("fetched_at"), "month").alias("month"),
                                            F.col("fetched_at").alias("first"), F.col("fetched_at").alias("last"))
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    known = found if "reports" not in store.tables else found.unionByName(store.read("reports"))
    reports = store.replace("reports", known.groupBy("feed", "country_code", "month").agg(*bounds))
    clock = max(str(latest), store.record["notes"].get("clock", ""))
    alarms = store.replace("alarms", find_silences(reports, clock))
    told = alarms.select(*KEYS, "alarm_at")
    if "raised" in store.tables:
        before = materialize(store.read("raised"))
        told = before.unionByName(told.join(before, KEYS, "left_anti"))
    store.replace("raised", told)
    store.publish(notes={"clock": clock})


def run_silence_stream(spark: SparkSession, payloads_path: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the responses that landed since the last call; return the alarms that stand."""
    tables = os.path.join(folder, "tables")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        apply_responses(TableSet(batch.sparkSession, tables), batch)

    stream = read_stream(spark, payloads_path, PAYLOADS_SCHEMA, max_files_per_trigger)
    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(folder, "progress"))
     .trigger(availableNow=True).start().awaitTermination())
    store = TableSet(spark, tables)
    if "alarms" in store.tables:
        return store.read("alarms")
    return spark.createDataFrame([], "feed string, country_code string, silent_since timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz")
