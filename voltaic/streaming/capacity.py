"""The monthly capacity mart kept current from a stream of raw capacity rows.

As for production, the state holds exact sums per country and month, so rows may
come in any order and however late; the mart is computed from them when read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltaic.functions.rounding import from_nano
from voltaic.operators.marts import capacity_from_sums
from voltaic.plans.versions import VersionedTable
from voltaic.schemas import RAW_SCHEMA
from voltaic.streaming.common import merge_sink, read_stream
from voltaic.streaming.production import SUM_KEYS, production_sums_stream

CATEGORIES = ("renewable", "fossil")


def run_capacity_stream(spark: SparkSession, raw_path: str, countries: DataFrame, energy_sources: DataFrame, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the raw rows that arrived since the last call, then return the capacity mart from the sums kept in ``folder``."""
    stream = read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)
    sums_path = os.path.join(folder, "sums")
    merge_sink(production_sums_stream(stream, energy_sources, CATEGORIES), sums_path, os.path.join(folder, "progress"),
               SUM_KEYS, "year", order=["_cnt_total"]).awaitTermination()
    table = VersionedTable(spark, sums_path)
    sums = table.read().select("*", *[from_nano(f"_nano_{c}").alias(f"_sum_{c}") for c in (*CATEGORIES, "total")])
    return capacity_from_sums(sums, countries)
