"""Cleanest and dirtiest country of each region and month, kept current while corrected values stream in.

A least or greatest value can't be taken back once it is replaced.  So the
stream keeps the current row of every country and month, and computes the
months that a micro-batch touches again from those.  Both tables change in one
commit; a micro-batch that a restart repeats gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.rounding import from_nano, sum_nano
from voltaic.operators.staging import country_dim
from voltaic.operators.upsert import latest_per_key
from voltaic.plans.versions import TableSet
from voltaic.schemas import RAW_SCHEMA
from voltaic.session import materialize
from voltaic.streaming.common import read_stream

KEYS = ["country_code", "year", "month"]
COLUMNS = ["region", "year_month", "n_countries", "mean_gco2_per_kwh", "lowest_gco2_per_kwh", "lowest_country", "highest_gco2_per_kwh", "highest_country"]


def regional_extremes(current: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per region and month over one current row per country and month; a null value doesn't count."""
    known = current.where("value is not null").join(country_dim(countries), "country_code")
    lowest, highest = F.min(F.struct("value", "country_code")), F.min(F.struct((-F.col("value")).alias("value"), "country_code"))
    return (known.groupBy("region", "year", F.make_date("year", "month", F.lit(1)).alias("year_month"))
            .agg(F.count("*").alias("n_countries"), (from_nano(sum_nano("value")) / F.count("*")).alias("mean_gco2_per_kwh"), lowest.alias("low"), highest.alias("high"))
            .select("year", "region", "year_month", "n_countries", "mean_gco2_per_kwh", F.col("low.value").alias("lowest_gco2_per_kwh"),
                    F.col("low.country_code").alias("lowest_country"), (F.lit(0.0) - F.col("high.value")).alias("highest_gco2_per_kwh"),
                    F.col("high.country_code").alias("highest_country")))


def apply_corrections(store: TableSet, batch: DataFrame, countries: DataFrame) -> None:
    """Merge raw rows into the current values and compute the months they touch again."""
    rows = materialize(latest_per_key(batch.select(*KEYS, "fetched_at", "value"), KEYS))
    years = [str(row[0]) for row in rows.select("year").distinct().collect()]
    if "current" not in store.tables:
        store.replace("current", rows.limit(0), F.col("year"))
        store.replace("regions", regional_extremes(rows.limit(0), countries), F.col("year"))
    # An older row may come later, so the batch is held against what is stored.
    current = store.replace("current", latest_per_key(store.read("current", years).unionByName(rows), KEYS), F.col("year"), years)
    months = rows.select("year", "month").distinct()
    fresh = regional_extremes(current.where(F.col("year").isin([int(y) for y in years])).join(F.broadcast(months), ["year", "month"], "left_semi"), countries)
    touched = months.select(F.make_date("year", "month", F.lit(1)).alias("year_month"))
    kept = store.read("regions", years).join(F.broadcast(touched), "year_month", "left_anti").select(*fresh.columns)
    store.replace("regions", kept.union(fresh), F.col("year"), years)
    store.publish()


def run_intensity_stream(spark: SparkSession, raw_path: str, countries: DataFrame, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the carbon-intensity rows that arrived since the last call; return the regional table kept in ``folder``."""
    tables = os.path.join(folder, "tables")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        apply_corrections(TableSet(batch.sparkSession, tables), batch, countries)

    stream = read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)
    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(folder, "progress"))
     .trigger(availableNow=True).start().awaitTermination())
    return TableSet(spark, tables).read("regions").select(*COLUMNS)
