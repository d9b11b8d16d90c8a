"""Named table scans with declared schemas.

Tables are Parquet files or folders named ``<name>.parquet`` under a data
folder.  Reading with the declared schema keeps types stable and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import (COUNTRIES_SCHEMA, ENERGY_SOURCES_SCHEMA, FEEDS, PAYLOADS_SCHEMA,
                             RAW_SCHEMA, FeedSpec)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, feed: str | FeedSpec) -> DataFrame:
    """One of the five raw feed tables, by feed name or spec."""
    spec = feed if isinstance(feed, FeedSpec) else FEEDS[feed]
    return read_table(spark, data_dir, spec.table, RAW_SCHEMA)


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries", COUNTRIES_SCHEMA)


def read_energy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_sources", ENERGY_SOURCES_SCHEMA)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads", PAYLOADS_SCHEMA)


def read_csv_dimension(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dimension shipped as CSV with a header row, read with declared types."""
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")


def load_dimensions(countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Both dimensions in one listing, with a flag on codes that repeat.

    Fails when a code is null, because every fact join keys on it.  Values
    pass through unchanged.
    """
    nulls = (countries.select(F.count_if(F.col("code").isNull()).alias("n"))
             .unionByName(energy_sources.select(F.count_if(F.col("code").isNull()).alias("n")))
             .agg(F.sum("n")).first()[0])
    if nulls:
        raise ValueError(f"dimension code column holds {nulls} null value(s)")
    listing = (countries.select(F.lit("countries").alias("dimension"), "code", "name",
                                F.col("region").alias("attribute"))
               .unionByName(energy_sources.select(F.lit("energy_sources").alias("dimension"),
                                                  "code", "name",
                                                  F.col("category").alias("attribute"))))
    repeats = (listing.groupBy("dimension", "code").count()
               .select("dimension", "code", (F.col("count") > 1).alias("duplicate_code")))
    return listing.join(repeats, ["dimension", "code"], "left").select(
        "dimension", "code", "name", "attribute", "duplicate_code")
