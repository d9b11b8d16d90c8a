"""Declared schemas and the per-feed specification.

One explicit StructType per input; feeds differ only in the measure key of
their JSON records, whether the series label is constant, the columns of
their key, and the limits the quality checks apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_COLUMNS = ["country_code", "country_name", "year", "month", "series_name",
               "value", "is_aggregate_series", "fetched_at"]

RAW_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("is_aggregate_series", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
])

ENERGY_SOURCES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
])

EMISSION_FACTORS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("tco2_per_mwh", T.DoubleType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A response body: records are kept as string maps so that an absent key and
# a key sent as JSON null stay apart.
BODY_SCHEMA = "struct<data:array<map<string,string>>>"

# The keys of a record that the loader reads; the measure key depends on the feed.
RECORD_FIELDS = ["entity", "entity_code", "date", "series", "is_aggregate_series"]

CATEGORIES = ["renewable", "fossil", "nuclear", "other"]


@dataclass(frozen=True)
class FeedSpec:
    name: str                     # feed name as landed responses spell it
    table: str                    # raw table name
    measure: str                  # JSON key of the measure
    constant_series: str | None   # fixed series label, or None to read `series`
    variable: str                 # what the measure is, for record validation
    unit: str                     # unit of the measure
    freshness_months: int         # allowed age of a country's latest period
    first_period: tuple[int, int]  # earliest valid (year, month)

    @property
    def key(self) -> list[str]:
        if self.constant_series is None:
            return ["country_code", "series_name", "year", "month"]
        return ["country_code", "year", "month"]

    @property
    def by_source(self) -> bool:
        return self.constant_series is None


FEEDS: dict[str, FeedSpec] = {
    "generation": FeedSpec("generation", "raw_monthly_generation", "generation_twh", None,
                           "Generation", "TWh", 3, (2000, 1)),
    "capacity": FeedSpec("capacity", "raw_monthly_capacity", "capacity_gw", None,
                         "Capacity", "GW", 12, (2016, 1)),
    "demand": FeedSpec("demand", "raw_monthly_demand", "demand_twh", "Demand",
                       "Demand", "TWh", 3, (2000, 1)),
    "emissions": FeedSpec("emissions", "raw_monthly_emissions", "emissions_mtco2", None,
                          "Emissions", "MtCO2", 12, (2000, 1)),
    "carbon_intensity": FeedSpec("carbon_intensity", "raw_monthly_carbon_intensity",
                                 "emissions_intensity_gco2_per_kwh", "Carbon Intensity",
                                 "Carbon Intensity", "gCO2/kWh", 12, (2000, 1)),
}

RAW_TABLES = [spec.table for spec in FEEDS.values()]


def feed_for_table(table: str) -> FeedSpec:
    for spec in FEEDS.values():
        if spec.table == table:
            return spec
    raise KeyError(table)
