"""Staging: clean the raw feed tables and attach dimension attributes.

Rules shared by every staging operator:

* rows with a null ``value`` are dropped; zero and negative values stay;
* source-level feeds (generation, capacity, emissions) keep only leaf series
  (``is_aggregate_series`` false; a null flag is dropped too);
* country and series labels must match a dimension code exactly (inner
  joins, case and spaces count), so unknown codes and mislabelled series
  fall out;
* repeated raw rows and keys all stay; deduplication is the upsert's job.

Dimensions are joined with a size-checked broadcast.  Per-country-month
totals for the share columns are pre-aggregated and joined back with
salting, so a hot country does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.dates import month_start
from voltaic.functions.keys import surrogate_id
from voltaic.functions.rounding import from_nano, nano_round3, round_half_away, to_nano
from voltaic.operators.joins import bounded_broadcast, with_group_sum

COUNTRY_COLS = ["country_code", "country_name", "region"]


def country_dim(countries: DataFrame) -> DataFrame:
    """Countries keyed by ``country_code``, size-checked for broadcast."""
    return bounded_broadcast(countries.select(
        F.col("code").alias("country_code"), F.col("name").alias("country_name"), "region"))


def source_dim(energy_sources: DataFrame) -> DataFrame:
    """Energy sources keyed by ``series_name``, size-checked for broadcast."""
    return bounded_broadcast(energy_sources.select(
        F.col("code").alias("series_name"), F.col("name").alias("source_name"), "category"))


def leaf_rows(raw: DataFrame) -> DataFrame:
    """Rows of leaf series with a value (a null flag or value drops the row)."""
    return raw.where(~F.col("is_aggregate_series") & F.col("value").isNotNull())


def _by_source(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    kept = leaf_rows(raw).drop("country_name")
    return kept.join(source_dim(energy_sources), "series_name").join(country_dim(countries), "country_code")


def _share(measure: str, total: str) -> F.Column:
    return (F.when(F.col(total) > 0, round_half_away(F.col(measure) / F.col(total) * F.lit(100.0), 2))
            .otherwise(F.lit(0.0)))


def stage_rows(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame | None = None) -> DataFrame:
    """The rows a staging operator keeps, with id, dimension attributes and period, but no share.

    For checks that only need which rows survive (ids, categories, coverage,
    freshness), so they do not pay for the share's group totals.  Pass
    ``energy_sources`` for source-level feeds.
    """
    if energy_sources is None:
        return _by_country(raw, countries).select(
            surrogate_id("country_code", "year", "month").alias("id"), *COUNTRY_COLS,
            month_start().alias("period"), "value", "is_aggregate_series", "fetched_at")
    return _by_source(raw, countries, energy_sources).select(
        surrogate_id("country_code", "series_name", "year", "month").alias("id"), *COUNTRY_COLS,
        F.col("series_name").alias("source_series"), "source_name", "category",
        month_start().alias("period"), "value", "is_aggregate_series", "fetched_at")


def _stage_with_share(raw, countries, energy_sources, measure: str, share: str) -> DataFrame:
    joined = _by_source(raw, countries, energy_sources)
    withtot = with_group_sum(joined, ["country_code", "year", "month"], "value", "_month_total")
    return withtot.select(
        surrogate_id("country_code", "series_name", "year", "month").alias("id"),
        *COUNTRY_COLS,
        F.col("series_name").alias("source_series"), "source_name", "category",
        month_start().alias("period"),
        F.col("value").alias(measure),
        _share("value", "_month_total").alias(share),
        "is_aggregate_series", "fetched_at")


def stage_generation(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Clean generation rows, with each row's share of its country-month total."""
    return _stage_with_share(raw, countries, energy_sources, "generation_twh", "share_of_generation_pct")


def stage_emissions(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Clean emissions rows, with each row's share of its country-month total."""
    return _stage_with_share(raw, countries, energy_sources, "emissions_mtco2", "share_of_emissions_pct")


def stage_capacity(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Clean capacity rows; no share and no flag column."""
    joined = _by_source(raw, countries, energy_sources)
    return joined.select(
        surrogate_id("country_code", "series_name", "year", "month").alias("id"),
        *COUNTRY_COLS,
        F.col("series_name").alias("source_series"), "source_name", "category",
        month_start().alias("period"),
        F.col("value").alias("capacity_gw"), "fetched_at")


def _by_country(raw: DataFrame, countries: DataFrame) -> DataFrame:
    kept = raw.where(F.col("value").isNotNull()).drop("country_name")
    return kept.join(country_dim(countries), "country_code")


def stage_demand(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Clean demand rows; aggregate rows stay and the flag is renamed."""
    return _by_country(raw, countries).select(
        surrogate_id("country_code", "year", "month").alias("id"),
        *COUNTRY_COLS, month_start().alias("period"),
        F.col("value").alias("demand_twh"),
        F.col("is_aggregate_series").alias("is_aggregate_entity"), "fetched_at")


def stage_carbon_intensity(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Clean carbon-intensity rows; aggregate rows stay and the flag is not output."""
    return _by_country(raw, countries).select(
        surrogate_id("country_code", "year", "month").alias("id"),
        *COUNTRY_COLS, month_start().alias("period"),
        F.col("value").alias("emissions_intensity_gco2_per_kwh"), "fetched_at")


def category_sums(raw: DataFrame, energy_sources: DataFrame, categories: list[str],
                  keys: list[str] | None = None, means: list[str] | None = None) -> DataFrame:
    """Leaf rows of known series summed per key: one column per category plus the total.

    For each category ``c`` (and ``total``): ``_nano_c`` (exact sum in nano
    units), ``_cnt_c`` (rows) and ``_sum_c`` (the sum as a double).  The
    aggregation runs before any country join, so the shuffle carries one
    partial row per key and map task, whatever the skew.  A category with no
    row gives null, not 0.
    """
    keys = keys or ["country_code", "year", "month"]
    kept = leaf_rows(raw).join(source_dim(energy_sources), "series_name").withColumn("_nano", to_nano("value"))
    aggs = []
    for c in [*categories, "total"]:
        nano = F.col("_nano") if c == "total" else F.when(F.col("category") == c, F.col("_nano"))
        aggs += [F.sum(nano).alias(f"_nano_{c}"), F.count(nano).alias(f"_cnt_{c}")]
    sums = kept.groupBy(*keys).agg(*aggs)
    return sums.select("*", *[from_nano(f"_nano_{c}").alias(f"_sum_{c}") for c in [*categories, "total"]])


def share_from_sums(sums: DataFrame, countries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``renewable_share`` rows from per-country-month category sums.

    The share divides the three-decimal renewable sum by the three-decimal
    total.  It is 0 when the total is not positive and null when there is
    no renewable row.  ``extra`` columns of the sums pass through.
    """
    d_ren, d_tot = nano_round3("_nano_renewable"), nano_round3("_nano_total")
    share = (F.when(F.col("_sum_total") > 0,
                    F.when(F.col("_sum_renewable").isNull() | (d_tot == 0), F.lit(None).cast("double"))
                    .otherwise(round_half_away(d_ren / d_tot * F.lit(100.0), 2)))
             .otherwise(F.lit(0.0)))
    return sums.join(country_dim(countries), "country_code").select(
        *COUNTRY_COLS, month_start().alias("period"),
        F.col("_sum_renewable").alias("renewable_twh"), F.col("_sum_fossil").alias("fossil_twh"),
        F.col("_sum_nuclear").alias("nuclear_twh"), F.col("_sum_total").alias("total_twh"),
        share.alias("renewable_share_pct"), *(extra or []))


def renewable_share(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Generation mix per country and month, with the renewable share.

    Sums cover the rows ``stage_generation`` keeps; they are aggregated
    before the country join, which then only sees one row per country-month.
    """
    return share_from_sums(category_sums(raw, energy_sources, ["renewable", "fossil", "nuclear"]), countries)
