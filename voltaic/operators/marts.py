"""Marts: monthly summaries per country, the all-time ranking and CO2 savings.

Measures keep the units of their inputs.  The production and demand marts
name their columns ``*_gwh`` although they hold TWh; ``convert_units``
options and the converted CO2 mart exist for callers who want true units.
Means are fixed to three decimals; shares and ranking means are then
rounded to two in decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.co2 import DEFAULT_GRID_FACTOR, TONNES_PER_CAR, TONNES_PER_TREE, co2_avoided
from voltaic.functions.dates import month_start
from voltaic.functions.rounding import dec3, from_nano, nano_round3, round3, round_dec, sum_nano
from voltaic.operators.ranking import attach_rank, rank_table
from voltaic.operators.staging import COUNTRY_COLS, category_sums, country_dim
from voltaic.session import materialize

MART_KEY = ["country_code", "year_month"]


def production_summary(share: DataFrame, convert_units: bool = False) -> DataFrame:
    """Monthly production per country by category, from ``renewable_share`` rows.

    ``renewable_share`` already holds one row per country and month, so the
    mart is a projection: sums pass through, means are that row's values
    fixed to three decimals, and the share is rounded to two.  The
    ``*_gwh`` totals hold TWh unless ``convert_units`` multiplies them by 1,000.
    """
    k = F.lit(1000.0 if convert_units else 1.0)
    return share.select(
        *COUNTRY_COLS, F.trunc("period", "month").alias("year_month"),
        (F.col("renewable_twh") * k).alias("total_renewable_gwh"),
        (F.col("fossil_twh") * k).alias("total_fossil_gwh"),
        (F.col("nuclear_twh") * k).alias("total_nuclear_gwh"),
        (F.col("total_twh") * k).alias("total_production_gwh"),
        round3("renewable_twh").alias("avg_monthly_renewable_twh"),
        round3("fossil_twh").alias("avg_monthly_fossil_twh"),
        round3("total_twh").alias("avg_monthly_total_twh"),
        round_dec("renewable_share_pct", 2).alias("renewable_share_pct"))


def country_ranking(production: DataFrame) -> DataFrame:
    """All-time statistics per country, ranked by mean share and by renewable total.

    The mean share is unweighted over months and computed in decimal, so it
    does not depend on summation order.  Ties share a rank; nulls rank last.
    """
    stats = production.groupBy(*COUNTRY_COLS).agg(
        F.avg(F.col("renewable_share_pct").cast("decimal(20,2)")).alias("_mean_share"),
        sum_nano("total_production_gwh").alias("_nano_production"),
        F.count("total_production_gwh").alias("_months"),
        from_nano(sum_nano("total_production_gwh")).alias("total_production_gwh"),
        from_nano(sum_nano("total_renewable_gwh")).alias("total_renewable_gwh"))
    stats = stats.select(
        *COUNTRY_COLS,
        F.round(F.round("_mean_share", 3), 2).cast("double").alias("avg_renewable_share_pct"),
        F.round(nano_round3("_nano_production", "_months").cast("decimal(18,3)"), 2).cast("double")
        .alias("avg_monthly_production_gwh"),
        "total_production_gwh", "total_renewable_gwh")
    # One row per country: checkpoint it once; both rank tables read from there.
    stats = materialize(stats)
    share_ranks = rank_table(stats, "avg_renewable_share_pct", "rank_renewable_share")
    total_ranks = rank_table(stats, "total_renewable_gwh", "rank_total_renewable")
    ranked = attach_rank(attach_rank(stats, share_ranks, "avg_renewable_share_pct", "rank_renewable_share"),
                         total_ranks, "total_renewable_gwh", "rank_total_renewable")
    return ranked.select(*COUNTRY_COLS, "avg_renewable_share_pct", "avg_monthly_production_gwh",
                         "total_production_gwh", "total_renewable_gwh",
                         "rank_renewable_share", "rank_total_renewable")


def _equivalents(tons: str) -> list:
    return [F.round(dec3(F.col(tons) / F.lit(TONNES_PER_CAR)), 0).cast("long").alias("equivalent_cars_removed"),
            F.round(dec3(F.col(tons) / F.lit(TONNES_PER_TREE)), 0).cast("long").alias("equivalent_trees_planted")]


def co2_savings(production: DataFrame, factor: float = DEFAULT_GRID_FACTOR,
                convert_units: bool = False) -> DataFrame:
    """CO2 avoided per country and month, with car and tree equivalents.

    By default the factor (tonnes per MWh) is applied to the mart's value as
    it stands, matching the established numbers.  ``convert_units`` first
    turns the TWh into MWh.
    """
    energy = F.col("total_renewable_gwh") * (F.lit(1e6) if convert_units else F.lit(1.0))
    out = production.select(*COUNTRY_COLS, "year_month", "total_renewable_gwh",
                            co2_avoided(energy, factor).alias("co2_avoided_tons"))
    return out.select("*", *_equivalents("co2_avoided_tons"))


def co2_savings_converted_units(production: DataFrame, factor: float = DEFAULT_GRID_FACTOR) -> DataFrame:
    """CO2 savings with TWh turned into GWh and then MWh before the per-MWh factor."""
    out = production.select(
        "country_code", "year_month",
        (F.col("total_renewable_gwh") * F.lit(1000.0)).alias("renewable_gwh"))
    out = out.withColumn("co2_avoided_tons", co2_avoided(F.col("renewable_gwh") * F.lit(1000.0), factor))
    return out.select("*", *_equivalents("co2_avoided_tons"))


def _with_country(sums: DataFrame, countries: DataFrame, cols: list) -> DataFrame:
    return sums.join(country_dim(countries), "country_code").select(
        *COUNTRY_COLS, month_start().alias("year_month"), *cols)


def capacity_summary(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Monthly installed capacity per country: category sums and mean per source row."""
    return capacity_from_sums(category_sums(raw, energy_sources, ["renewable", "fossil"]), countries)


def capacity_from_sums(sums: DataFrame, countries: DataFrame) -> DataFrame:
    """The capacity mart from category sums per country and month."""
    return _with_country(sums, countries, [
        F.col("_sum_renewable").alias("renewable_capacity_gw"),
        F.col("_sum_fossil").alias("fossil_capacity_gw"),
        F.col("_sum_total").alias("total_capacity_gw"),
        nano_round3("_nano_renewable", "_cnt_renewable").alias("avg_renewable_capacity_gw"),
        nano_round3("_nano_total", "_cnt_total").alias("avg_total_capacity_gw")])


def emissions_summary(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Monthly power-sector emissions per country: fossil and total sums and means."""
    sums = category_sums(raw, energy_sources, ["fossil"])
    return _with_country(sums, countries, [
        F.col("_sum_fossil").alias("fossil_emissions_mtco2"),
        F.col("_sum_total").alias("total_emissions_mtco2"),
        nano_round3("_nano_fossil", "_cnt_fossil").alias("avg_fossil_emissions_mtco2"),
        nano_round3("_nano_total", "_cnt_total").alias("avg_total_emissions_mtco2")])


def _country_month(raw: DataFrame, aggs: list) -> DataFrame:
    return raw.where(F.col("value").isNotNull()).groupBy("country_code", "year", "month").agg(*aggs)


def demand_summary(raw: DataFrame, countries: DataFrame, convert_units: bool = False) -> DataFrame:
    """Monthly demand per country: total and mean per row (TWh unless converted)."""
    k = 1000.0 if convert_units else 1.0
    sums = _country_month(raw, [sum_nano("value").alias("_nano"), F.count(F.lit(1)).alias("_n")])
    return _with_country(sums, countries, [
        (from_nano("_nano") * F.lit(k)).alias("total_demand_gwh"),
        (nano_round3("_nano", "_n") * F.lit(k)).alias("avg_monthly_demand_gwh")])


def intensity_summary(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly carbon intensity per country: mean, minimum and maximum."""
    sums = _country_month(raw, [sum_nano("value").alias("_nano"), F.count(F.lit(1)).alias("_n"),
                                F.min("value").alias("_min"), F.max("value").alias("_max")])
    return _with_country(sums, countries, [
        nano_round3("_nano", "_n").alias("avg_intensity_gco2_per_kwh"),
        F.col("_min").alias("min_intensity_gco2_per_kwh"),
        F.col("_max").alias("max_intensity_gco2_per_kwh")])
