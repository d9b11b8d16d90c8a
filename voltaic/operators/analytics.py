"""Analytical queries over the staged feeds and marts.

Each query aggregates first (partial aggregation keeps the shuffle small
whatever the skew) and only then joins dimensions or compares periods.
Period-to-period comparisons are equi-joins on a shifted month, never
``lag`` over rows, because months may be missing.  Windows are partitioned
by country or group and hold at most one row per month or source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import month_start
from voltaic.functions.rounding import from_nano, to_nano
from voltaic.operators.joins import bounded_broadcast
from voltaic.operators.ranking import rank_desc
from voltaic.operators.staging import category_sums, country_dim, leaf_rows, source_dim

def _month_index(period: str = "period"):
    return F.year(period) * 12 + F.month(period) - 1


def source_month_sums(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Staged rows summed per country, source and month (repeats add up).

    Aggregates leaf rows of known series first, then keeps listed countries
    with a semi join on the much smaller result.
    """
    kept = leaf_rows(raw).join(source_dim(energy_sources), "series_name")
    sums = kept.groupBy("country_code", "series_name", "category", "year", "month").agg(
        from_nano(F.sum(to_nano("value"))).alias("value"))
    listed = bounded_broadcast(countries.select(F.col("code").alias("country_code")))
    return sums.join(listed, "country_code", "left_semi").withColumn("period", month_start())


def rolling_renewable_share(share: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month renewable share per country (missing months stay absent)."""
    idx = share.withColumn("_m", _month_index())
    w = Window.partitionBy("country_code").orderBy("_m").rangeBetween(-(months - 1), 0)
    out = idx.select(
        "country_code", "period",
        F.count(F.lit(1)).over(w).alias("months_in_window"),
        F.coalesce(from_nano(F.sum(to_nano("renewable_twh")).over(w)), F.lit(0.0)).alias("renewable_12m"),
        from_nano(F.sum(to_nano("total_twh")).over(w)).alias("total_12m"))
    return out.withColumn("share_12m_pct", F.when(
        F.col("total_12m") > 0, F.col("renewable_12m") / F.col("total_12m") * F.lit(100.0)))


def yoy_generation_change(sums: DataFrame) -> DataFrame:
    """Year-over-year change per country, source and month, from ``source_month_sums``."""
    cur = sums.select("country_code", F.col("series_name").alias("source_series"), "period",
                      F.col("value").alias("generation_twh"))
    prior = cur.select("country_code", "source_series",
                       F.add_months("period", 12).alias("period"),
                       F.col("generation_twh").alias("prior_twh"))
    out = cur.join(prior, ["country_code", "source_series", "period"], "left")
    change = F.col("generation_twh") - F.col("prior_twh")
    return out.select(
        "country_code", "source_series", "period", "generation_twh", "prior_twh",
        change.alias("change_twh"),
        F.when(F.col("prior_twh") != 0, change / F.col("prior_twh") * F.lit(100.0)).alias("change_pct"))


def top_sources_by_country_year(sums: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` largest sources per country and calendar year, with their share of the year."""
    yearly = sums.groupBy("country_code", "year", "series_name").agg(
        from_nano(F.sum(to_nano("value"))).alias("generation_twh"))
    grp = Window.partitionBy("country_code", "year")
    ordered = grp.orderBy(F.col("generation_twh").desc(), F.col("series_name").asc())
    out = yearly.select(
        "country_code", F.col("year").cast("int").alias("year"),
        F.row_number().over(ordered).cast("int").alias("position"),
        F.col("series_name").alias("source_series"), "generation_twh",
        from_nano(F.sum(to_nano("generation_twh")).over(grp)).alias("_year_total"))
    return out.where(F.col("position") <= top).select(
        "country_code", "year", "position", "source_series", "generation_twh",
        F.when(F.col("_year_total") > 0, F.col("generation_twh") / F.col("_year_total") * F.lit(100.0))
        .alias("share_of_year_pct"))


def best_renewable_month(production: DataFrame) -> DataFrame:
    """Each country's highest renewable share, its earliest month and how many months hold it."""
    rows = production.where(F.col("renewable_share_pct").isNotNull())
    best = rows.groupBy("country_code").agg(F.max("renewable_share_pct").alias("best_share_pct"))
    at_best = rows.join(best, "country_code").where(F.col("renewable_share_pct") == F.col("best_share_pct"))
    return at_best.groupBy("country_code", "best_share_pct").agg(
        F.min("year_month").alias("best_month"), F.count(F.lit(1)).alias("months_at_best")
    ).select("country_code", "best_month", "best_share_pct", "months_at_best")


def capacity_factor(generation_sums: DataFrame, capacity_sums: DataFrame) -> DataFrame:
    """Share of the month's hours each source ran at full installed capacity.

    TWh become MWh (x 1e6) and GW become MW (x 1e3) over the month's hours.
    Values above 100 stay; they point at bad data.
    """
    g = generation_sums.select("country_code", F.col("series_name").alias("source_series"), "period",
                               F.col("value").alias("generation_twh"))
    c = capacity_sums.select("country_code", F.col("series_name").alias("source_series"), "period",
                             F.col("value").alias("capacity_gw"))
    out = g.join(c, ["country_code", "source_series", "period"])
    hours = (F.dayofmonth(F.last_day("period")) * 24).cast("int")
    out = out.withColumn("hours", hours)
    return out.withColumn("capacity_factor_pct", F.when(
        F.col("capacity_gw") > 0,
        F.col("generation_twh") * F.lit(1e6) / (F.col("capacity_gw") * F.lit(1e3) * F.col("hours")) * F.lit(100.0)))


def implied_emission_factors(generation_sums: DataFrame, emissions_sums: DataFrame,
                             grid_factor: float = 0.45) -> DataFrame:
    """Emissions over generation per country, source and month, in tonnes CO2 per MWh.

    MtCO2 per TWh equals tonnes per MWh.  ``factor_vs_grid`` compares the
    source's own factor with the flat grid factor the CO2 marts assume;
    both are null when generation is not positive.
    """
    g = generation_sums.select("country_code", F.col("series_name").alias("source_series"), "category",
                               "period", F.col("value").alias("generation_twh"))
    e = emissions_sums.select("country_code", F.col("series_name").alias("source_series"), "period",
                              F.col("value").alias("emissions_mtco2"))
    out = g.join(e, ["country_code", "source_series", "period"])
    factor = F.when(F.col("generation_twh") > 0, F.col("emissions_mtco2") / F.col("generation_twh"))
    return out.select("country_code", "source_series", "category", "period", "generation_twh",
                      "emissions_mtco2", factor.alias("tco2_per_mwh"),
                      (factor / F.lit(float(grid_factor))).alias("factor_vs_grid"))


def implied_intensity_gap(emissions: DataFrame, share: DataFrame, intensity: DataFrame) -> DataFrame:
    """Reported carbon intensity against emissions over generation, per country and month."""
    e = emissions.select("country_code", "year_month", "total_emissions_mtco2")
    g = share.select("country_code", F.col("period").alias("year_month"), "total_twh")
    i = intensity.select("country_code", "year_month",
                         F.col("avg_intensity_gco2_per_kwh").alias("reported_gco2_per_kwh"))
    out = e.join(g, ["country_code", "year_month"]).join(i, ["country_code", "year_month"])
    implied = F.when(F.col("total_twh") > 0,
                     F.col("total_emissions_mtco2") / F.col("total_twh") * F.lit(1000.0))
    out = out.select("country_code", "year_month", implied.alias("implied_gco2_per_kwh"),
                     "reported_gco2_per_kwh")
    gap = F.when((F.col("reported_gco2_per_kwh") != 0) & F.col("implied_gco2_per_kwh").isNotNull(),
                 (F.col("implied_gco2_per_kwh") - F.col("reported_gco2_per_kwh"))
                 / F.col("reported_gco2_per_kwh") * F.lit(100.0))
    return out.withColumn("gap_pct", gap)


def demand_generation_balance(demand: DataFrame, production: DataFrame) -> DataFrame:
    """Demand minus domestic generation per country and month (full outer match)."""
    d = demand.select("country_code", "year_month", F.col("total_demand_gwh").alias("demand_twh"))
    p = production.select("country_code", "year_month", F.col("total_production_gwh").alias("generation_twh"))
    out = d.join(p, ["country_code", "year_month"], "full_outer")
    return out.select("country_code", "year_month", "demand_twh", "generation_twh",
                      (F.col("demand_twh") - F.col("generation_twh")).alias("net_import_twh"))


def revision_history(raw: DataFrame) -> DataFrame:
    """Keys whose value was revised: counts, first and last values and the spread.

    One aggregation per key; first and last values come from ordered structs
    (latest fetch wins, ties to the greater value), so no window holds a key.
    """
    key = ["country_code", "series_name", "year", "month"]
    has = F.col("value").isNotNull()
    first = F.min(F.when(has, F.struct(F.col("fetched_at"), (-F.col("value")).alias("v"))))
    last = F.max(F.when(has, F.struct(F.col("fetched_at"), F.col("value").alias("v"))))
    g = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_values"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        first.alias("_first"), last.alias("_last"),
        (F.max("value") - F.min("value")).alias("max_abs_change"))
    return g.where(F.col("n_values") >= 2).select(
        *key, "n_rows", "n_values", "first_fetched_at", "last_fetched_at",
        (-F.col("_first.v")).alias("first_value"), F.col("_last.v").alias("last_value"),
        "max_abs_change")


def annual_source_mix(sums: DataFrame) -> DataFrame:
    """Annual generation per country and category, with each category's share of the year."""
    yearly = sums.groupBy("country_code", "year", "category").agg(
        from_nano(F.sum(to_nano("value"))).alias("generation_twh"),
        F.count_distinct("month").alias("months_reported"))
    total = from_nano(F.sum(to_nano("generation_twh")).over(Window.partitionBy("country_code", "year")))
    out = yearly.withColumn("_total", total)
    return out.select(
        "country_code", F.col("year").cast("int").alias("year"), "category", "generation_twh",
        "months_reported",
        F.when(F.col("_total") > 0, F.col("generation_twh") / F.col("_total") * F.lit(100.0)).alias("share_pct"))


def region_monthly_mix(raw: DataFrame, countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Generation mix and renewable share per region and month (a ratio of sums)."""
    per_country = category_sums(raw, energy_sources, ["renewable", "fossil", "nuclear"])
    with_region = per_country.join(country_dim(countries).select("country_code", "region"), "country_code")
    g = with_region.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("n_countries"),
        *[from_nano(F.sum(f"_nano_{c}")).alias(f"{c}_twh") for c in ("renewable", "fossil", "nuclear", "total")])
    share = F.when(F.col("total_twh") > 0,
                   F.coalesce(F.col("renewable_twh"), F.lit(0.0)) / F.col("total_twh") * F.lit(100.0))
    return g.select("region", month_start().alias("period"), "n_countries", "renewable_twh",
                    "fossil_twh", "nuclear_twh", "total_twh", share.alias("renewable_share_pct"))


def co2_avoided_by_region(co2: DataFrame) -> DataFrame:
    """CO2 avoided per region and calendar year, from the monthly CO2 mart."""
    return co2.groupBy("region", F.year("year_month").cast("int").alias("year")).agg(
        F.sum("total_renewable_gwh").alias("total_renewable_gwh"),
        F.sum("co2_avoided_tons").alias("co2_avoided_tons"),
        F.count(F.lit(1)).alias("n_country_months"))


def approx_intensity_quantiles(intensity_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of intensity per region and year.

    ``percentile_approx`` merges mergeable sketches, so a huge region is
    summarised map-side; the rank error is at most 1/accuracy of the rows.
    """
    return intensity_rows.groupBy("region", F.year("period").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("emissions_intensity_gco2_per_kwh", [0.5, 0.9], accuracy).alias("_q")
    ).select("region", "year", "n_rows", F.col("_q")[0].alias("p50_gco2_per_kwh"),
             F.col("_q")[1].alias("p90_gco2_per_kwh"))


def approx_distinct_keys(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (series, year, month) keys per raw table and country.

    HyperLogLog++ sketches merge map-side; a struct keeps null parts as values.
    """
    out = None
    for name, df in tables.items():
        g = df.groupBy("country_code").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(F.struct("series_name", "year", "month"), rsd).alias("approx_distinct_keys"))
        g = g.select(F.lit(name).alias("dataset"), "*")
        out = g if out is None else out.unionByName(g)
    return out.withColumn("ratio", F.col("n_rows") / F.col("approx_distinct_keys"))


def monthly_share_rank(production: DataFrame) -> DataFrame:
    """Rank of each country's renewable share within its month, and last month's rank."""
    ranked = rank_desc(production.select("country_code", "year_month", "renewable_share_pct"),
                       "renewable_share_pct", "share_rank", partition_by=["year_month"])
    sizes = production.groupBy("year_month").agg(F.count(F.lit(1)).alias("n_countries"))
    prior = ranked.select("country_code", F.add_months("year_month", 1).alias("year_month"),
                          F.col("share_rank").alias("prior_rank"))
    return (ranked.join(sizes, "year_month").join(prior, ["country_code", "year_month"], "left")
            .select("country_code", "year_month", "renewable_share_pct", "share_rank",
                    "n_countries", "prior_rank"))


def feed_coverage_matrix(staged: dict[str, DataFrame]) -> DataFrame:
    """Which staged feeds hold rows for each country and month.

    ``staged`` maps a flag name (generation, capacity, demand, emissions,
    intensity) to rows with ``country_code`` and ``period``.
    """
    names = list(staged)
    union = None
    for name, df in staged.items():
        part = df.select("country_code", "period", F.lit(name).alias("_feed")).distinct()
        union = part if union is None else union.unionByName(part)
    flags = [F.max(F.col("_feed") == n).alias(f"has_{n}") for n in names]
    g = union.groupBy("country_code", "period").agg(*flags)
    n_feeds = sum((F.col(f"has_{n}").cast("int") for n in names), F.lit(0))
    return g.withColumn("n_feeds", n_feeds.cast("int"))


def missing_months(share: DataFrame) -> DataFrame:
    """Runs of absent months between each country's first and last reported month."""
    idx = share.select("country_code", _month_index().alias("_m")).distinct()
    w = Window.partitionBy("country_code").orderBy("_m")
    gaps = idx.withColumn("_next", F.lead("_m").over(w)).where(F.col("_next") - F.col("_m") > 1)
    start = F.col("_m") + 1
    return gaps.select(
        "country_code",
        F.make_date(F.floor(start / 12).cast("int"), (start % 12 + 1).cast("int"), F.lit(1)).alias("gap_start"),
        (F.col("_next") - F.col("_m") - 1).cast("int").alias("gap_months"))
