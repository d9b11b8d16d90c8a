"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``: the five raw feed
tables, ``countries``, ``energy_sources`` and ``feed_payloads``.  Jobs that
replace a stored table write it under the session's output folder (see
``voltaic.session.output_dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.co2 import DEFAULT_GRID_FACTOR
from voltaic.operators import analytics, marts, quality, reports, staging, validation
from voltaic.operators import clustering, forecast, history, neighbours
from voltaic.operators.joins import bounded_broadcast
from voltaic.operators.rulesets import CONTRACTS, MODEL_TESTS
from voltaic.plans import dashboard, incremental, ingest
from voltaic.plans.storage import files_mark, table_folder, write_table
from voltaic.plans.typed_tables import TypedTables
from voltaic.plans.versions import TableSet, VersionedTable
from voltaic.schemas import EMISSION_FACTORS_SCHEMA, FEEDS, RAW_COLUMNS, RAW_TABLES
from voltaic.session import materialize
from voltaic.sources import payloads as payload_source
from voltaic.sources import tables
from voltaic.sources.recorded import fetched_responses
from voltaic.sources.tables import read_countries, read_energy_sources, read_payloads, read_raw, read_table
from voltaic.streaming import capacity, freshness, ingest_stream, intensity, production, silence

STAGE_NAMES = {"generation": "stage_generation", "capacity": "stage_capacity", "demand": "stage_demand",
               "emissions": "stage_emissions", "carbon_intensity": "stage_carbon_intensity"}


class Inputs:
    """Lazily read tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, raw_paths: dict[str, str] | None = None,
                 marts: dict[str, DataFrame] | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.raw_paths = raw_paths or {}
        self.stored_marts = marts if marts is not None else {}

    def raw(self, feed: str) -> DataFrame:
        if feed in self.raw_paths:
            return self.spark.read.parquet(self.raw_paths[feed]).select(*RAW_COLUMNS)
        return read_raw(self.spark, self.data_dir, feed)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {spec.table: self.raw(name) for name, spec in FEEDS.items()}

    @property
    def countries(self) -> DataFrame:
        return read_countries(self.spark, self.data_dir)

    @property
    def sources(self) -> DataFrame:
        return read_energy_sources(self.spark, self.data_dir)

    @property
    def payloads(self) -> DataFrame:
        return read_payloads(self.spark, self.data_dir)

    # staged feeds and marts, built lazily from the raw tables
    def stage(self, feed: str) -> DataFrame:
        if feed == "generation":
            return staging.stage_generation(self.raw(feed), self.countries, self.sources)
        if feed == "capacity":
            return staging.stage_capacity(self.raw(feed), self.countries, self.sources)
        if feed == "emissions":
            return staging.stage_emissions(self.raw(feed), self.countries, self.sources)
        if feed == "demand":
            return staging.stage_demand(self.raw(feed), self.countries)
        return staging.stage_carbon_intensity(self.raw(feed), self.countries)

    def kept(self, feed: str) -> DataFrame:
        """Rows the staging of ``feed`` keeps, without share columns."""
        spec = FEEDS[feed]
        return staging.stage_rows(self.raw(feed), self.countries, self.sources if spec.by_source else None)

    def share(self) -> DataFrame:
        return staging.renewable_share(self.raw("generation"), self.countries, self.sources)

    def production(self) -> DataFrame:
        if "production_summary" in self.stored_marts:
            return self.stored_marts["production_summary"]
        return marts.production_summary(self.share())

    def source_sums(self, feed: str = "generation") -> DataFrame:
        return analytics.source_month_sums(self.raw(feed), self.countries, self.sources)

    def mart(self, name: str) -> DataFrame:
        if name in self.stored_marts:
            return self.stored_marts[name]
        if name == "production_summary":
            return self.production()
        if name == "country_ranking":
            return marts.country_ranking(self.production())
        if name == "co2_savings":
            return marts.co2_savings(self.production())
        if name == "capacity_summary":
            return marts.capacity_summary(self.raw("capacity"), self.countries, self.sources)
        if name == "demand_summary":
            return marts.demand_summary(self.raw("demand"), self.countries)
        if name == "emissions_summary":
            return marts.emissions_summary(self.raw("emissions"), self.countries, self.sources)
        if name == "intensity_summary":
            return marts.intensity_summary(self.raw("carbon_intensity"), self.countries)
        raise KeyError(name)

    def load_date(self) -> dt.date:
        """The freshness clock: ``voltaic.freshness.asOf`` when set, else the latest raw generation fetch date."""
        configured = self.spark.conf.get("voltaic.freshness.asOf", None)
        if configured:
            return dt.date.fromisoformat(configured)
        value = self.raw("generation").agg(F.max("fetched_at")).first()[0]
        if value is None:
            raise ValueError("raw_monthly_generation is empty: set voltaic.freshness.asOf to the date to check against")
        return value.date()


def _state_folder(spark: SparkSession, job: str, data_dir: str, *start: DataFrame) -> str:
    """The folder where a stateful job over ``data_dir`` keeps its state between calls.

    ``start`` are the tables that the state starts from: when their files change, so
    does the folder, and the job starts anew from them.
    """
    mark = [files_mark(*start)] if start else []
    return table_folder(spark, "state", job, hashlib.md5(data_dir.rstrip("/").encode()).hexdigest(), *mark)


# -- staging -----------------------------------------------------------------

def stage_generation(spark, data_dir):
    """Clean generation rows with each row's share of its country-month total."""
    return Inputs(spark, data_dir).stage("generation")


def stage_capacity(spark, data_dir):
    """Clean capacity rows with country and source attributes."""
    return Inputs(spark, data_dir).stage("capacity")


def stage_demand(spark, data_dir):
    """Clean demand rows, aggregate rows kept, with country attributes."""
    return Inputs(spark, data_dir).stage("demand")


def stage_emissions(spark, data_dir):
    """Clean emissions rows with each row's share of its country-month total."""
    return Inputs(spark, data_dir).stage("emissions")


def stage_carbon_intensity(spark, data_dir):
    """Clean carbon-intensity rows, aggregate rows kept, with country attributes."""
    return Inputs(spark, data_dir).stage("carbon_intensity")


def renewable_share(spark, data_dir):
    """Generation mix per country and month with the renewable share."""
    return Inputs(spark, data_dir).share()


def surrogate_keys(spark, data_dir):
    """The staging row id of every raw generation row."""
    from voltaic.functions.keys import surrogate_id
    raw = Inputs(spark, data_dir).raw("generation")
    return raw.select(surrogate_id("country_code", "series_name", "year", "month").alias("id"),
                      "country_code", "series_name", "year", "month")


def latest_raw_values(spark, data_dir):
    """Raw generation reduced to one row per key, the most recently fetched."""
    from voltaic.operators.upsert import latest_raw_values as reduce_latest
    return reduce_latest(Inputs(spark, data_dir).raw("generation"))


def load_dimensions(spark, data_dir):
    """Both dimensions read with declared types, keys checked."""
    i = Inputs(spark, data_dir)
    return tables.load_dimensions(i.countries, i.sources)


# -- marts (each replaces its stored table) ---------------------------------

def _mart_job(name):
    def job(spark, data_dir):
        return write_table(Inputs(spark, data_dir).mart(name), name)
    job.__name__ = name
    job.__doc__ = f"Build the {name.replace('_', ' ')} mart and replace its stored table."
    return job


production_summary = _mart_job("production_summary")
country_ranking = _mart_job("country_ranking")
capacity_summary = _mart_job("capacity_summary")
demand_summary = _mart_job("demand_summary")
emissions_summary = _mart_job("emissions_summary")
intensity_summary = _mart_job("intensity_summary")


def co2_savings(spark, data_dir, factor: float = DEFAULT_GRID_FACTOR):
    """Build the co2 savings mart at a grid factor and replace its stored table."""
    return write_table(marts.co2_savings(Inputs(spark, data_dir).production(), factor), "co2_savings")


def co2_savings_converted_units(spark, data_dir, factor: float = DEFAULT_GRID_FACTOR):
    """CO2 savings with TWh converted to MWh before the per-MWh factor."""
    return marts.co2_savings_converted_units(Inputs(spark, data_dir).production(), factor)


# -- reports -------------------------------------------------------------------

def latest_kpis(spark, data_dir):
    """Headline figures of the latest month."""
    return reports.latest_kpis(Inputs(spark, data_dir).production())


def kpi_labels(spark, data_dir):
    """Display text of the headline figures."""
    return reports.kpi_labels(reports.latest_kpis(Inputs(spark, data_dir).production()))


def country_timeseries(spark, data_dir, codes=None, start=None, end=None):
    """Monthly production series of the chosen countries (default: every listed one)."""
    i = Inputs(spark, data_dir)
    chosen = i.countries.select("code") if codes is None else codes
    return reports.country_timeseries(i.production(), chosen, start, end)


def ranking_report(spark, data_dir):
    """Country comparison table in share-rank order."""
    return reports.ranking_report(Inputs(spark, data_dir).mart("country_ranking"))


def co2_report(spark, data_dir):
    """CO2 savings table, newest month first."""
    return reports.co2_report(Inputs(spark, data_dir).mart("co2_savings"))


def filtered_report(spark, data_dir, name_text=None, share_min=None, share_max=None):
    """Production rows filtered by name text and share range (no filter by default)."""
    return reports.filtered_report(Inputs(spark, data_dir).production(), name_text, share_min, share_max)


# -- analytics -----------------------------------------------------------------

def rolling_renewable_share(spark, data_dir):
    """Trailing twelve-month renewable share per country."""
    return analytics.rolling_renewable_share(Inputs(spark, data_dir).share())


def yoy_generation_change(spark, data_dir):
    """Year-over-year generation change per country, source and month."""
    return analytics.yoy_generation_change(Inputs(spark, data_dir).source_sums())


def top_sources_by_country_year(spark, data_dir):
    """Three largest sources per country and year."""
    return analytics.top_sources_by_country_year(Inputs(spark, data_dir).source_sums())


def best_renewable_month(spark, data_dir):
    """Each country's month with its highest renewable share."""
    return analytics.best_renewable_month(Inputs(spark, data_dir).production())


def capacity_factor(spark, data_dir):
    """Generation over installed capacity times hours, per country, source and month."""
    i = Inputs(spark, data_dir)
    return analytics.capacity_factor(i.source_sums("generation"), i.source_sums("capacity"))


def implied_intensity_gap(spark, data_dir):
    """Reported against implied carbon intensity per country and month."""
    i = Inputs(spark, data_dir)
    return analytics.implied_intensity_gap(i.mart("emissions_summary"), i.share(), i.mart("intensity_summary"))


def implied_emission_factors(spark, data_dir):
    """Emissions over generation per country, source and month (tCO2/MWh)."""
    i = Inputs(spark, data_dir)
    return analytics.implied_emission_factors(i.source_sums("generation"), i.source_sums("emissions"))


def demand_generation_balance(spark, data_dir):
    """Demand minus generation per country and month."""
    i = Inputs(spark, data_dir)
    return analytics.demand_generation_balance(i.mart("demand_summary"), i.production())


def revision_history(spark, data_dir):
    """Revised raw generation values, per key."""
    return analytics.revision_history(Inputs(spark, data_dir).raw("generation"))


def annual_source_mix(spark, data_dir):
    """Annual generation per country and category with shares."""
    return analytics.annual_source_mix(Inputs(spark, data_dir).source_sums())


def region_monthly_mix(spark, data_dir):
    """Generation mix and renewable share per region and month."""
    i = Inputs(spark, data_dir)
    return analytics.region_monthly_mix(i.raw("generation"), i.countries, i.sources)


def co2_avoided_by_region(spark, data_dir, factor: float = DEFAULT_GRID_FACTOR):
    """CO2 avoided per region and year at a grid factor."""
    return analytics.co2_avoided_by_region(marts.co2_savings(Inputs(spark, data_dir).production(), factor))


def approx_intensity_quantiles(spark, data_dir):
    """Approximate median and p90 of intensity per region and year."""
    return analytics.approx_intensity_quantiles(Inputs(spark, data_dir).stage("carbon_intensity"))


def approx_distinct_keys(spark, data_dir):
    """Approximate distinct raw keys per table and country."""
    return analytics.approx_distinct_keys(Inputs(spark, data_dir).raw_tables())


def monthly_share_rank(spark, data_dir):
    """Rank of each country's share within its month, with last month's rank."""
    return analytics.monthly_share_rank(Inputs(spark, data_dir).production())


def feed_coverage_matrix(spark, data_dir):
    """Which staged feeds hold each country and month."""
    i = Inputs(spark, data_dir)
    staged = {"generation": i.kept("generation"), "capacity": i.kept("capacity"),
              "demand": i.kept("demand"), "emissions": i.kept("emissions"),
              "intensity": i.kept("carbon_intensity")}
    return analytics.feed_coverage_matrix(staged).select(
        "country_code", "period", "has_generation", "has_capacity", "has_demand", "has_emissions",
        "has_intensity", "n_feeds")


def missing_months(spark, data_dir):
    """Gaps in each country's monthly generation series."""
    return analytics.missing_months(Inputs(spark, data_dir).share())


def country_mix_clusters(spark, data_dir, k: int = 3):
    """Countries grouped into ``k`` clusters by normalised generation mix."""
    i = Inputs(spark, data_dir)
    return clustering.country_mix_clusters(i.source_sums(), i.sources, k=k)


def demand_forecast(spark, data_dir, horizon: int = 12):
    """Monthly demand forecast per country for the next ``horizon`` months."""
    return forecast.forecast_demand(Inputs(spark, data_dir).mart("demand_summary"), horizon=horizon)


def mix_similarity_neighbours(spark, data_dir, k: int = 3):
    """The ``k`` countries with the most similar all-time generation mix, per country."""
    i = Inputs(spark, data_dir)
    return neighbours.mix_similarity_neighbours(i.source_sums(), k=k)


def production_vintages(spark, data_dir):
    """Generation and renewable share per country and month as known after each month of loading."""
    i = Inputs(spark, data_dir)
    return history.production_vintages(i.raw("generation"), i.countries, i.sources)


def complete_emissions_series(spark, data_dir, factors_path=None):
    """Monthly emissions per country without holes; ``factors_path`` may name a CSV file with ``code,tco2_per_mwh``."""
    i = Inputs(spark, data_dir)
    factors = tables.read_csv_dimension(spark, factors_path, EMISSION_FACTORS_SCHEMA) if factors_path else None
    return history.complete_emissions_series(i.raw("generation"), i.mart("emissions_summary"), i.countries, i.sources, factors)


def emissions_change_drivers(spark, data_dir):
    """Why each country's emissions changed over twelve months."""
    i = Inputs(spark, data_dir)
    return history.emissions_change_drivers(i.raw("generation"), i.raw("emissions"), i.countries, i.sources)


# -- quality -------------------------------------------------------------------

def check_not_null(spark, data_dir):
    """Null counts per column of the five raw tables."""
    return quality.check_not_null(Inputs(spark, data_dir).raw_tables())


def check_repeated_keys(spark, data_dir):
    """Raw keys held by more than one row."""
    return quality.check_repeated_keys(Inputs(spark, data_dir).raw_tables())


def check_unique_ids(spark, data_dir):
    """Staged generation ids held by more than one row."""
    return quality.check_unique_ids(Inputs(spark, data_dir).kept("generation"))


def check_orphans(spark, data_dir):
    """Raw codes and series labels missing from their dimension."""
    i = Inputs(spark, data_dir)
    return quality.check_orphans(i.raw_tables(), i.countries, i.sources)


def check_value_ranges(spark, data_dir):
    """Negative measures and too-early periods per raw table."""
    return quality.check_value_ranges(Inputs(spark, data_dir).raw_tables())


def check_code_format(spark, data_dir):
    """Country codes that are not three capital letters, per raw table."""
    return quality.check_code_format(Inputs(spark, data_dir).raw_tables())


def check_accepted_values(spark, data_dir):
    """Categories and flags outside their allowed values, per staged dataset."""
    i = Inputs(spark, data_dir)
    return quality.check_accepted_values({"stage_generation": i.kept("generation"),
                                          "stage_capacity": i.kept("capacity").drop("is_aggregate_series"),
                                          "stage_emissions": i.kept("emissions")})


def check_total_covers_subtotals(spark, data_dir):
    """Country-months whose total is below a category subtotal."""
    return quality.check_total_covers_subtotals(Inputs(spark, data_dir).share())


def check_freshness(spark, data_dir, as_of=None):
    """Latest period per staged feed and country against its allowed age.

    Without ``as_of`` the date of the latest raw generation fetch is used.
    """
    i = Inputs(spark, data_dir)
    as_of = as_of or i.load_date()
    staged = {STAGE_NAMES[f]: (i.kept(f).select("country_code", "period"), FEEDS[f].freshness_months)
              for f in FEEDS}
    return quality.check_freshness(staged, as_of)


def check_negative_production(spark, data_dir):
    """Production rows with a negative total."""
    return quality.check_negative_production(Inputs(spark, data_dir).production())


def reconcile_stored_with_landed(spark, data_dir):
    """Keys of the stored raw tables held against those of the landed responses."""
    i = Inputs(spark, data_dir)
    return history.reconcile(i.raw_tables(), payload_source.normalise_records(i.payloads))


def check_row_counts(spark, data_dir):
    """Row counts of the raw tables and dimensions."""
    i = Inputs(spark, data_dir)
    return quality.check_row_counts({**i.raw_tables(), "countries": i.countries, "energy_sources": i.sources})


def _model_tables(i: Inputs) -> dict[str, DataFrame]:
    """Staged feeds and marts; the production mart, which two others are built from, is stored once."""
    i.stored_marts.setdefault("production_summary", materialize(i.production()))
    tables = {STAGE_NAMES[f]: i.stage(f) for f in FEEDS}
    tables["renewable_share"] = i.share()
    for name in ("production_summary", "country_ranking", "co2_savings", "capacity_summary",
                 "demand_summary", "emissions_summary", "intensity_summary"):
        tables[name] = i.mart(name)
    return tables


def model_test_report(spark, data_dir, as_of=None):
    """The declared test suite over the staged feeds and marts: failures per test."""
    i = Inputs(spark, data_dir)
    parents = {"countries": i.countries, "energy_sources": i.sources}
    return quality.evaluate_suite(_model_tables(i), MODEL_TESTS, parents, as_of or i.load_date())


def contract_report(spark, data_dir):
    """The eighteen column contracts over raw, staged and mart tables."""
    i = Inputs(spark, data_dir)
    tables = {**i.raw_tables(), **_model_tables(i)}
    return quality.evaluate_suite(tables, CONTRACTS)


def record_validation(spark, data_dir):
    """Raw generation rows split into valid and rejected; rejections are stored."""
    out = validation.record_validation(Inputs(spark, data_dir).raw("generation"))
    write_table(out.where(~F.col("is_valid")), "generation_rejections")
    return out


def batch_validation(spark, data_dir):
    """Whether each landed response forms a valid batch."""
    p = Inputs(spark, data_dir).payloads
    records = payload_source.normalise_records(p, on_bad_date="flag")
    return validation.batch_validation(p, records)


def schema_validation(spark, data_dir):
    """Each raw table against the declared record schema."""
    raw = {t: read_table(spark, data_dir, t) for t in RAW_TABLES}
    return validation.schema_validation(spark, raw)


# -- ingestion -------------------------------------------------------------------

def fetch_feeds_from_api(spark, data_dir):
    """What each recorded fetch run got for each feed, with its time and the number of requests; stored as landed responses."""
    return write_table(fetched_responses(read_table(spark, data_dir, "recorded_responses")), "fetched_responses")


def land_typed_records(spark, data_dir, state_dir=None):
    """Add the records of newly fetched responses to one typed table per feed; return every change of a column's type."""
    store = TypedTables(spark, state_dir or _state_folder(spark, "typed_records", data_dir))
    store.append(fetched_responses(read_table(spark, data_dir, "recorded_responses")))
    return store.history()


def flatten_payload_records(spark, data_dir):
    """Every landed record as text fields with presence flags."""
    return payload_source.flatten_payload_records(Inputs(spark, data_dir).payloads)


def normalise_payload_records(spark, data_dir):
    """All landed records of all five feeds in the raw schema, unmerged."""
    return payload_source.normalise_records(Inputs(spark, data_dir).payloads).select(
        "feed", "payload_id", *RAW_COLUMNS)


def _merge_into_kept(i: Inputs, name: str, feed: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the table ``name`` kept from earlier calls; it starts as the raw table of ``feed``."""
    table = VersionedTable(i.spark, _state_folder(i.spark, name, i.data_dir, i.raw(feed)))
    if table.last_commit() is None:
        table.create(i.raw(feed))
    table.merge(batch, FEEDS[feed].key)
    return table.read().select(*RAW_COLUMNS)


def _ingest_job(feed):
    def job(spark, data_dir):
        i = Inputs(spark, data_dir)
        return _merge_into_kept(i, FEEDS[feed].table, feed, payload_source.normalise_feed(i.payloads, feed))
    job.__name__ = f"ingest_{feed}"
    job.__doc__ = f"Upsert landed {feed} responses into the {feed} table kept from earlier calls; it starts as the raw one."
    return job


ingest_generation = _ingest_job("generation")
ingest_capacity = _ingest_job("capacity")
ingest_demand = _ingest_job("demand")
ingest_emissions = _ingest_job("emissions")
ingest_carbon_intensity = _ingest_job("carbon_intensity")


def full_reload_raw_tables(spark, data_dir):
    """Rebuild all five raw tables from landed responses alone and store them by year."""
    reloaded = ingest.full_reload(Inputs(spark, data_dir).payloads)
    folder = table_folder(spark, "reload")
    paths = ingest.write_raw_tables(reloaded, folder)
    out = None
    for table, path in paths.items():
        part = spark.read.parquet(path).select(F.lit(table).alias("dataset"), *RAW_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_ingest(spark, data_dir):
    """Upsert landed generation records into the table kept from earlier calls, routing bad ones to a stored quarantine."""
    i = Inputs(spark, data_dir)
    good, bad = ingest.split_quarantine(i.payloads)
    write_table(bad, "generation_quarantine")
    return _merge_into_kept(i, "quarantine_ingest", "generation", good)


def schema_evolution_append(spark, data_dir):
    """Upsert newly landed records of all feeds into the tables kept from earlier calls, every extra field as a new column.

    The tables start as the raw ones.  All five and the ids of the responses
    they hold change in one commit.
    """
    i, out = Inputs(spark, data_dir), None
    store = TableSet(spark, _state_folder(spark, "schema_evolution", data_dir, *i.raw_tables().values()))
    landed = i.payloads.join(bounded_broadcast(store.applied()), "payload_id", "left_anti")  # bodies are large, ids are not
    if not store.tables or not landed.isEmpty():
        for feed, spec in FEEDS.items():
            stored = store.read(spec.table) if spec.table in store.tables else i.raw(feed)
            store.replace(spec.table, ingest.evolve_append(stored, landed, feed), F.col("year"))
        store.publish(landed)
    for table in store.tables:
        part = store.read(table).withColumn("dataset", F.lit(table))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("dataset", *RAW_COLUMNS, *[c for c in out.columns if c not in ("dataset", *RAW_COLUMNS)])


def resume_ingest_after_stop(spark, data_dir, state_dir=None, chunk_size: int = 500):
    """Apply landed generation responses in arrival order, going on where an earlier call stopped."""
    i = Inputs(spark, data_dir)
    folder = state_dir or _state_folder(spark, "resume_ingest", data_dir, i.raw("generation"))
    return ingest.resume_ingest(spark, i.payloads, i.raw("generation"), folder, chunk_size=chunk_size)


def streaming_production_summary(spark, data_dir, state_dir=None):
    """The production mart kept current from raw generation read as a stream."""
    from voltaic.sources.tables import table_path
    i = Inputs(spark, data_dir)
    folder = state_dir or _state_folder(spark, "streaming_production_summary", data_dir)
    return production.run_production_stream(spark, table_path(data_dir, "raw_monthly_generation"),
                                            i.countries, i.sources, folder)


def streaming_freshness_monitor(spark, data_dir, state_dir=None):
    """Latest month per feed and country, tracked as responses land."""
    from voltaic.sources.tables import table_path
    folder = state_dir or _state_folder(spark, "streaming_freshness_monitor", data_dir)
    return freshness.run_freshness_stream(spark, table_path(data_dir, "feed_payloads"), folder)


def streaming_ingest_generation(spark, data_dir, state_dir=None):
    """Generation records upserted continuously as responses land."""
    from voltaic.sources.tables import table_path
    i = Inputs(spark, data_dir)
    folder = state_dir or _state_folder(spark, "streaming_ingest_generation", data_dir, i.raw("generation"))
    return ingest_stream.run_ingest_stream(spark, table_path(data_dir, "feed_payloads"),
                                           i.raw("generation"), folder)


def refresh_all(spark, data_dir, as_of=None):
    """End-to-end refresh; returns the combined quality report of the refreshed tables."""
    from voltaic.plans.refresh import refresh
    return refresh(spark, data_dir, as_of=as_of)


def incremental_refresh(spark, data_dir, state_dir=None):
    """Merge new responses of all feeds, update the stored marts where they changed, and return each country's monthly profile."""
    i = Inputs(spark, data_dir)
    folder = state_dir or _state_folder(spark, "incremental_refresh", data_dir, *i.raw_tables().values(), i.countries, i.sources)
    return incremental.incremental_refresh(spark, i.payloads, {feed: i.raw(feed) for feed in FEEDS}, i.countries, i.sources, folder)


def publish_dashboard(spark, data_dir, refresh: bool = True):
    """Store the dashboard's marts and views; return one overview row per country."""
    folder = _state_folder(spark, "dashboard", data_dir)
    return dashboard.publish_dashboard(spark, folder, Inputs(spark, data_dir).production() if refresh else None)


def streaming_capacity_summary(spark, data_dir, state_dir=None):
    """The capacity mart kept current from raw capacity read as a stream."""
    i = Inputs(spark, data_dir)
    folder = state_dir or _state_folder(spark, "streaming_capacity_summary", data_dir)
    return capacity.run_capacity_stream(spark, tables.table_path(data_dir, "raw_monthly_capacity"), i.countries, i.sources, folder)


def streaming_regional_intensity(spark, data_dir, state_dir=None):
    """Cleanest and dirtiest country per region and month, kept current while corrections stream in."""
    folder = state_dir or _state_folder(spark, "streaming_regional_intensity", data_dir)
    return intensity.run_intensity_stream(spark, tables.table_path(data_dir, "raw_monthly_carbon_intensity"), Inputs(spark, data_dir).countries, folder)


def streaming_silence_alarms(spark, data_dir, state_dir=None):
    """Countries that have gone silent on a feed, as responses stream in."""
    folder = state_dir or _state_folder(spark, "streaming_silence_alarms", data_dir)
    return silence.run_silence_stream(spark, tables.table_path(data_dir, "feed_payloads"), folder)
