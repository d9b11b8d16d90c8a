"""End-to-end refresh: ingest, dimensions, staging views, marts, then every check.

Landed responses are parsed once and upserted into the raw tables (written by year), the
dimensions are loaded and checked, the six staging models are published as
views, the seven marts are written (the production mart once, then reread
by the ranking and CO2 marts), and the declared test suite, the contracts
and the record, batch and schema validation run over the result.  Checks run
after the marts are written, so a failing check reports rather than undoing
the build.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import marts, quality, validation
from voltaic.operators.rulesets import CONTRACTS, MODEL_TESTS
from voltaic.operators.upsert import upsert
from voltaic.plans.storage import create_view, table_folder, write_partitioned, write_table
from voltaic.schemas import FEEDS, RAW_COLUMNS
from voltaic.session import materialize
from voltaic.sources.payloads import normalise_records
from voltaic.sources.tables import load_dimensions, read_countries, read_energy_sources, read_payloads, read_raw

MART_NAMES = ["production_summary", "country_ranking", "co2_savings", "capacity_summary",
              "demand_summary", "emissions_summary", "intensity_summary"]


def _validated(raw: dict[str, DataFrame], payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of the report for raw records, landed batches and the schemas of the raw tables."""
    invalid = F.count_if(~F.col("is_valid")).cast("long").alias("failures")
    batches = validation.batch_validation(payloads, records).groupBy(F.col("feed").alias("dataset")).agg(invalid)
    out = batches.select(F.lit("batches").alias("suite"), "dataset", F.lit(None).cast("string").alias("column_name"), "failures",
                         quality.status("failures").alias("status"))
    for name, df in raw.items():
        found = validation.record_validation(df).agg(invalid)
        out = out.unionByName(found.select(F.lit("records").alias("suite"), F.lit(name).alias("dataset"), F.lit(None).cast("string").alias("column_name"),
                                           "failures", quality.status("failures").alias("status")))
    columns = validation.schema_validation(payloads.sparkSession, raw)
    out = out.unionByName(columns.select(F.lit("schemas").alias("suite"), "dataset", "column_name",
                                         F.when(F.col("status") == "pass", 0).when(F.col("status") == "has_nulls", F.col("null_rows")).alias("failures"),
                                         "status"))
    return out.withColumn("check", F.lit("valid"))


def refresh(spark: SparkSession, data_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Run the whole refresh and return one report: ``suite, dataset, check, column_name, failures, status``."""
    from voltaic.plans.jobs import STAGE_NAMES, Inputs

    folder = folder or table_folder(spark, "refresh")
    countries, sources = read_countries(spark, data_dir), read_energy_sources(spark, data_dir)
    load_dimensions(countries, sources)
    payloads = read_payloads(spark, data_dir)
    records, raw_paths = materialize(normalise_records(payloads)), {}
    for feed, spec in FEEDS.items():
        path = os.path.join(folder, "raw", spec.table)
        landed = records.where(F.col("feed") == feed).select(*RAW_COLUMNS)
        write_partitioned(upsert(read_raw(spark, data_dir, feed), landed, spec.key), path)
        raw_paths[feed] = path
    inputs = Inputs(spark, data_dir, raw_paths=raw_paths)
    views = {STAGE_NAMES[f]: create_view(inputs.stage(f), STAGE_NAMES[f]) for f in FEEDS}
    views["renewable_share"] = create_view(inputs.share(), "renewable_share")
    # Both check suites read the staged views: write each once for them.
    checked = {name: materialize(df) for name, df in views.items()}
    marts_dir = os.path.join(folder, "tables")
    stored = {"production_summary": write_table(inputs.production(), "production_summary", folder=marts_dir)}
    stored["country_ranking"] = write_table(marts.country_ranking(stored["production_summary"]),
                                            "country_ranking", folder=marts_dir)
    stored["co2_savings"] = write_table(marts.co2_savings(stored["production_summary"]), "co2_savings",
                                        folder=marts_dir)
    for name in MART_NAMES[3:]:
        stored[name] = write_table(inputs.mart(name), name, folder=marts_dir)
    as_of = as_of or inputs.load_date()
    tables = {**checked, **stored}
    parents = {"countries": countries, "energy_sources": sources}
    model = quality.evaluate_suite(tables, MODEL_TESTS, parents, as_of)
    contracts = quality.evaluate_suite({**inputs.raw_tables(), **tables}, CONTRACTS)
    return (model.select(F.lit("model_tests").alias("suite"), "*")
            .unionByName(contracts.select(F.lit("contracts").alias("suite"), "*"))
            .unionByName(_validated(inputs.raw_tables(), payloads, records)))
