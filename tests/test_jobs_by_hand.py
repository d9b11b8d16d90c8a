"""Jobs over a small folder of made-up tables, against results worked out by hand."""

import datetime as dt
import hashlib
import uuid

import pytest

from voltaic.plans import jobs
from voltaic.schemas import COUNTRIES_SCHEMA, ENERGY_SOURCES_SCHEMA, FEEDS, PAYLOADS_SCHEMA, RAW_SCHEMA

EARLY, LATE = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
FEB22, FEB23 = dt.date(2022, 2, 1), dt.date(2023, 2, 1)
COUNTRIES = [("BRU", "Brunland", "North"), ("TEL", "Telmark", "North"), ("KOR", "Korvia", "Isles")]
# The last category isn't an allowed one, which a check must report.
SOURCES = [("Breeze", "breeze", "renewable"), ("Turf", "turf", "fossil"), ("Barter", "barter", "misc")]
RAW = {
    "generation": [
        ("BRU", 2022, "Breeze", 3.0, False), ("BRU", 2022, "Turf", 1.0, False),
        ("BRU", 2023, "Breeze", 4.0, False, EARLY), ("BRU", 2023, "Breeze", 0.5, False), ("BRU", 2023, "Turf", 0.0, False),  # a revised key
        ("TEL", 2023, "Turf", 6.0, False), ("TEL", 2023, "Barter", -0.5, False), ("TEL", 2023, "Breeze", 50.0, True),  # a total below a subtotal
        ("KOR", 2023, "Barter", -2.0, False)],  # a negative total
    "capacity": [
        ("BRU", 2023, "Breeze", 2.0, False), ("BRU", 2023, "Breeze", 3.0, False), ("BRU", 2023, "Turf", 0.0, False),
        ("BRU", 2023, "Breeze", None, False), ("TEL", 2023, "Turf", 9.0, None), ("KOR", 2023, "Barter", 4.0, False)],
    "demand": [
        ("BRU", 2022, "All", 0.001, False), ("BRU", 2022, "All", 0.002, False),  # a mean that ends in a half
        ("TEL", 2023, "All", 1.0, True), ("TEL", 2023, "All", 2.0, None), ("KOR", 2023, "All", None, False)],
    "emissions": [
        ("BRU", 2022, "Turf", 0.3, False), ("BRU", 2022, "Breeze", 0.1, False), ("TEL", 2023, "Breeze", 0.0, False)],
    "carbon_intensity": [
        ("BRU", 2022, "All", 80.0, False), ("BRU", 2022, "All", 120.0, True), ("TEL", 2023, "All", 0.0, False), ("KOR", 2022, "All", None, False)],
}


@pytest.fixture(scope="module")
def folder(spark, scratch):
    root = f"{scratch}/by-hand"
    for feed, rows in RAW.items():
        full = [(code, "x", year, 2, series, value, flag, *(fetched or [LATE])) for code, year, series, value, flag, *fetched in rows]
        spark.createDataFrame(full, RAW_SCHEMA).write.parquet(f"{root}/{FEEDS[feed].table}.parquet")
    spark.createDataFrame(COUNTRIES, COUNTRIES_SCHEMA).write.parquet(f"{root}/countries.parquet")
    spark.createDataFrame(SOURCES, ENERGY_SOURCES_SCHEMA).write.parquet(f"{root}/energy_sources.parquet")
    landed = ['{"data": [{"entity": "Telmark", "entity_code": "TEL", "date": "2023-02", "demand_twh": 7.0}]}',
              '{"data": [{"entity": "", "entity_code": "KOR", "date": "2023-02", "demand_twh": 5.0}]}']  # the second one lacks a name
    spark.createDataFrame([(i, "demand", LATE, 200, body) for i, body in enumerate(landed)], PAYLOADS_SCHEMA).write.parquet(f"{root}/feed_payloads.parquet")
    return root


def plain_id(text):
    return str(uuid.UUID(hashlib.md5(text.encode()).hexdigest()))


NORTH_BRU, NORTH_TEL, ISLES_KOR = COUNTRIES[0], COUNTRIES[1], COUNTRIES[2]
EXPECTED = {
    # id, country, source, period, value, time of fetch
    "stage_capacity": [
        (plain_id("BRUBreeze20232"), *NORTH_BRU, "Breeze", "breeze", "renewable", FEB23, 2.0, LATE),
        (plain_id("BRUBreeze20232"), *NORTH_BRU, "Breeze", "breeze", "renewable", FEB23, 3.0, LATE),
        (plain_id("BRUTurf20232"), *NORTH_BRU, "Turf", "turf", "fossil", FEB23, 0.0, LATE),
        (plain_id("KORBarter20232"), *ISLES_KOR, "Barter", "barter", "misc", FEB23, 4.0, LATE)],
    "stage_demand": [
        (plain_id("BRU20222"), *NORTH_BRU, FEB22, 0.001, False, LATE), (plain_id("BRU20222"), *NORTH_BRU, FEB22, 0.002, False, LATE),
        (plain_id("TEL20232"), *NORTH_TEL, FEB23, 1.0, True, LATE), (plain_id("TEL20232"), *NORTH_TEL, FEB23, 2.0, None, LATE)],
    "stage_emissions": [
        (plain_id("BRUTurf20222"), *NORTH_BRU, "Turf", "turf", "fossil", FEB22, 0.3, 75.0, False, LATE),
        (plain_id("BRUBreeze20222"), *NORTH_BRU, "Breeze", "breeze", "renewable", FEB22, 0.1, 25.0, False, LATE),
        (plain_id("TELBreeze20232"), *NORTH_TEL, "Breeze", "breeze", "renewable", FEB23, 0.0, 0.0, False, LATE)],
    "stage_carbon_intensity": [
        (plain_id("BRU20222"), *NORTH_BRU, FEB22, 80.0, LATE), (plain_id("BRU20222"), *NORTH_BRU, FEB22, 120.0, LATE),
        (plain_id("TEL20232"), *NORTH_TEL, FEB23, 0.0, LATE)],
    # country, month, renewable, fossil, total, mean of renewable rows, mean of all
    "capacity_summary": [(*NORTH_BRU, FEB23, 5.0, 0.0, 5.0, 2.5, 1.667), (*ISLES_KOR, FEB23, None, None, 4.0, None, 4.0)],
    "demand_summary": [(*NORTH_BRU, FEB22, 0.003, 0.002), (*NORTH_TEL, FEB23, 3.0, 1.5)],
    "emissions_summary": [(*NORTH_BRU, FEB22, 0.3, 0.4, 0.3, 0.2), (*NORTH_TEL, FEB23, None, 0.0, None, 0.0)],
    "intensity_summary": [(*NORTH_BRU, FEB22, 100.0, 80.0, 120.0), (*NORTH_TEL, FEB23, 0.0, 0.0, 0.0)],
    # this year, the year before, change, change in per cent
    "yoy_generation_change": [
        ("BRU", "Breeze", FEB22, 3.0, None, None, None), ("BRU", "Turf", FEB22, 1.0, None, None, None),
        ("BRU", "Breeze", FEB23, 4.5, 3.0, 1.5, 50.0), ("BRU", "Turf", FEB23, 0.0, 1.0, -1.0, -100.0),
        ("TEL", "Turf", FEB23, 6.0, None, None, None), ("TEL", "Barter", FEB23, -0.5, None, None, None),
        ("KOR", "Barter", FEB23, -2.0, None, None, None)],
    # countries, renewable, fossil, nuclear, total, share
    "region_monthly_mix": [
        ("North", FEB22, 1, 3.0, 1.0, None, 4.0, 75.0), ("North", FEB23, 2, 4.5, 6.0, None, 10.0, 45.0),
        ("Isles", FEB23, 1, None, None, None, -2.0, None)],
    "revision_history": [("BRU", "Breeze", 2023, 2, 2, 2, EARLY, LATE, 4.0, 0.5, 3.5)],
    # 4.5 TWh of the 3.36 TWh that 5 GW give in 672 hours
    "capacity_factor": [
        ("BRU", "Breeze", FEB23, 4.5, 5.0, 672, 133.928571), ("BRU", "Turf", FEB23, 0.0, 0.0, 672, None),
        ("KOR", "Barter", FEB23, -2.0, 4.0, 672, -74.404762)],
    "rolling_renewable_share": [
        ("BRU", FEB22, 1, 3.0, 4.0, 75.0), ("BRU", FEB23, 1, 4.5, 4.5, 100.0), ("TEL", FEB23, 1, 0.0, 5.5, 0.0), ("KOR", FEB23, 1, 0.0, -2.0, None)],
    "best_renewable_month": [("BRU", FEB23, 100.0, 1), ("KOR", FEB23, 0.0, 1)],
    # share, rank, countries, rank in the month before
    "monthly_share_rank": [
        ("BRU", FEB22, 75.0, 1, 1, None), ("BRU", FEB23, 100.0, 1, 3, None), ("KOR", FEB23, 0.0, 2, 3, None), ("TEL", FEB23, None, 3, 3, None)],
    "top_sources_by_country_year": [
        ("BRU", 2022, 1, "Breeze", 3.0, 75.0), ("BRU", 2022, 2, "Turf", 1.0, 25.0), ("BRU", 2023, 1, "Breeze", 4.5, 100.0),
        ("BRU", 2023, 2, "Turf", 0.0, 0.0), ("TEL", 2023, 1, "Turf", 6.0, 109.090909), ("TEL", 2023, 2, "Barter", -0.5, -9.090909),
        ("KOR", 2023, 1, "Barter", -2.0, None)],
    "annual_source_mix": [
        ("BRU", 2022, "renewable", 3.0, 1, 75.0), ("BRU", 2022, "fossil", 1.0, 1, 25.0), ("BRU", 2023, "renewable", 4.5, 1, 100.0),
        ("BRU", 2023, "fossil", 0.0, 1, 0.0), ("TEL", 2023, "fossil", 6.0, 1, 109.090909), ("TEL", 2023, "misc", -0.5, 1, -9.090909),
        ("KOR", 2023, "misc", -2.0, 1, None)],
    "co2_avoided_by_region": [("North", 2022, 3.0, 1.35, 1), ("North", 2023, 4.5, 2.025, 2), ("Isles", 2023, None, None, 1)],
    "demand_generation_balance": [
        ("BRU", FEB22, 0.003, 4.0, -3.997), ("BRU", FEB23, None, 4.5, None), ("TEL", FEB23, 3.0, 5.5, -2.5), ("KOR", FEB23, None, -2.0, None)],
    # implied, reported, gap in per cent
    "implied_intensity_gap": [("BRU", FEB22, 100.0, 100.0, 0.0), ("TEL", FEB23, 0.0, 0.0, None)],
    # generation, capacity, demand, emissions, intensity, how many
    "feed_coverage_matrix": [
        ("BRU", FEB22, True, False, True, True, True, 4), ("BRU", FEB23, True, True, False, False, False, 2),
        ("TEL", FEB23, True, False, True, True, True, 4), ("KOR", FEB23, True, True, False, False, False, 2)],
    "check_accepted_values": [
        ("stage_generation", "category_accepted", 2, "fail"), ("stage_generation", "flag_accepted", 0, "pass"),
        ("stage_capacity", "category_accepted", 1, "fail"),
        ("stage_emissions", "category_accepted", 0, "pass"), ("stage_emissions", "flag_accepted", 0, "pass")],
    "check_total_covers_subtotals": [("TEL", FEB23, None, 6.0, None, 5.5)],
    "check_negative_production": [(*ISLES_KOR, FEB23, None, None, None, -2.0, None, None, -2.0, 0.0)],
    "check_unique_ids": [(plain_id("BRUBreeze20232"), 2)],
    "check_row_counts": [
        ("raw_monthly_generation", 9, "pass"), ("raw_monthly_capacity", 6, "pass"), ("raw_monthly_demand", 5, "pass"),
        ("raw_monthly_emissions", 3, "pass"), ("raw_monthly_carbon_intensity", 4, "pass"), ("countries", 3, "pass"), ("energy_sources", 3, "pass")],
}


def plain(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_worked_out_by_hand(spark, folder, name):
    assert plain(getattr(jobs, name)(spark, folder).collect()) == plain(EXPECTED[name])


def test_missing_values_are_counted_by_column(spark, folder):
    found = {(r.dataset, r.column_name): r.failures for r in jobs.check_not_null(spark, folder).collect()}
    assert len(found) == 40
    assert {k: n for k, n in found.items() if n} == {
        ("raw_monthly_capacity", "value"): 1, ("raw_monthly_capacity", "is_aggregate_series"): 1, ("raw_monthly_demand", "value"): 1,
        ("raw_monthly_demand", "is_aggregate_series"): 1, ("raw_monthly_carbon_intensity", "value"): 1}


def test_a_grid_factor_can_be_given(spark, folder):
    """Renewable TWh times the factor; the converted job turns them into MWh first."""
    assert plain((r.year, r.co2_avoided_tons) for r in jobs.co2_avoided_by_region(spark, folder, factor=2.0).collect()) == plain(
        [(2022, 6.0), (2023, 9.0), (2023, None)])
    assert {r.co2_avoided_tons for r in jobs.co2_savings(spark, folder, factor=2.0).collect()} == {6.0, 9.0, None}
    assert {r.co2_avoided_tons for r in jobs.co2_savings_converted_units(spark, folder, factor=2.0).collect()} == {6e6, 9e6, None}


def test_a_rerun_replaces_the_stored_mart_and_its_view(spark, tmp_folder):
    from voltaic.plans.storage import create_view, write_table
    for value in (1, 2):
        write_table(spark.createDataFrame([(value,)], "v int"), "kept_mart", folder=tmp_folder)
        assert [r.v for r in spark.read.parquet(f"{tmp_folder}/kept_mart").collect()] == [value]
        assert [r.v for r in spark.table("kept_mart").collect()] == [value]
    create_view(spark.table("kept_mart").selectExpr("v * 10 AS v"), "tenfold")
    assert [r.v for r in spark.sql("SELECT v FROM tenfold").collect()] == [20]


def test_refresh_stores_marts_and_reports_what_fails(spark, folder, tmp_folder):
    """Landed demand replaces what is stored; every suite reports, and finds the faults put into the tables."""
    from voltaic.plans.refresh import MART_NAMES, refresh
    report = refresh(spark, folder, as_of="2023-03-01", folder=tmp_folder).collect()
    stored = {name: spark.read.parquet(f"{tmp_folder}/tables/{name}") for name in MART_NAMES}
    assert plain(stored["demand_summary"].collect()) == plain([
        (*NORTH_BRU, FEB22, 0.003, 0.002), (*NORTH_TEL, FEB23, 7.0, 7.0), (*ISLES_KOR, FEB23, 5.0, 5.0)])
    assert plain(stored["capacity_summary"].collect()) == plain(EXPECTED["capacity_summary"])
    assert plain(spark.table("stage_emissions").collect()) == plain(EXPECTED["stage_emissions"])
    assert {r.suite for r in report} == {"model_tests", "contracts", "batches", "records", "schemas"}
    found = {(r.suite, r.dataset, r.check, r.column_name): r.failures for r in report}
    assert found["model_tests", "stage_generation", "accepted_values", "category"] == 2
    assert found["model_tests", "stage_generation", "unique", "id"] == 1
    assert found["model_tests", "stage_demand", "freshness", "period"] == 1  # Brunland's demand ends a year before
    assert found["contracts", "raw_monthly_capacity", "missing", "is_aggregate_series"] == 1
    assert (found["batches", "demand", "valid", None], found["records", "raw_monthly_demand", "valid", None]) == (1, 1)
    assert found["schemas", "raw_monthly_capacity", "valid", "is_aggregate_series"] == 1
    assert found["schemas", "raw_monthly_capacity", "valid", "value"] == 0
