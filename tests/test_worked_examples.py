"""Hand-worked examples: generation through to ranking, rounding, labels and upsert."""

import datetime as dt
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from voltaic.functions import dec3, percent_label, round_dec, round_half_away, surrogate_id, thousands_label
from voltaic.operators import marts, staging
from voltaic.operators.upsert import upsert
from voltaic.schemas import RAW_SCHEMA

# Made up for these tests: each row is there for one case.
COUNTRIES = [("QUO", "Quorland", "Delta"), ("VEX", "Vexony", "Delta"), ("ZIM", "Zimbria", "Plateau"), ("OPA", "Opaline", "Plateau")]
SOURCES = [("Kite", "renewable"), ("Tide", "renewable"), ("Peat", "fossil"), ("Ion", "nuclear"), ("Flywheel", "other")]
FETCHED = dt.datetime(2023, 8, 9, 7, 30)
RAW = [
    # A full mix, with rows that don't count: a summary, no value, a label in the wrong case, no flag.
    ("QUO", 5, "Kite", 6.0, False), ("QUO", 5, "Tide", 2.0, False), ("QUO", 5, "Peat", 8.0, False), ("QUO", 5, "Ion", 4.0, False),
    ("QUO", 5, "Tide", 99.0, True), ("QUO", 5, "Kite", None, False), ("QUO", 5, "kite", 7.0, False), ("QUO", 5, "Peat", 5.0, None),
    ("QUO", 6, "Kite", 1.0, False), ("QUO", 6, "Peat", 2.0, False),  # a share that needs rounding
    ("VEX", 5, "Flywheel", -1.0, False), ("VEX", 6, "Kite", 5.0, False),  # a negative total; one source alone
    ("ZIM", 6, "Peat", 7.0, False), ("ZIM", 6, "Ion", 1.0, False),  # nothing renewable
    ("OPA", 5, "Tide", 2.0, False), ("OPA", 5, "Tide", 2.0, False), ("OPA", 6, "Tide", 0.0, False),  # a repeated row; a zero total
    ("???", 6, "Kite", 9.0, False),  # no listed country
]


def plain_id(text):
    return str(uuid.UUID(hashlib.md5(text.encode()).hexdigest()))


@pytest.fixture(scope="module")
def example(spark):
    countries = spark.createDataFrame(COUNTRIES, "code string, name string, region string")
    sources = spark.createDataFrame([(c, c.lower(), k) for c, k in SOURCES], "code string, name string, category string")
    raw = spark.createDataFrame([(c, "x", 2023, m, s, v, a, FETCHED) for c, m, s, v, a in RAW], RAW_SCHEMA)
    return raw, countries, sources


def test_staged_rows_and_their_shares(example):
    rows = staging.stage_generation(*example).collect()
    got = sorted((r.country_code, r.period.month, r.source_series, r.share_of_generation_pct) for r in rows)
    assert got == [("OPA", 5, "Tide", 50.0), ("OPA", 5, "Tide", 50.0), ("OPA", 6, "Tide", 0.0),
                   ("QUO", 5, "Ion", 20.0), ("QUO", 5, "Kite", 30.0), ("QUO", 5, "Peat", 40.0), ("QUO", 5, "Tide", 10.0),
                   ("QUO", 6, "Kite", 33.33), ("QUO", 6, "Peat", 66.67), ("VEX", 5, "Flywheel", 0.0), ("VEX", 6, "Kite", 100.0),
                   ("ZIM", 6, "Ion", 12.5), ("ZIM", 6, "Peat", 87.5)]
    kite = next(r for r in rows if (r.country_code, r.period.month, r.source_series) == ("QUO", 5, "Kite"))
    assert kite.id == plain_id("QUOKite20235") and (kite.country_name, kite.category) == ("Quorland", "renewable")


def test_production_and_co2_marts(example):
    prod = marts.production_summary(staging.renewable_share(*example))
    got = {(r.country_code, r.year_month.month): (r.total_renewable_gwh, r.total_fossil_gwh, r.total_nuclear_gwh, r.total_production_gwh,
                                                  r.renewable_share_pct) for r in prod.collect()}
    assert got == {("QUO", 5): (8, 8, 4, 20, 40.0), ("QUO", 6): (1, 2, None, 3, 33.33), ("VEX", 5): (None, None, None, -1, 0.0),
                   ("VEX", 6): (5, None, None, 5, 100.0), ("ZIM", 6): (None, 7, 1, 8, None), ("OPA", 5): (4, None, None, 4, 100.0),
                   ("OPA", 6): (0, None, None, 0, 0.0)}
    co2 = {(r.country_code, r.year_month.month): (r.co2_avoided_tons and round(r.co2_avoided_tons, 9), r.equivalent_cars_removed, r.equivalent_trees_planted)
           for r in marts.co2_savings(prod).collect()}
    assert co2 == {("QUO", 5): (3.6, 1, 171), ("QUO", 6): (0.45, 0, 21), ("VEX", 5): (None, None, None), ("VEX", 6): (2.25, 0, 107),
                   ("ZIM", 6): (None, None, None), ("OPA", 5): (1.8, 0, 86), ("OPA", 6): (0.0, 0, 0)}


def test_country_ranking(example):
    prod = marts.production_summary(staging.renewable_share(*example))
    got = {r.country_code: (r.avg_renewable_share_pct, r.avg_monthly_production_gwh, r.total_production_gwh, r.total_renewable_gwh,
                            r.rank_renewable_share, r.rank_total_renewable) for r in marts.country_ranking(prod).collect()}
    assert got == {"VEX": (50.0, 2, 4, 5, 1, 2), "OPA": (50.0, 2, 4, 4, 1, 3), "QUO": (36.67, 11.5, 23, 9, 3, 1), "ZIM": (None, 8, 8, None, 4, 4)}


def test_rounding_helpers(spark):
    # Measures are decimal quantities: 0.5005 is a tie and rounds away from zero,
    # while shares follow the scale-round-unscale rule on the double (1.005 -> 1.0).
    row = spark.range(1).select(
        round_dec(F.lit(1.23456), 4).alias("a"), round_dec(F.lit(1.2346), 2).alias("b"),
        round_dec(F.lit(2.4996), 0).alias("c"), dec3(F.lit(0.5005)).cast("string").alias("d"),
        round_half_away(F.lit(1.005), 2).alias("e"), round_half_away(F.lit(0.285), 2).alias("f"),
        round_half_away(F.lit(-2.5), 0).alias("g")).first()
    assert tuple(row) == (1.235, 1.24, 3.0, "0.501", 1.0, 0.28, -3.0)


def test_exact_sums_do_not_depend_on_row_order(spark):
    from voltaic.functions.rounding import from_nano, nano_round3, to_nano
    values = [0.1991, 1.7769, 0.0155, 2.0001, 0.1, 0.2, 0.3] * 50
    outs = set()
    for parts in (1, 3, 7, 16):
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        r = df.agg(from_nano(F.sum(to_nano("v"))).alias("s"), nano_round3(F.sum(to_nano("v"))).alias("d")).first()
        outs.add((r.s, r.d))
    assert len(outs) == 1


def test_labels_round_half_even_on_exact_binary_values(spark):
    df = spark.createDataFrame([(0.25, 2.5), (0.35, 1234567.4), (0.0, -1234.5), (1234.56, 0.5)], "p double, t double")
    got = [tuple(r) for r in df.select(percent_label("p"), thousands_label("t")).collect()]
    assert got == [("0.2%", "2"), ("0.3%", "1,234,567"), ("0.0%", "-1,234"), ("1234.6%", "0")]
    for p, t in [(0.25, 2.5), (0.35, 1234567.4), (0.0, -1234.5), (1234.56, 0.5)]:
        assert f"{p:.1f}%" in [g[0] for g in got] and f"{t:,.0f}" in [g[1] for g in got]


def test_surrogate_id_null_part_gives_null(spark):
    row = spark.range(1).select(
        surrogate_id(F.lit("VEX"), F.lit("Ion"), F.lit(2021), F.lit(12)).alias("a"),
        surrogate_id(F.lit("VEX"), F.lit(None).cast("string"), F.lit(2021), F.lit(12)).alias("b")).first()
    assert row.a == plain_id("VEXIon202112") and row.b is None


def test_upsert_replaces_keys_and_is_idempotent(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    stored = spark.createDataFrame([("A", 1.0, t[0]), ("B", 2.0, t[0]), ("C", 3.0, t[0])],
                                   "k string, value double, fetched_at timestamp_ntz")
    batch = spark.createDataFrame([("B", 20.0, t[1]), ("B", 21.0, t[2]), ("C", None, t[1]), ("D", 4.0, t[1])],
                                  "k string, value double, fetched_at timestamp_ntz")
    once = upsert(stored, batch, ["k"])
    assert sorted((r.k, r.value) for r in once.collect()) == [("A", 1.0), ("B", 21.0), ("C", None), ("D", 4.0)]
    twice = upsert(once, batch, ["k"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_ties_prefer_greatest_value_null_lowest(spark):
    t = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([("A", 1.0, t), ("A", 1.0, t)], "k string, value double, fetched_at timestamp_ntz")
    batch = spark.createDataFrame([("A", None, t), ("A", 5.0, t), ("A", -7.0, t)],
                                  "k string, value double, fetched_at timestamp_ntz")
    assert [r.value for r in upsert(stored, batch, ["k"]).collect()] == [5.0]


def test_ntz_micros_ignores_the_session_zone(spark):
    from voltaic.functions.dates import ntz_micros
    t = dt.datetime(2026, 3, 8, 2, 30, 0, 123456)  # inside a DST gap in some zones
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    want = int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + 123456
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(ntz_micros("t")).first()[0] == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")
