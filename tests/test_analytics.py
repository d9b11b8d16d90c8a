"""Analytical operators against brute-force versions and held-out accuracy."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.operators import analytics
from voltaic.operators.forecast import forecast_demand
from voltaic.operators.neighbours import mix_similarity_neighbours
from voltaic.operators.ranking import rank_desc


def test_global_rank_matches_rank_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1.0, 2.5, 2.5, 7.0, -3.0, rnd.random()])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r.id: r.rk for r in rank_desc(df, "v", "rk", buckets=6).collect()}
    want = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
            .collect()}
    assert got == want


def test_partitioned_rank_matches_rank_window(spark):
    rnd = random.Random(5)
    rows = [(i, i % 4, rnd.choice([None, 1.0, 2.0, 2.0, 3.0])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, g int, v double")
    got = {r.id: r.rk for r in rank_desc(df, "v", "rk", partition_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    assert got == {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}


def _sums(spark, vectors):
    codes = ["Coal", "Gas", "Hydro", "Nuclear", "Solar", "Wind"]
    rows = [(c, codes[j], "x", 2020, 1, float(v)) for c, vec in vectors.items() for j, v in enumerate(vec) if v]
    return spark.createDataFrame(rows, "country_code string, series_name string, category string, year int, "
                                       "month int, value double")


def test_neighbours_match_brute_force(spark):
    rnd = random.Random(11)
    vectors = {f"C{i:03d}": [rnd.choice([0, 0, rnd.random() * 10]) for _ in range(6)] for i in range(60)}
    vectors["C900"] = vectors["C001"]                     # an exact twin: similarity 1 and a tie
    vectors["C901"] = [0, 0, 0, 0, 0, 0]                  # zero vector: left out
    got = [(r.country_code, r.position, r.neighbour_code) for r in
           mix_similarity_neighbours(_sums(spark, vectors), k=3, buckets=8).collect()]
    unit = {c: np.array(v) / np.linalg.norm(v) for c, v in vectors.items() if np.linalg.norm(v) > 0}
    want = []
    for c, u in unit.items():
        sims = sorted(((-float(np.dot(u, w)), o) for o, w in unit.items() if o != c))
        # Near-equal similarities compare within float noise; keep the exact order only where it is clear.
        want += [(c, i + 1, o) for i, (_, o) in enumerate(sims[:3])]
    assert sorted(got) == sorted(want)


def test_forecast_beats_seasonal_naive_on_held_out_months(spark):
    rows = []
    for c, base in [("AAA", 10.0), ("BBB", 40.0)]:
        for t in range(2010 * 12, 2016 * 12):
            season = 1 + 0.2 * math.sin(2 * math.pi * (t % 12) / 12)
            rows.append((c, dt.date(t // 12, t % 12 + 1, 1), base * season + 0.02 * (t - 2010 * 12)))
    df = spark.createDataFrame(rows, "country_code string, year_month date, total_demand_gwh double")
    cut = dt.date(2015, 1, 1)
    fc = forecast_demand(df.where(F.col("year_month") < F.lit(cut)), horizon=12).collect()
    actual = {(r.country_code, r.year_month): r.total_demand_gwh for r in df.collect()}
    errors = [abs(r.forecast_twh - actual[(r.country_code, r.forecast_month)]) / actual[(r.country_code, r.forecast_month)]
              for r in fc]
    naive = [abs(actual[(c, dt.date(m.year - 1, m.month, 1))] - v) / v for (c, m), v in actual.items() if m >= cut]
    assert len(errors) == 24
    assert sum(errors) / len(errors) < 0.01
    assert sum(errors) / len(errors) < sum(naive) / len(naive)


def test_missing_months_finds_runs(spark):
    periods = [dt.date(2020, m, 1) for m in (1, 2, 5, 6, 7, 11)] + [dt.date(2021, 1, 1)]
    share = spark.createDataFrame([("AAA", p) for p in periods], "country_code string, period date")
    got = sorted((r.gap_start, r.gap_months) for r in analytics.missing_months(share).collect())
    assert got == [(dt.date(2020, 3, 1), 2), (dt.date(2020, 8, 1), 3), (dt.date(2020, 12, 1), 1)]


def test_approx_quantiles_within_one_percent_of_rank(spark):
    rnd = random.Random(9)
    vals = [rnd.expovariate(0.01) for _ in range(5000)]
    rows = spark.createDataFrame([("R", dt.date(2020, 1, 1), v) for v in vals],
                                 "region string, period date, emissions_intensity_gco2_per_kwh double")
    r = analytics.approx_intensity_quantiles(rows).first()
    s = sorted(vals)
    for p, q in ((0.5, r.p50_gco2_per_kwh), (0.9, r.p90_gco2_per_kwh)):
        rank = s.index(q)
        assert abs(rank - p * len(s)) <= 0.01 * len(s)
    assert r.n_rows == 5000


def test_approx_distinct_keys_close_to_exact(spark, data_root):
    from voltaic.sources.tables import read_raw
    raw = read_raw(spark, f"{data_root}/sf0.01", "generation")
    got = {r.country_code: r.approx_distinct_keys
           for r in analytics.approx_distinct_keys({"g": raw}).collect()}
    exact = {r.country_code: r.n for r in raw.groupBy("country_code").agg(
        F.count_distinct(F.struct("series_name", "year", "month")).alias("n")).collect()}
    bad = [c for c in exact if abs(got[c] - exact[c]) > 0.05 * exact[c]]
    assert len(bad) <= max(1, int(0.05 * len(exact)))


def test_forecast_covers_every_month_from_the_whole_history(spark):
    """March was reported only long ago and June never; both still get a forecast."""
    import datetime as dt

    from voltaic.operators.forecast import forecast_demand

    rows = [("AAA", dt.date(2015, 3, 1), 5.0)] + [("AAA", dt.date(year, month, 1), 10.0)
                                                  for year in (2020, 2021, 2022, 2023) for month in range(1, 13) if month not in (3, 6)]
    demand = spark.createDataFrame(rows, "country_code string, year_month date, total_demand_gwh double")
    found = {r.forecast_month.month: r for r in forecast_demand(demand).collect()}
    assert sorted(found) == list(range(1, 13)) and found[1].n_history == 41
    assert abs(found[3].forecast_twh - 5.0) < 1e-9 and 9.9 < found[6].forecast_twh <= 10.0


def test_all_time_sums_have_no_upper_limit(spark):
    """Two months of ten billion TWh each, past what 64-bit nano units hold."""
    import datetime as dt

    from voltaic.operators.marts import country_ranking

    rows = [("AAA", "A", "R", dt.date(2020, month, 1), 1e10, 1e10, 50.0) for month in (1, 2)]
    production = spark.createDataFrame(rows, "country_code string, country_name string, region string, year_month date, "
                                             "total_production_gwh double, total_renewable_gwh double, renewable_share_pct double")
    assert country_ranking(production).first().total_production_gwh == 2e10
