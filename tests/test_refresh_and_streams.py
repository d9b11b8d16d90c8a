"""Stateful jobs: what they return doesn't depend on how their input was split, on its order, or on stops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from voltaic.plans import jobs
from voltaic.plans.versions import TableSet
from voltaic.schemas import PAYLOADS_SCHEMA, RAW_SCHEMA
from voltaic.streaming.capacity import run_capacity_stream
from voltaic.streaming.intensity import run_intensity_stream
from voltaic.streaming.silence import run_silence_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def land(df, folder, name):
    """Add rows to a folder as one more file."""
    df.coalesce(1).write.parquet(os.path.join(folder, f"part={name}"))


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return jobs.Inputs(spark, f"{data_root}/sf0.001")


def test_changed_raw_files_start_the_ingest_anew(spark, tmp_folder):
    """Invented rows; the job must see those added to the raw table after its first call."""
    day = dt.datetime(2024, 5, 6)
    spark.createDataFrame([], PAYLOADS_SCHEMA).write.parquet(f"{tmp_folder}/feed_payloads.parquet")
    raw = f"{tmp_folder}/raw_monthly_demand.parquet"
    spark.createDataFrame([("AAA", "a", 2024, 1, "Demand", 1.0, False, day)], RAW_SCHEMA).write.parquet(raw)
    assert jobs.ingest_demand(spark, tmp_folder).count() == 1
    spark.createDataFrame([("BBB", "b", 2024, 1, "Demand", 2.0, False, day)], RAW_SCHEMA).write.mode("append").parquet(raw)
    assert jobs.ingest_demand(spark, tmp_folder).count() == 2


def test_extremes_follow_corrections_in_any_order(spark, tmp_folder):
    """Invented values: corrections that lower a highest value, remove a lowest one, and come before what they correct."""
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    countries = spark.createDataFrame([("AAA", "a", "R"), ("BBB", "b", "R"), ("CCC", "c", "S")], "code string, name string, region string")
    values = [("AAA", 900.0, days[0]), ("AAA", 100.0, days[3]), ("BBB", 50.0, days[0]), ("BBB", None, days[2]), ("CCC", 7.0, days[1]),
              ("CCC", 7.0, days[1]), ("BBB", 100.0, days[4]), ("CCC", None, days[4]), ("XXX", 1.0, days[0])]
    want = [("R", dt.date(2023, 2, 1), 2, 100.0, 100.0, "AAA", 100.0, "AAA")]
    for name, order in {"forward": values, "backward": values[::-1]}.items():
        landing, state = f"{tmp_folder}/{name}", f"{tmp_folder}/{name}-state"
        for i in range(0, len(order), 3):
            land(spark.createDataFrame([(c, "x", 2023, 2, "Carbon Intensity", v, False, t) for c, v, t in order[i:i + 3]], RAW_SCHEMA), landing, i)
            out = run_intensity_stream(spark, landing, countries, state)
        assert rows(out) == want and rows(run_intensity_stream(spark, landing, countries, state)) == want


def test_each_silence_is_raised_once(spark, tmp_folder):
    """Made-up responses: one country stops, another goes on, and a late response splits a silence."""
    def response(number, when, *codes):
        body = ",".join(f'{{"entity_code": "{c}", "date": "2020-01"}}' for c in codes)
        return number, "demand", when, 200 if codes else 500, f'{{"data": [{body}]}}' if codes else '{"error": {}}'

    def run(*responses):
        land(spark.createDataFrame(responses, PAYLOADS_SCHEMA), f"{tmp_folder}/in", responses[0][0])
        return sorted(tuple(r)[1:] for r in run_silence_stream(spark, f"{tmp_folder}/in", f"{tmp_folder}/state").collect())

    start, end = dt.datetime(2021, 11, 30, 5), dt.datetime(2022, 2, 28, 5)
    assert run(response(1, start, "AAA", "BBB"), response(2, end)) == []  # at the limit, clamped to the month's end
    over = end + dt.timedelta(seconds=1)
    assert run(response(3, over)) == [("AAA", start, end, None), ("BBB", start, end, None)]
    late, later = dt.datetime(2022, 1, 1), dt.datetime(2022, 6, 1)
    assert run(response(4, late, "AAA")) == [("BBB", start, end, None)]  # refuted
    assert run(response(5, later, "BBB")) == [("AAA", late, dt.datetime(2022, 4, 1), None), ("BBB", start, end, later)]
    raised = TableSet(spark, f"{tmp_folder}/state/tables").read("raised").select("country_code", "silent_since").collect()
    assert sorted(map(tuple, raised)) == [("AAA", start), ("AAA", late), ("BBB", start)]


def test_capacity_stream_takes_late_rows(spark, inputs, tmp_folder):
    raw = inputs.raw("capacity")
    for part in (2, 0, 1):
        land(raw.where(F.pmod(F.xxhash64("value"), F.lit(3)) == part), f"{tmp_folder}/in", part)
        out = run_capacity_stream(spark, f"{tmp_folder}/in", inputs.countries, inputs.sources, f"{tmp_folder}/state")
    assert rows(out) == rows(inputs.mart("capacity_summary"))
