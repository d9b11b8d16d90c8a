"""Ingestion against a brute-force reading of the landed JSON bodies."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from voltaic.schemas import FEEDS, PAYLOADS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from voltaic.sources.payloads import flatten_payload_records, normalise_records
from voltaic.sources.tables import read_payloads


def brute_records(payload_rows, feeds=None):
    """Normalised records, read with the json module one record at a time."""
    out = []
    for p in payload_rows:
        if p.status != 200 or (feeds and p.feed not in feeds):
            continue
        spec = FEEDS[p.feed]
        for rec in json.loads(p.body).get("data") or []:
            code = rec.get("entity_code")
            if code is None or code == "":
                continue
            parts = rec["date"].split("-")
            value = rec.get(spec.measure)
            out.append((p.feed, p.payload_id, code, rec["entity"] if "entity" in rec else "",
                        int(parts[0]), int(parts[1]),
                        (rec.get("series") or "") if spec.by_source else spec.constant_series,
                        None if value is None else float(value),
                        rec["is_aggregate_series"] if "is_aggregate_series" in rec else False,
                        p.fetched_at))
    return out


def latest(rows, key_idx, order):
    best = {}
    for r in rows:
        k = tuple(r[i] for i in key_idx)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


def rank_value(v):
    return (0, 0.0) if v is None else (1, v)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    data_dir = f"{data_root}/odd"
    return data_dir, read_payloads(spark, data_dir)


def test_normalise_matches_brute_force(odd):
    _, payloads = odd
    got = sorted((tuple(r) for r in normalise_records(payloads).select(
        "feed", "payload_id", *RAW_COLUMNS).collect()), key=str)
    want = sorted(brute_records(payloads.collect()), key=str)
    assert len(got) == len(want)
    assert got == want


def test_flatten_keeps_absent_and_null_apart(odd):
    _, payloads = odd
    rows = flatten_payload_records(payloads).collect()
    want = []
    for p in payloads.collect():
        spec = FEEDS[p.feed]
        for pos, rec in enumerate(json.loads(p.body).get("data") or []):
            vals = []
            for name in ["entity", "entity_code", "date", "series", "is_aggregate_series", spec.measure]:
                v = rec.get(name)
                text = None if v is None else (v if isinstance(v, str) else json.dumps(v))
                vals += [text, name in rec]
            want.append((p.payload_id, p.feed, p.fetched_at, pos, *vals))
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def _payloads(spark, bodies, feed="generation", status=200):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i + 1, feed, t + dt.timedelta(days=i), status, b) for i, b in enumerate(bodies)],
                                 PAYLOADS_SCHEMA)


def test_unparseable_kept_date_fails_the_job(spark):
    # Made-up response with a record whose date cannot be read.
    p = _payloads(spark, ['{"data": [{"entity_code": "AAA", "date": "n/a", "series": "Solar", "generation_twh": 1.0}]}'])
    with pytest.raises((Py4JJavaError, PySparkException)):
        normalise_records(p).collect()


def test_records_without_code_are_skipped_before_dates(spark):
    # Made-up responses: regional aggregates without a code carry unusable dates.
    bodies = ['{"stats": {"count": 3}, "data": [{"entity": "Region", "date": "2026-Q2", "generation_twh": 1.0},'
              ' {"entity_code": null, "date": ""}, {"entity_code": "", "date": "n/a"},'
              ' {"entity_code": "AAA", "date": "2026-5-1", "generation_twh": 2.5, "unit": "TWh"}]}',
              '{"error": {"code": 429}}', '{"data": []}']
    rows = normalise_records(_payloads(spark, bodies)).collect()
    assert [(r.country_code, r.country_name, r.year, r.month, r.series_name, r.value, r.is_aggregate_series)
            for r in rows] == [("AAA", "", 2026, 5, "", 2.5, False)]


def test_invalid_json_body_fails(spark):
    p = _payloads(spark, ['{"data": [{"entity_code": "AAA"}'])
    with pytest.raises((Py4JJavaError, PySparkException)):
        flatten_payload_records(p).collect()


@pytest.mark.parametrize("job, feed", [("ingest_demand", "demand"), ("quarantine_ingest", "generation")])
def test_ingest_job_keeps_earlier_rows(spark, tmp_folder, monkeypatch, job, feed):
    """A second call with other responses keeps what the first one merged."""
    from voltaic.plans import jobs
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{tmp_folder}/raw_monthly_{feed}.parquet")
    monkeypatch.setattr(jobs, "_state_folder", lambda *_: f"{tmp_folder}/state")
    for month in (1, 2):  # made-up responses
        body = f'{{"data": [{{"entity": "A", "entity_code": "AAA", "series": "Wind", "date": "2024-0{month}", "{feed}_twh": {month}}}]}}'
        _payloads(spark, [body], feed=feed).write.mode("overwrite").parquet(f"{tmp_folder}/feed_payloads.parquet")
        out = getattr(jobs, job)(spark, tmp_folder)
    assert sorted((r.month, r.value) for r in out.collect()) == [(1, 1.0), (2, 2.0)]


def test_evolving_tables_keep_rows_and_columns(spark, tmp_folder, monkeypatch):
    """Each call adds its new responses; two keys that would share a column name keep apart, whichever call they come in."""
    from voltaic.plans import jobs
    for spec in FEEDS.values():
        spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{tmp_folder}/{spec.table}.parquet")
    monkeypatch.setattr(jobs, "_state_folder", lambda *_: f"{tmp_folder}/state")
    landed = None
    for number, extra in enumerate(['"a-b": "x"', '"a b": "y"', '"a-b": "z"', None], 1):  # made-up responses, and a call without a new one
        if extra:
            body = f'{{"data": [{{"entity_code": "AAA", "date": "2024-0{number}", "demand_twh": 1, {extra}}}]}}'
            one = spark.createDataFrame([(number, "demand", dt.datetime(2026, 1, number), 200, body)], PAYLOADS_SCHEMA)
            landed = one if landed is None else landed.unionByName(one)
            landed.write.mode("overwrite").parquet(f"{tmp_folder}/feed_payloads.parquet")
        out = jobs.schema_evolution_append(spark, tmp_folder)
    assert out.columns == ["dataset", *RAW_COLUMNS, "a_b", "a_b_"]
    assert sorted((r.month, r.a_b, r.a_b_) for r in out.collect()) == [(1, "x", None), (2, None, "y"), (3, "z", None)]


def _expected_sequential(stored, payload_rows):
    """Apply responses one at a time in (fetched_at, payload_id) order."""
    table = [tuple(r) for r in stored]
    for p in sorted(payload_rows, key=lambda r: (r.fetched_at, r.payload_id)):
        if p.feed != "generation" or p.status != 200:
            continue
        recs = [r[2:] for r in brute_records([p])]
        chosen = latest(recs, (0, 4, 2, 3), lambda r: (rank_value(r[5]), rank_value(r[1]), rank_value(r[6])))
        table = [r for r in table if (r[0], r[4], r[2], r[3]) not in chosen] + list(chosen.values())
    return sorted(table, key=str)


def test_command_line_lists_every_job():
    from voltaic.__main__ import available
    names = available()
    assert {"country_ranking", "ingest_generation", "refresh_all", "implied_emission_factors"} <= set(names)
    assert "Inputs" not in names


def test_each_record_is_parsed_once(spark):
    from voltaic.sources.payloads import normalise_records
    recs = normalise_records(_payloads(spark, ['{"data": []}']), "generation", keep_record=True)
    plan = recs._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("from_json(StructField"), plan.count("from_json(MapType")) == (1, 1)


def test_spread_only_when_fewer_splits_than_cores(spark):
    from voltaic.sources.payloads import spread
    cores = spark.sparkContext.defaultParallelism
    one = _payloads(spark, ['{"data": []}'] * 3).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = _payloads(spark, ['{"data": []}'] * 3).repartition(cores + 2)
    assert spread(many).rdd.getNumPartitions() == cores + 2
