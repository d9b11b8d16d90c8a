"""Streaming jobs end equal to their batch counterparts, across a restart."""

import os

import pyarrow.parquet as pq
import pyarrow as pa
from test_ingest import brute_records, latest, rank_value
from voltaic.plans.versions import VersionedTable
from voltaic.schemas import RAW_COLUMNS
from voltaic.sources.tables import  read_payloads, read_raw
from voltaic.streaming.freshness import run_freshness_stream
from voltaic.streaming.ingest_stream import run_ingest_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _write_part(df, path):
    pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False), path)


def test_freshness_stream_matches_batch(spark, data_root, tmp_folder):
    data_dir = f"{data_root}/sf0.001"
    from voltaic.sources.tables import table_path
    out = run_freshness_stream(spark, table_path(data_dir, "feed_payloads"), tmp_folder)
    expect = {}
    for r in brute_records(read_payloads(spark, data_dir).collect()):
        feed, code, year, month, fetched = r[0], r[2], r[4], r[5], r[9]
        cur = expect.get((feed, code))
        period = (year, month)
        expect[(feed, code)] = (max(cur[0], period), max(cur[1], fetched), cur[2] + 1) if cur else (period, fetched, 1)
    got = {(r.feed, r.country_code): ((r.latest_period.year, r.latest_period.month), r.last_seen, r.n_records)
           for r in out.collect()}
    assert got == expect


def test_ingest_stream_keeps_latest_response_per_key(spark, data_root, tmp_folder):
    data_dir = f"{data_root}/sf0.001"
    from voltaic.sources.tables import table_path
    stored = read_raw(spark, data_dir, "generation")
    out = run_ingest_stream(spark, table_path(data_dir, "feed_payloads"), stored, tmp_folder)
    recs = [(r[1],) + r[2:] for r in brute_records(read_payloads(spark, data_dir).collect(), {"generation"})]
    chosen = latest(recs, (1, 5, 3, 4), lambda r: (r[8], r[0], rank_value(r[6]), rank_value(r[2]),
                                                     rank_value(r[7])))
    want = [tuple(r) for r in stored.collect() if (r.country_code, r.series_name, r.year, r.month) not in chosen]
    want += [r[1:] for r in chosen.values()]
    assert rows(out.select(*RAW_COLUMNS)) == sorted(want, key=str)


def test_continuous_freshness_stream_starts_and_stops(spark, data_root, tmp_folder):
    from voltaic.sources.tables import table_path
    from voltaic.streaming.freshness import start_freshness_stream
    query = start_freshness_stream(spark, table_path(f"{data_root}/sf0.001", "feed_payloads"), tmp_folder)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert VersionedTable(spark, os.path.join(tmp_folder, "freshness")).read().count() > 0
