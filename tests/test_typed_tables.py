"""Recorded answers and typed tables against a plain reading of the bodies, one response at a time."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from voltaic.plans.typed_tables import TypedTables
from voltaic.sources.recorded import fetched_responses

ANSWERS = "response_id long, run_id long, feed string, ended_at timestamp_ntz, status int, body string"


def answers(spark, rows):
    """Made-up answers, one minute apart, from (run_id, feed, status, records or body)."""
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(100 - i, run, feed, start + dt.timedelta(minutes=i), status, body if isinstance(body, str | None) else json.dumps({"data": body}))
                                  for i, (run, feed, status, body) in enumerate(rows)], ANSWERS)


def plain_fetch(rows):
    first = {}
    for row in sorted(rows, key=lambda r: (r.ended_at, r.response_id)):
        if row.status == 200 and row.body is not None:
            first.setdefault((row.run_id, row.feed), row)
    return sorted(first.values(), key=lambda r: (r.ended_at, r.run_id))


def plain_kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -2**63 <= value < 2**63:
        return "bigint"
    return "double" if isinstance(value, int | float) else "string"


def plain_history(responses):
    """The history by going through all records in order."""
    kinds, known, out = {}, {}, []
    for row in responses:
        changed = {}
        for record in json.loads(row.body).get("data") or []:
            for key, value in record.items():
                if value is not None:
                    kinds.setdefault((row.feed, key), set()).add(plain_kind(value))
                    changed[row.feed, key] = True
        for at in changed:
            now = kinds[at]
            name = next(iter(now)) if len(now) == 1 else "double" if now == {"bigint", "double"} else "string"
            if known.get(at) != name:
                known[at] = name
                out.append((*at, name, row.run_id, row.ended_at))
    return sorted(out)


def test_first_success_of_each_run_and_feed(spark):
    rows = [(1, "demand", 503, "{}"), (1, "demand", 200, None), (1, "demand", 200, [{"a": 1}]), (1, "demand", 200, [{"a": 2}]),
            (2, "demand", 404, "{}"), (2, "capacity", 200, [])]
    got = {(r.run_id, r.feed): (r.response_id, r.attempts) for r in fetched_responses(answers(spark, rows)).collect()}
    assert got == {(1, "demand"): (98, 3), (2, "capacity"): (95, 1)}


def test_columns_appear_and_widen(spark, tmp_folder):
    rows = [(1, "demand", 200, [{"n": 3, "flag": True, "Odd key": None}, {"n": None}, {}]),
            (2, "demand", 200, [{"n": 2.5, "flag": None, "big": 2**70, "N": "x"}]),
            (3, "demand", 200, [{"n": 4, "flag": 1, "Odd key": {"a": [1]}, "big": 1}]),
            (4, "demand", 200, [{"n": "4b"}, {"n": 7}])]
    store = TypedTables(spark, f"{tmp_folder}/typed")
    store.append(fetched_responses(answers(spark, rows[:3])))
    assert dict(store.read("demand").dtypes) == {"_response_id": "bigint", "n": "double", "flag": "string", "big": "double", "N_": "string", "Odd key": "string"}
    assert Counter(r.n for r in store.read("demand").select("n").collect()) == Counter([3.0, None, None, 2.5, 4.0])
    store.append(fetched_responses(answers(spark, rows)))
    table = store.read("demand")
    assert table.count() == 7
    assert Counter(r[0] for r in table.select("n").collect()) == Counter(["3", None, None, "2.5", "4.0", "4b", "7"])
    assert {r[0] for r in table.select("Odd key").collect()} == {None, '{"a":[1]}'}
    assert {r[0] for r in table.select("flag").collect()} == {None, "true", "1"}


def test_history_and_rows_do_not_depend_on_the_split(spark, data_root, tmp_folder):
    recorded = spark.read.parquet(f"{data_root}/odd/recorded_responses.parquet")
    expected = plain_fetch(recorded.collect())
    once, twice = TypedTables(spark, f"{tmp_folder}/once"), TypedTables(spark, f"{tmp_folder}/twice")
    fetched = fetched_responses(recorded)
    once.append(fetched)
    middle = expected[len(expected) // 2].ended_at
    twice.append(fetched.where(F.col("fetched_at") < F.lit(middle)))
    twice = TypedTables(spark, f"{tmp_folder}/twice")
    twice.append(fetched)
    assert sorted(map(tuple, once.history().collect())) == sorted(map(tuple, twice.history().collect())) == plain_history(expected)
    for feed in sorted({r.feed for r in expected}):
        rows = once.read(feed)
        assert rows.count() == sum(len(json.loads(r.body).get("data") or []) for r in expected if r.feed == feed)
        other = twice.read(feed)
        assert rows.dtypes == other.dtypes and rows.exceptAll(other).isEmpty() and other.exceptAll(rows).isEmpty()
    number = twice.record["number"]
    twice.append(fetched)
    assert twice.record["number"] == number
