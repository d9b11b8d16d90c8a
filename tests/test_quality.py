"""Each quality rule on a passing and a failing input, and the rule evaluator."""

import datetime as dt

from voltaic.operators import quality
from voltaic.operators.quality import Rule, evaluate_rules
from voltaic.schemas import RAW_SCHEMA

T = dt.datetime(2026, 1, 1)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_code_format_checks(spark):
    good = raw(spark, [("ABC", "x", 2020, 1, "Solar", 1.0, False, T)])
    bad = raw(spark, [("ABC\n", "x", 2020, 1, "Solar", 1.0, False, T), ("abc", "x", 2020, 1, "Solar", 1.0, False, T),
                      ("AB", "x", 2020, 1, "Solar", 1.0, False, T), ("ÀBC", "x", 2020, 1, "Solar", 1.0, False, T)])
    out = {(r.dataset, r.check): (r.failures, r.status) for r in quality.check_code_format(
        {"raw_monthly_generation": good, "raw_monthly_demand": bad}).collect()}
    assert out[("raw_monthly_generation", "code_length_3")] == (0, "pass")
    assert out[("raw_monthly_generation", "code_pattern")] == (0, "pass")
    assert out[("raw_monthly_demand", "code_length_3")] == (2, "fail")
    assert out[("raw_monthly_demand", "code_pattern")] == (4, "fail")


def test_value_ranges_use_each_feeds_first_month(spark):
    rows = [("ABC", "x", 2015, 12, "Solar", 1.0, False, T), ("ABC", "x", 2016, 1, "Solar", -1.0, False, T),
            ("ABC", "x", 1999, 12, "Solar", None, False, T)]
    out = {(r.dataset, r.check): r.failures for r in quality.check_value_ranges(
        {"raw_monthly_capacity": raw(spark, rows), "raw_monthly_generation": raw(spark, rows)}).collect()}
    assert out[("raw_monthly_capacity", "period_from")] == 2
    assert out[("raw_monthly_generation", "period_from")] == 1
    assert out[("raw_monthly_capacity", "value_at_least_0")] == 1


def test_repeated_keys_counts_copies_and_values(spark):
    rows = [("ABC", "n", 2020, 1, "Solar", 1.0, False, T), ("ABC", "n", 2020, 1, "Solar", 1.0, False, T),
            ("ABC", "n", 2020, 1, "Solar", 2.0, False, T), ("ABC", None, 2020, 1, "Solar", None, None, T),
            ("ABC", None, 2020, 1, "Solar", None, None, T), ("ABC", "n", 2020, 2, "Solar", 1.0, False, T)]
    out = quality.check_repeated_keys({"raw_monthly_generation": raw(spark, rows)}).collect()
    assert [(r.month, r.n_rows, r.n_distinct_values, r.exact_copies) for r in out] == [(1, 5, 2, 2)]


def test_orphans_are_exact_matches(spark):
    rows = [("ABC", "n", 2020, 1, "Solar", 1.0, False, T), ("abc", "n", 2020, 1, "solar", 1.0, False, T),
            ("ABC", "n", 2020, 1, "Solar ", 1.0, False, T), ("ABC", "n", 2020, 1, "", 1.0, False, T)]
    countries = spark.createDataFrame([("ABC", "A", "R")], "code string, name string, region string")
    sources = spark.createDataFrame([("Solar", "solar", "renewable")], "code string, name string, category string")
    out = sorted((r.column_name, r.orphan_value, r.n_rows) for r in quality.check_orphans(
        {"raw_monthly_generation": raw(spark, rows)}, countries, sources).collect())
    assert out == [("country_code", "abc", 1), ("series_name", "", 1), ("series_name", "Solar ", 1),
                   ("series_name", "solar", 1)]


def test_freshness_clamps_to_month_end(spark):
    # as_of 2024-05-31 minus 3 months is 2024-02-29 (clamped), so March passes and February fails.
    df = spark.createDataFrame([("AAA", dt.date(2024, 3, 1)), ("BBB", dt.date(2024, 2, 1)),
                                ("CCC", dt.date(2024, 9, 1))], "country_code string, period date")
    out = {r.country_code: (r.latest_period, r.status) for r in
           quality.check_freshness({"stage_generation": (df, 3)}, dt.date(2024, 5, 31)).collect()}
    assert out["AAA"] == (dt.date(2024, 3, 1), "pass")
    assert out["BBB"] == (dt.date(2024, 2, 1), "fail")
    assert out["CCC"] == (None, "fail")


def test_evaluator_reports_missing_columns_and_failures(spark):
    df = spark.createDataFrame([("ABC", 1.0), ("ABC", -2.0), (None, 3.0)], "country_code string, v double")
    parent = spark.createDataFrame([("XYZ",)], "code string")
    rules = [Rule("not_null", "country_code"), Rule("at_least", "v", {"min": 0}), Rule("unique", "country_code"),
             Rule("relationship", "country_code", {"parent": "p", "field": "code"}), Rule("not_null", "nope"),
             Rule("row_count")]
    out = {(r.check, r.column_name): (r.failures, r.status)
           for r in evaluate_rules("t", df, rules, {"p": parent}).collect()}
    assert out[("not_null", "country_code")] == (1, "fail")
    assert out[("at_least", "v")] == (1, "fail")
    assert out[("unique", "country_code")] == (1, "fail")
    assert out[("relationship", "country_code")] == (2, "fail")
    assert out[("not_null", "nope")] == (None, "missing_column")
    assert out[("row_count", None)] == (0, "pass")


def test_freshness_clock_from_session_setting(spark, data_root):
    from voltaic.plans import jobs
    spark.conf.set("voltaic.freshness.asOf", "2000-01-31")
    try:
        out = jobs.check_freshness(spark, f"{data_root}/sf0.001").collect()
    finally:
        spark.conf.unset("voltaic.freshness.asOf")
    assert all(r.latest_period is None or r.latest_period <= dt.date(2000, 1, 31) for r in out)


def test_contracts_name_the_columns_tables_have(spark, data_root):
    from voltaic.operators.rulesets import CONTRACTS
    from voltaic.plans.jobs import Inputs, _model_tables
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    tables = inputs.raw_tables() | _model_tables(inputs)
    assert set(CONTRACTS) == set(tables)
    for name, rules in CONTRACTS.items():
        assert {r.column for r in rules if r.column} == set(tables[name].columns), name


def test_contracts_report_what_breaks_them(spark):
    """One sound row passes every rule of its table; a made-up bad one fails those it breaks."""
    import datetime as dt
    from voltaic.operators.quality import evaluate_suite
    from voltaic.operators.rulesets import CONTRACTS
    from voltaic.schemas import RAW_SCHEMA
    name, at = "raw_monthly_demand", dt.datetime(2026, 1, 1)
    sound, bad = ("AAA", "A", 2024, 1, "Demand", 1.0, False, at), ("AAA", None, 1999, 1, "Demand", -1.0, False, at)
    for row, failed in ((sound, set()), (bad, {"country_name", "year", "value"})):
        report = evaluate_suite({name: spark.createDataFrame([row], RAW_SCHEMA)}, {name: CONTRACTS[name]}).collect()
        assert {r.column_name for r in report if r.failures} == failed


def test_rules_of_a_table_take_one_scan(spark, tmp_folder):
    """Row, uniqueness, parent and freshness rules together read the table and each parent rule's parent once."""
    spark.createDataFrame([("AAA", "1", dt.date(2024, 1, 1))], "country_code string, id string, period date").write.parquet(f"{tmp_folder}/t")
    spark.createDataFrame([("AAA",)], "code string").write.parquet(f"{tmp_folder}/p")
    rules = [Rule("row_count"), Rule("not_null", "id"), Rule("unique", "id"), Rule("freshness", "period", {"months": 3}),
             Rule("unique_combination", None, {"columns": ["country_code", "period"]}),
             Rule("relationship", "country_code", {"parent": "p", "field": "code"})]
    report = evaluate_rules("t", spark.read.parquet(f"{tmp_folder}/t"), rules, {"p": spark.read.parquet(f"{tmp_folder}/p")}, "2024-02-01")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2 and "Join" not in plan
    assert {(r.failures, r.status) for r in report.collect()} == {(0, "pass")}


def test_rules_count_like_plain_loops(spark):
    """Null, repeated and orphaned keys, on rows drawn at random, on none at all, and with keys that hold separators."""
    import random
    from collections import Counter
    rnd, codes = random.Random(5), ["AAA", "BBB", "A,A", "", None]
    rows = [(rnd.choice(codes), rnd.choice(codes), rnd.choice([None, 1.0, -1.0]), rnd.choice([None, dt.date(2024, 1, 1), dt.date(2023, 1, 1)]))
            for _ in range(60)]
    rules = [Rule("row_count"), Rule("at_least", "v", {"min": 0}), Rule("unique", "id"), Rule("freshness", "period", {"months": 3}),
             Rule("unique_combination", None, {"columns": ["country_code", "id"]}),
             Rule("relationship", "country_code", {"parent": "p", "field": "code"})]
    parent = spark.createDataFrame([("AAA",), ("AAA",), ("CCC",), (None,)], "code string")
    for part in (rows, rows[:7], []):
        latest = {c: max([p for x, _, _, p in part if x == c and p], default=None) for c in {x[0] for x in part}}
        expected = {
            "row_count": int(not part), "at_least": sum(v is not None and v < 0 for _, _, v, _ in part),
            "unique": sum(n > 1 and key is not None for key, n in Counter(x[1] for x in part).items()),
            "unique_combination": sum(n > 1 for n in Counter(x[:2] for x in part).values()),
            "relationship": sum(c not in ("AAA", None) for c, *_ in part),
            "freshness": sum(p is None or p < dt.date(2023, 11, 15) for p in latest.values())}
        table = spark.createDataFrame(part, "country_code string, id string, v double, period date")
        assert {r.check: r.failures for r in evaluate_rules("t", table, rules, {"p": parent}, dt.date(2024, 2, 15)).collect()} == expected


def test_model_suite_reports_what_breaks_it(spark):
    """A sound staged row passes every test of its table; each made-up bad table fails those that it breaks."""
    from voltaic.operators.quality import evaluate_suite
    from voltaic.operators.rulesets import MODEL_TESTS
    columns = "id string, country_code string, period date, is_aggregate_entity boolean, demand_twh double"
    parents = {"countries": spark.createDataFrame([("AAA",)], "code string"), "energy_sources": spark.createDataFrame([], "code string")}
    sound, old = ("1", "AAA", dt.date(2024, 1, 1), False, 2.0), ("2", "AAAA", dt.date(2020, 1, 1), None, -1.0)
    for rows, failed in (([sound], set()), ([sound, sound], {("unique", "id")}),
                         ([sound, old], {("length", "country_code"), ("relationship", "country_code"), ("not_null", "is_aggregate_entity"),
                                         ("at_least", "demand_twh"), ("freshness", "period")})):
        report = evaluate_suite({"stage_demand": spark.createDataFrame(rows, columns)}, MODEL_TESTS, parents, "2024-03-01").collect()
        assert len(report) == len(MODEL_TESTS["stage_demand"])
        assert {(r.check, r.column_name) for r in report if r.failures} == failed


def test_model_report_covers_every_table(spark, data_root):
    from voltaic.operators.rulesets import MODEL_TESTS
    from voltaic.plans import jobs
    report = jobs.model_test_report(spark, f"{data_root}/sf0.001").collect()
    assert {r.dataset: 0 for r in report} == dict.fromkeys(MODEL_TESTS, 0)
    assert all(r.status in ("pass", "fail") for r in report)
