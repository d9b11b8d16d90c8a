"""Data-quality checks for raw, staged and mart tables.

Checks report counts of failing rows, never the rows' data, except the
list-style checks (repeated keys, orphans, negative production) whose
output is the offending keys.  All row-level checks of one table are fused
into a single aggregation; key checks aggregate first and compare the much
smaller result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.joins import bounded_broadcast
from voltaic.session import materialize
from voltaic.schemas import RAW_COLUMNS, feed_for_table

# A code is three capital ASCII letters; \z anchors at the very end, so a
# trailing newline fails too.
CODE_PATTERN = r"^[A-Z]{3}\z"


def status(failures) -> F.Column:
    c = F.col(failures) if isinstance(failures, str) else failures
    return F.when(c == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _counts_report(name: str, df: DataFrame, checks: dict[str, F.Column], label: str = "check") -> DataFrame:
    """One aggregation computing every named failure count, reshaped to rows."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(checks.values())])
    stack = ", ".join(f"'{k}', c{i}" for i, k in enumerate(checks))
    rows = agg.selectExpr(f"stack({len(checks)}, {stack}) as ({label}, failures)")
    return rows.select(F.lit(name).alias("dataset"), label,
                       F.col("failures").cast("long").alias("failures"), status("failures").alias("status"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of each raw table (an empty string or NaN is not null)."""
    return _union([_counts_report(name, df, {c: F.col(c).isNull() for c in RAW_COLUMNS}, "column_name")
                   for name, df in tables.items()])


def check_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table; a table passes when it is not empty."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
              for name, df in tables.items()]
    return _union(frames).withColumn(
        "status", F.when(F.col("row_count") > 0, F.lit("pass")).otherwise(F.lit("fail")))


def check_value_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Negative measures, and periods before the feed's first valid month."""
    frames = []
    for name, df in tables.items():
        y, m = feed_for_table(name).first_period
        before = (F.col("year") < y) | ((F.col("year") == y) & (F.col("month") < m))
        frames.append(_counts_report(name, df, {"value_at_least_0": F.col("value") < 0, "period_from": before}))
    return _union(frames)


def check_code_format(tables: dict[str, DataFrame]) -> DataFrame:
    """Country codes that are not exactly three capital letters (nulls never fail)."""
    code = F.col("country_code")
    return _union([_counts_report(name, df, {"code_length_3": F.length(code) != 3,
                                             "code_pattern": ~code.rlike(CODE_PATTERN)})
                   for name, df in tables.items()])


def check_repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys held by two or more rows, with distinct values and exact copies.

    ``exact_copies`` = rows minus distinct whole rows (nulls equal).  Whole
    rows are grouped first, so copies collapse map-side before the per-key
    counts, which then see one row per distinct whole row.
    """
    frames = []
    for name, df in tables.items():
        spec = feed_for_table(name)
        whole = df.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
        g = whole.groupBy(*spec.key).agg(
            F.sum("_copies").alias("n_rows"),
            F.count_distinct("value").alias("n_distinct_values"),
            F.count(F.lit(1)).alias("_distinct_rows"))
        g = g.where(F.col("n_rows") > 1)
        if not spec.by_source:
            g = g.withColumn("series_name", F.lit(None).cast("string"))
        frames.append(g.select(F.lit(name).alias("dataset"), "country_code", "series_name", "year", "month",
                               "n_rows", "n_distinct_values",
                               (F.col("n_rows") - F.col("_distinct_rows")).alias("exact_copies")))
    return _union(frames)


def check_orphans(tables: dict[str, DataFrame], countries: DataFrame, energy_sources: DataFrame) -> DataFrame:
    """Raw codes and series labels missing from their dimension, with row counts.

    Values are counted first, so the anti join compares one row per value.
    """
    codes = bounded_broadcast(countries.select(F.col("code").alias("orphan_value")))
    series = bounded_broadcast(energy_sources.select(F.col("code").alias("orphan_value")))
    frames = []
    for name, df in tables.items():
        cols = [("country_code", codes)]
        if feed_for_table(name).by_source:
            cols.append(("series_name", series))
        for col, parent in cols:
            counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("orphan_value"))
                      .agg(F.count(F.lit(1)).alias("n_rows")))
            frames.append(counts.join(parent, "orphan_value", "left_anti").select(
                F.lit(name).alias("dataset"), F.lit(col).alias("column_name"), "orphan_value", "n_rows"))
    return _union(frames)


def check_accepted_values(staged: dict[str, DataFrame]) -> DataFrame:
    """Categories and flags outside their allowed values, per staged dataset."""
    frames = []
    for name, df in staged.items():
        checks = {"category_accepted": F.col("category").isNotNull()
                  & ~F.col("category").isin("renewable", "fossil", "nuclear", "other")}
        if "is_aggregate_series" in df.columns:
            flag = F.col("is_aggregate_series")
            checks["flag_accepted"] = flag.isNotNull() & ~flag.isin(True, False)
        frames.append(_counts_report(name, df, checks))
    return _union(frames)


def check_unique_ids(staged: DataFrame) -> DataFrame:
    """Non-null ids held by two or more rows."""
    return (staged.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_total_covers_subtotals(share: DataFrame) -> DataFrame:
    """Country-months whose total is below a category subtotal (null sides never fail)."""
    t = F.col("total_twh")
    bad = (t < F.col("renewable_twh")) | (t < F.col("fossil_twh")) | (t < F.col("nuclear_twh"))
    return share.where(F.coalesce(bad, F.lit(False))).select(
        "country_code", "period", "renewable_twh", "fossil_twh", "nuclear_twh", "total_twh")


def check_negative_production(production: DataFrame) -> DataFrame:
    """Monthly production rows with a negative total; zero and null pass."""
    return production.where(F.col("total_production_gwh") < 0)


def check_freshness(staged: dict[str, tuple[DataFrame, int]], as_of) -> DataFrame:
    """Per staged dataset and country: latest period not after ``as_of`` and its status.

    ``staged`` maps a dataset name to (rows with country_code and period,
    allowed age in months).  A country passes when its latest period is on
    or after ``as_of`` minus that many months (clamped to month end).
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    frames = []
    for name, (df, months) in staged.items():
        g = df.groupBy("country_code").agg(
            F.max(F.when(F.col("period") <= F.lit(as_of), F.col("period"))).alias("latest_period"))
        ok = F.col("latest_period") >= F.add_months(F.lit(as_of), -months)
        frames.append(g.select(F.lit(name).alias("dataset"), "country_code", "latest_period",
                               F.when(F.coalesce(ok, F.lit(False)), F.lit("pass")).otherwise(F.lit("fail"))
                               .alias("status")))
    return _union(frames)


# ---------------------------------------------------------------------------
# Declared rule sets (model tests and contracts) and their evaluator.


@dataclass(frozen=True)
class Rule:
    """One declared check.

    ``check`` is one of: not_null, unique, unique_combination, relationship,
    at_least, between, accepted_values, length, pattern, not_less_than,
    no_negative, row_count, freshness, from_period.
    """
    check: str
    column: str | None = None
    params: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def name(self) -> str:
        return self.params.get("name", self.check)


def _row_condition(rule: Rule) -> F.Column:
    c = F.col(rule.column) if rule.column else None
    p = rule.params
    if rule.check == "not_null":
        return c.isNull()
    if rule.check == "at_least":
        return c < F.lit(p["min"])
    if rule.check == "between":
        return (c < F.lit(p["min"])) | (c > F.lit(p["max"]))
    if rule.check == "accepted_values":
        return c.isNotNull() & ~c.isin(*p["values"])
    if rule.check == "length":
        return F.length(c) != p["length"]
    if rule.check == "pattern":
        return ~c.rlike(p["regex"])
    if rule.check == "not_less_than":
        return c < F.col(p["other"])
    if rule.check == "no_negative":
        return c < 0
    if rule.check == "from_period":
        y, m = p["year"], p["month"]
        return (F.col("year") < y) | ((F.col("year") == y) & (F.col("month") < m))
    raise ValueError(f"not a row-level check: {rule.check}")


def _missing(rule: Rule, cols: set[str]) -> bool:
    needed = [rule.column] if rule.column else []
    needed += rule.params.get("columns", [])
    if "other" in rule.params:
        needed.append(rule.params["other"])
    if rule.check == "from_period":
        needed = ["year", "month"]
    return any(n not in cols for n in needed)


# The number of the entries that stand for whole rows; those of a key rule have its place in the list.
_ROWS = -1


def _key_columns(rule: Rule) -> list[str]:
    """The columns whose values a key rule groups by; empty for rules on single rows."""
    if rule.check == "unique_combination":
        return rule.params["columns"]
    if rule.check == "freshness":
        return ["country_code"]
    return [rule.column] if rule.check in ("unique", "relationship") else []


def _failures(number: int, rule: Rule, as_of: dt.date | None) -> F.Column:
    """Failures of one rule, summed over the groups that ``evaluate_rules`` forms."""
    own, n, value = F.col("rule") == number, F.col("n"), F.get("key", F.lit(0))
    if rule.check == "row_count":
        return F.when(F.coalesce(F.sum(F.when(F.col("rule") == _ROWS, n)), F.lit(0)) > 0, 0).otherwise(1)
    if rule.check == "unique":
        return F.count_if(own & (n > 1) & value.isNotNull())
    if rule.check == "unique_combination":
        return F.count_if(own & (n > 1))
    if rule.check == "relationship":
        return F.sum(F.when(own & ~F.col("known") & value.isNotNull(), n))
    if rule.check == "freshness":
        recent = F.col("latest") >= F.add_months(F.lit(as_of), -rule.params["months"])
        return F.count_if(own & ~F.coalesce(recent, F.lit(False)))
    return F.sum(F.when((F.col("rule") == _ROWS) & F.array_contains("key", str(number)), n))


def evaluate_rules(dataset: str, df: DataFrame, rules: list[Rule],
                   parents: dict[str, DataFrame] | None = None, as_of=None) -> DataFrame:
    """Evaluate declared rules on one table: ``dataset, check, column_name, failures, status``.

    The table is read once.  Each row yields one entry that lists the row-level
    rules it breaks and one entry per key rule with the row's key; parents add
    their keys as known ones.  All entries are counted by rule and key in one
    grouping, which shrinks them before the shuffle, so neither a frequent key
    nor a large parent table needs a join.  Keys are compared as text.

    A rule naming a column the table lacks reports ``missing_column`` with null
    failures.  Freshness rules are left out when there is no ``as_of``.
    """
    if as_of is not None and not isinstance(as_of, dt.date):
        as_of = dt.date.fromisoformat(str(as_of))
    rules = [r for r in rules if r.check != "freshness" or as_of is not None]
    present = {i: r for i, r in enumerate(rules) if not _missing(r, set(df.columns))}
    no_day = F.lit(None).cast("date")

    def entry(number: int, key: F.Column, day: F.Column = no_day) -> F.Column:
        return F.struct(F.lit(number).alias("rule"), key.cast("array<string>").alias("key"), day.alias("day"))

    def key_of(columns: list[str]) -> F.Column:
        return F.array(*[F.col(c).cast("string") for c in columns])

    broken = [F.when(_row_condition(r), F.lit(str(i))) for i, r in present.items()
              if r.check != "row_count" and not _key_columns(r)]
    entries = [entry(_ROWS, F.array_compact(F.array(*broken)) if broken else F.array())]
    for i, r in present.items():
        if r.check == "freshness":
            entries.append(entry(i, key_of(_key_columns(r)), F.when(F.col(r.column) <= F.lit(as_of), F.col(r.column)).cast("date")))
        elif _key_columns(r):
            entries.append(entry(i, key_of(_key_columns(r))))
    keyed = df.select(F.inline(F.array(*entries))).select("*", F.lit(1).alias("n"), F.lit(False).alias("known"))
    for i, r in present.items():
        if r.check == "relationship":
            parent = parents[r.params["parent"]]
            keyed = keyed.unionByName(parent.select(F.inline(F.array(entry(i, key_of([r.params["field"]])))))
                                      .select("*", F.lit(0).alias("n"), F.lit(True).alias("known")))
    groups = keyed.groupBy("rule", "key").agg(F.sum("n").alias("n"), F.max("known").alias("known"), F.max("day").alias("latest"))
    counts = groups.agg(F.count(F.lit(1)).alias("groups"), *[
        F.coalesce(_failures(i, r, as_of), F.lit(0)).cast("long").alias(f"f{i}") for i, r in present.items()])
    report = counts.select(F.inline(F.array(*[
        F.struct(F.lit(dataset).alias("dataset"), F.lit(r.name).alias("check"), F.lit(r.column).cast("string").alias("column_name"),
                 (F.col(f"f{i}") if i in present else F.lit(None).cast("long")).alias("failures"))
        for i, r in enumerate(rules)])))
    return report.withColumn("status", F.when(F.col("failures").isNull(), F.lit("missing_column")).otherwise(status("failures")))


def evaluate_suite(tables: dict[str, DataFrame], suite: dict[str, list[Rule]],
                   parents: dict[str, DataFrame] | None = None, as_of=None) -> DataFrame:
    """Evaluate a rule set over many tables into one report."""
    # Each table's report is a few rows: store it, so the final union stays a
    # small plan instead of one tree holding every table's pipeline.
    return _union([materialize(evaluate_rules(name, tables[name], rules, parents, as_of))
                   for name, rules in suite.items() if name in tables])
