"""The declared test suite for the staged views and marts, and the column contracts.

Both are plain data: lists of ``Rule`` per dataset, evaluated by
``quality.evaluate_suite``.  Contracts list every column they expect, so a
contract naming a column its table lacks reports ``missing_column``.
"""

from __future__ import annotations

from voltaic.operators.quality import CODE_PATTERN, Rule
from voltaic.schemas import FEEDS, RAW_COLUMNS, FeedSpec

CATEGORY_VALUES = ["renewable", "fossil", "nuclear", "other"]
MART_KEY = ["country_code", "country_name", "region", "year_month"]


def _nn(*cols):
    return [Rule("not_null", c) for c in cols]


def _min0(*cols):
    return [Rule("at_least", c, {"min": 0}) for c in cols]


def _pct(col):
    return [Rule("between", col, {"min": 0, "max": 100})]


def _key(*cols):
    return [Rule("unique_combination", None, {"columns": list(cols), "name": "unique_combination"})]


def _base():
    return [*_nn("id"), Rule("unique", "id"), *_nn("country_code"), Rule("length", "country_code", {"length": 3}),
            Rule("relationship", "country_code", {"parent": "countries", "field": "code"}), *_nn("period")]


def _series():
    return [*_nn("source_series"),
            Rule("relationship", "source_series", {"parent": "energy_sources", "field": "code"}),
            *_nn("category"), Rule("accepted_values", "category", {"values": CATEGORY_VALUES})]


def _fresh(months):
    return [Rule("freshness", "period", {"months": months})]


MODEL_TESTS: dict[str, list[Rule]] = {
    "stage_generation": [*_base(), *_series(), *_nn("generation_twh"), *_min0("generation_twh"),
                         *_pct("share_of_generation_pct"),
                         Rule("pattern", "country_code", {"regex": CODE_PATTERN}), *_fresh(3)],
    "stage_capacity": [*_base(), *_series(), *_nn("capacity_gw"), *_min0("capacity_gw"), *_fresh(12)],
    "stage_demand": [*_base(), *_nn("is_aggregate_entity"), *_min0("demand_twh"), *_fresh(3)],
    "stage_emissions": [*_base(), *_series(), *_nn("emissions_mtco2"), *_min0("emissions_mtco2"),
                        *_pct("share_of_emissions_pct"), *_fresh(12)],
    "stage_carbon_intensity": [*_base(), *_nn("emissions_intensity_gco2_per_kwh"),
                               *_min0("emissions_intensity_gco2_per_kwh"), *_fresh(12)],
    "renewable_share": [*_nn("country_code", "period", "total_twh"),
                        *_min0("renewable_twh", "fossil_twh", "nuclear_twh", "total_twh"),
                        *_pct("renewable_share_pct"), *_key("country_code", "period"),
                        *[Rule("not_less_than", "total_twh", {"other": o, "name": f"total_covers_{o}"})
                          for o in ("renewable_twh", "fossil_twh", "nuclear_twh")]],
    "production_summary": [*_nn(*MART_KEY, "total_production_gwh", "total_renewable_gwh", "total_fossil_gwh"),
                           *_min0("total_renewable_gwh", "total_fossil_gwh", "total_nuclear_gwh",
                                  "total_production_gwh"),
                           *_pct("renewable_share_pct"), *_key("country_code", "year_month"),
                           Rule("no_negative", "total_production_gwh", {"name": "positive_production"})],
    "country_ranking": [*_nn("country_code", "country_name", "region", "rank_renewable_share",
                             "rank_total_renewable"),
                        *_pct("avg_renewable_share_pct"), Rule("unique", "country_code"),
                        Rule("length", "country_code", {"length": 3})],
    "co2_savings": [*_nn(*MART_KEY), *_min0("total_renewable_gwh", "co2_avoided_tons",
                                            "equivalent_cars_removed", "equivalent_trees_planted"),
                    *_key("country_code", "year_month")],
    "capacity_summary": [*_nn(*MART_KEY, "total_capacity_gw", "renewable_capacity_gw"),
                         *_min0("renewable_capacity_gw", "fossil_capacity_gw", "total_capacity_gw"),
                         *_key("country_code", "year_month")],
    "demand_summary": [*_nn(*MART_KEY, "total_demand_gwh", "avg_monthly_demand_gwh"),
                       *_min0("total_demand_gwh", "avg_monthly_demand_gwh"), *_key("country_code", "year_month")],
    "emissions_summary": [*_nn(*MART_KEY, "total_emissions_mtco2"),
                          *_min0("fossil_emissions_mtco2", "total_emissions_mtco2"),
                          *_key("country_code", "year_month")],
    "intensity_summary": [*_nn(*MART_KEY), *_min0("avg_intensity_gco2_per_kwh", "min_intensity_gco2_per_kwh",
                                                  "max_intensity_gco2_per_kwh"),
                          *_key("country_code", "year_month")],
}


def _contract(columns: dict[str, str], allow_null: tuple[str, ...] = ()) -> list[Rule]:
    """Row count, a null check per column, and a validity check by column kind.

    Kinds: 'text', 'measure' (at least 0), 'pct' (0 to 100), 'flag'
    (true or false), 'period:YYYY-MM' (raw year and month from that month).
    """
    rules = [Rule("row_count")]
    for col, kind in columns.items():
        if kind.startswith("period:"):
            y, m = (int(x) for x in kind.split(":")[1].split("-"))
            rules += [Rule("not_null", "year"), Rule("not_null", "month"),
                      Rule("from_period", "year", {"year": y, "month": m, "name": "invalid"})]
            continue
        if col not in allow_null:
            rules.append(Rule("not_null", col, {"name": "missing"}))
        if kind == "measure":
            rules.append(Rule("at_least", col, {"min": 0, "name": "invalid"}))
        elif kind == "pct":
            rules.append(Rule("between", col, {"min": 0, "max": 100, "name": "invalid"}))
        elif kind == "flag":
            rules.append(Rule("accepted_values", col, {"values": [True, False], "name": "invalid"}))
    return rules


def _raw(spec: FeedSpec) -> list[Rule]:
    """The contract of a raw table: every column of its schema, values nullable, periods from the feed's first."""
    first = "period:{:04d}-{:02d}".format(*spec.first_period)
    kinds = {"year": first, "value": "measure", "is_aggregate_series": "flag"}
    return _contract({c: kinds.get(c, "text") for c in RAW_COLUMNS if c != "month"}, ("value",))


_STAGE = {"id": "text", "country_code": "text", "country_name": "text", "region": "text"}
_SOURCE = {"source_series": "text", "source_name": "text", "category": "text", "period": "text"}
_MART = {"country_code": "text", "country_name": "text", "region": "text", "year_month": "text"}

CONTRACTS: dict[str, list[Rule]] = {
    **{spec.table: _raw(spec) for spec in FEEDS.values()},
    "stage_generation": _contract({**_STAGE, **_SOURCE, "generation_twh": "measure",
                                   "share_of_generation_pct": "pct", "is_aggregate_series": "flag",
                                   "fetched_at": "text"}),
    "stage_capacity": _contract({**_STAGE, **_SOURCE, "capacity_gw": "measure", "fetched_at": "text"}),
    "stage_demand": _contract({**_STAGE, "period": "text", "demand_twh": "measure",
                               "is_aggregate_entity": "flag", "fetched_at": "text"}),
    "stage_emissions": _contract({**_STAGE, **_SOURCE, "emissions_mtco2": "measure",
                                  "share_of_emissions_pct": "pct", "is_aggregate_series": "flag",
                                  "fetched_at": "text"}),
    "stage_carbon_intensity": _contract({**_STAGE, "period": "text",
                                         "emissions_intensity_gco2_per_kwh": "measure", "fetched_at": "text"}),
    "renewable_share": _contract({"country_code": "text", "country_name": "text", "region": "text",
                                  "period": "text", "renewable_twh": "measure", "fossil_twh": "measure",
                                  "nuclear_twh": "measure", "total_twh": "measure",
                                  "renewable_share_pct": "pct"}),
    "production_summary": _contract({**_MART, "total_renewable_gwh": "measure", "total_fossil_gwh": "measure",
                                     "total_nuclear_gwh": "measure", "total_production_gwh": "measure",
                                     "avg_monthly_renewable_twh": "measure", "avg_monthly_fossil_twh": "measure",
                                     "avg_monthly_total_twh": "measure", "renewable_share_pct": "pct"}),
    "country_ranking": _contract({"country_code": "text", "country_name": "text", "region": "text",
                                  "avg_renewable_share_pct": "pct", "avg_monthly_production_gwh": "measure",
                                  "total_production_gwh": "measure", "total_renewable_gwh": "measure",
                                  "rank_renewable_share": "measure", "rank_total_renewable": "measure"}),
    "co2_savings": _contract({**_MART, "total_renewable_gwh": "measure", "co2_avoided_tons": "measure",
                              "equivalent_cars_removed": "measure", "equivalent_trees_planted": "measure"}),
    "capacity_summary": _contract({**_MART, "renewable_capacity_gw": "measure", "fossil_capacity_gw": "measure",
                                   "total_capacity_gw": "measure", "avg_renewable_capacity_gw": "measure",
                                   "avg_total_capacity_gw": "measure"}),
    "demand_summary": _contract({**_MART, "total_demand_gwh": "measure", "avg_monthly_demand_gwh": "measure"}),
    "emissions_summary": _contract({**_MART, "fossil_emissions_mtco2": "measure",
                                    "total_emissions_mtco2": "measure", "avg_fossil_emissions_mtco2": "measure",
                                    "avg_total_emissions_mtco2": "measure"}),
    "intensity_summary": _contract({**_MART, "avg_intensity_gco2_per_kwh": "measure",
                                    "min_intensity_gco2_per_kwh": "measure",
                                    "max_intensity_gco2_per_kwh": "measure"}),
}
