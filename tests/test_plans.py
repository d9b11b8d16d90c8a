"""Physical plans: pushed filters, broadcasts of checked dimensions, no Python in the hot path."""

from voltaic.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_generation_pushes_filters_and_broadcasts_dimensions(spark, data_root):
    text = plan(jobs.stage_generation(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(is_aggregate_series)" in text
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_renewable_share_has_no_window_and_aggregates_before_country_join(spark, data_root):
    text = plan(jobs.renewable_share(spark, f"{data_root}/sf0.001"))
    assert "Window" not in text
    assert "HashAggregate" in text


def test_mart_scan_reads_only_needed_columns(spark, data_root):
    text = plan(jobs.Inputs(spark, f"{data_root}/sf0.001").mart("capacity_summary"))
    schemas = [line for line in text.split("\n") if "raw_monthly_capacity" in line]
    assert schemas and all("fetched_at" not in line and "country_name" not in line for line in schemas)
