"""Laws that hold whatever the data: counts add up, keys are unique, partitioning does not matter."""

from pyspark.sql import functions as F

from voltaic.operators import staging
from voltaic.operators.upsert import latest_raw_values
from voltaic.plans import jobs
from voltaic.sources.tables import read_countries, read_energy_sources, read_raw


def test_latest_raw_values_keys_unique_and_rows_add_up(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd", "generation")
    out = latest_raw_values(raw)
    key = ["country_code", "series_name", "year", "month"]
    assert out.count() == out.select(*key).distinct().count()
    assert out.agg(F.sum("n_rows")).first()[0] == raw.count()


def test_shares_sum_to_about_100_when_total_positive(spark, data_root):
    d = f"{data_root}/sf0.01"
    st = staging.stage_generation(read_raw(spark, d, "generation"), read_countries(spark, d),
                                  read_energy_sources(spark, d))
    sums = st.groupBy("country_code", "period").agg(
        F.sum("share_of_generation_pct").alias("s"), F.min("generation_twh").alias("lo"),
        F.sum("generation_twh").alias("t"))
    # With no negative values the rounded shares add up to 100 within rounding error.
    bad = sums.where((F.col("t") > 0) & (F.col("lo") >= 0) & (F.abs(F.col("s") - 100) > 0.01 * 13))
    assert bad.count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_root):
    d = f"{data_root}/sf0.01"
    outs = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("voltaic.skew.saltBuckets", "2" if parts == "3" else "11")
        i = jobs.Inputs(spark, d)
        outs.append((sorted(map(tuple, i.stage("generation").collect()), key=str),
                     sorted(map(tuple, i.production().collect()), key=str),
                     sorted(map(tuple, i.mart("country_ranking").collect()), key=str)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("voltaic.skew.saltBuckets")
    assert outs[0] == outs[1]
