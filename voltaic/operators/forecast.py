"""Monthly demand forecast per country: seasonal level plus linear trend.

For each country the model uses its whole history, each month weighing half as
much as one ``half_life`` months later.  The level for a calendar month is the
mean of that month's values, and the trend is the least-squares slope of the
deviations from those monthly means (a within-month estimate, so seasonality
does not bias it); the level is moved along the trend to the forecast month.  A
calendar month that a country never reported takes the mean of all its months.
Everything is a grouped aggregation, so the fit is distributed and partial
aggregation keeps it cheap whatever the history size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_demand(demand: DataFrame, horizon: int = 12, half_life: int = 24,
                    value: str = "total_demand_gwh") -> DataFrame:
    """Forecast ``horizon`` months after each country's last reported month.

    Output: country_code, forecast_month, horizon (1..h), forecast_twh,
    n_history (months used) and trend_twh_per_month.
    """
    t = F.year("year_month") * 12 + F.month("year_month") - 1
    hist = demand.select("country_code", t.alias("t"), F.col(value).alias("y")).where(F.col("y").isNotNull())
    last = hist.groupBy("country_code").agg(F.max("t").alias("t_last"))
    known = (hist.join(last, "country_code").withColumn("moy", F.col("t") % 12)
             .withColumn("w", F.pow(F.lit(0.5), (F.col("t_last") - F.col("t")) / F.lit(half_life))))
    mean_y, mean_t = (F.sum(F.col("w") * F.col(c)) / F.sum("w") for c in ("y", "t"))
    seasonal = known.groupBy("country_code", "moy").agg(mean_y.alias("season_y"), mean_t.alias("season_t"))
    dt, dy = F.col("t") - F.col("season_t"), F.col("y") - F.col("season_y")
    fit = known.join(seasonal, ["country_code", "moy"]).groupBy("country_code", "t_last").agg(
        F.count(F.lit(1)).alias("n_history"), F.sum(F.col("w") * dt * dy).alias("sxy"),
        F.sum(F.col("w") * dt * dt).alias("sxx"), mean_y.alias("all_y"), mean_t.alias("all_t"))
    fit = fit.withColumn("slope", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0)))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    steps = steps.withColumn("t_target", F.col("t_last") + F.col("horizon")).withColumn("moy", F.col("t_target") % 12)
    level = (F.coalesce("season_y", "all_y")
             + F.col("slope") * (F.col("t_target") - F.coalesce("season_t", "all_t")))
    month = F.make_date((F.col("t_target") / 12).cast("int"), (F.col("t_target") % 12 + 1).cast("int"), F.lit(1))
    return steps.join(seasonal, ["country_code", "moy"], "left").select(
        "country_code", month.alias("forecast_month"), F.col("horizon").cast("int").alias("horizon"),
        level.alias("forecast_twh"), "n_history", F.col("slope").alias("trend_twh_per_month"))
