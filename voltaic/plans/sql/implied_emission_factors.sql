WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
gsum AS (
    SELECT country_code, series_name, category, year, month, make_date(year, month, 1) AS period,
           CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS value
    FROM kept GROUP BY country_code, series_name, category, year, month
),
kept_e AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
esum AS (
    SELECT country_code, series_name, make_date(year, month, 1) AS period,
           CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS emissions_mtco2
    FROM kept_e GROUP BY country_code, series_name, year, month
)
SELECT g.country_code, g.series_name AS source_series, g.category, g.period, g.value AS generation_twh,
       e.emissions_mtco2,
       CASE WHEN g.value > 0 THEN e.emissions_mtco2 / g.value END AS tco2_per_mwh,
       CASE WHEN g.value > 0 THEN e.emissions_mtco2 / g.value / 0.45 END AS factor_vs_grid
FROM gsum g JOIN esum e ON g.country_code = e.country_code AND g.series_name = e.series_name AND g.period = e.period
