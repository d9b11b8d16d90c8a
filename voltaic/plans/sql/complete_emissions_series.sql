WITH reported AS (
WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
)
SELECT country_code, country_name, region, make_date(year, month, 1) AS year_month,
       CAST(sum(CASE WHEN category = 'fossil' THEN CAST(round(value * 1e9) AS BIGINT) END) AS DOUBLE) / 1e9 AS fossil_emissions_mtco2,
       CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS total_emissions_mtco2,
       round(CAST(sum(CASE WHEN category = 'fossil' THEN CAST(round(value * 1e9) AS BIGINT) END) AS DOUBLE)
             / (1e6 * count(CASE WHEN category = 'fossil' THEN 1 END))) / 1000 AS avg_fossil_emissions_mtco2,
       round(CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / (1e6 * count(*))) / 1000 AS avg_total_emissions_mtco2
FROM kept GROUP BY country_code, country_name, region, year, month
),
factors(code, factor) AS (VALUES ('Coal', 91), ('Gas', 41), ('Oil', 75), ('Bioenergy', 23), ('Other Fossil', 65)),
estimated AS (
    SELECT r.country_code, make_date(r.year, r.month, 1) AS year_month,
           CAST(sum(CAST(round(r.value * 1e9) AS HUGEINT) * coalesce(f.factor, 0)) AS DOUBLE) / 1e11 AS estimated_mtco2
    FROM raw_monthly_generation r JOIN energy_sources s ON r.series_name = s.code LEFT JOIN factors f ON f.code = s.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL GROUP BY ALL
)
SELECT c.code AS country_code, c.name AS country_name, c.region, year_month, r.total_emissions_mtco2 AS reported_mtco2, e.estimated_mtco2,
       coalesce(r.total_emissions_mtco2, e.estimated_mtco2) AS emissions_mtco2,
       CASE WHEN r.total_emissions_mtco2 IS NULL THEN 'estimated' ELSE 'reported' END AS basis
FROM (SELECT country_code, year_month, total_emissions_mtco2 FROM reported) r FULL JOIN estimated e USING (country_code, year_month)
JOIN countries c ON c.code = country_code
