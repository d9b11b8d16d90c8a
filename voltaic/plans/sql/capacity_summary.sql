WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_capacity r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
)
SELECT country_code, country_name, region, make_date(year, month, 1) AS year_month,
       CAST(sum(CASE WHEN category = 'renewable' THEN CAST(round(value * 1e9) AS BIGINT) END) AS DOUBLE) / 1e9 AS renewable_capacity_gw,
       CAST(sum(CASE WHEN category = 'fossil' THEN CAST(round(value * 1e9) AS BIGINT) END) AS DOUBLE) / 1e9 AS fossil_capacity_gw,
       CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS total_capacity_gw,
       round(CAST(sum(CASE WHEN category = 'renewable' THEN CAST(round(value * 1e9) AS BIGINT) END) AS DOUBLE)
             / (1e6 * count(CASE WHEN category = 'renewable' THEN 1 END))) / 1000 AS avg_renewable_capacity_gw,
       round(CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / (1e6 * count(*))) / 1000 AS avg_total_capacity_gw
FROM kept GROUP BY country_code, country_name, region, year, month
