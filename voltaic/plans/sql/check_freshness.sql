WITH load_date AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM raw_monthly_generation),
g AS (
SELECT 'stage_generation' AS dataset, country_code,
       max(CASE WHEN make_date(year, month, 1) <= (SELECT d FROM load_date) THEN make_date(year, month, 1) END) AS latest_period,
       3 AS months
FROM (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
) GROUP BY country_code
UNION ALL
SELECT 'stage_capacity' AS dataset, country_code,
       max(CASE WHEN make_date(year, month, 1) <= (SELECT d FROM load_date) THEN make_date(year, month, 1) END) AS latest_period,
       12 AS months
FROM (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_capacity r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
) GROUP BY country_code
UNION ALL
SELECT 'stage_demand' AS dataset, country_code,
       max(CASE WHEN make_date(year, month, 1) <= (SELECT d FROM load_date) THEN make_date(year, month, 1) END) AS latest_period,
       3 AS months
FROM (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_demand r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
) GROUP BY country_code
UNION ALL
SELECT 'stage_emissions' AS dataset, country_code,
       max(CASE WHEN make_date(year, month, 1) <= (SELECT d FROM load_date) THEN make_date(year, month, 1) END) AS latest_period,
       12 AS months
FROM (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
) GROUP BY country_code
UNION ALL
SELECT 'stage_carbon_intensity' AS dataset, country_code,
       max(CASE WHEN make_date(year, month, 1) <= (SELECT d FROM load_date) THEN make_date(year, month, 1) END) AS latest_period,
       12 AS months
FROM (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_carbon_intensity r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
) GROUP BY country_code
)
SELECT dataset, country_code, latest_period,
       CASE WHEN latest_period >= CAST((SELECT d FROM load_date) - to_months(months) AS DATE) THEN 'pass' ELSE 'fail' END AS status
FROM g
