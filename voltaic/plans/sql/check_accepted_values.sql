WITH kg AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
kc AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_capacity r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
ke AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
c AS (
    SELECT 'stage_generation' AS dataset, 'category_accepted' AS "check", count(*) FILTER (WHERE category NOT IN ('renewable', 'fossil', 'nuclear', 'other')) AS failures FROM kg
    UNION ALL SELECT 'stage_generation', 'flag_accepted', count(*) FILTER (WHERE is_aggregate_series NOT IN (true, false)) FROM kg
    UNION ALL SELECT 'stage_capacity', 'category_accepted', count(*) FILTER (WHERE category NOT IN ('renewable', 'fossil', 'nuclear', 'other')) FROM kc
    UNION ALL SELECT 'stage_emissions', 'category_accepted', count(*) FILTER (WHERE category NOT IN ('renewable', 'fossil', 'nuclear', 'other')) FROM ke
    UNION ALL SELECT 'stage_emissions', 'flag_accepted', count(*) FILTER (WHERE is_aggregate_series NOT IN (true, false)) FROM ke
)
SELECT dataset, "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
