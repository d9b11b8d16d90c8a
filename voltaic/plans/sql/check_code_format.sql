WITH c AS (
SELECT 'raw_monthly_generation' AS dataset, 'code_length_3' AS "check", count(*) FILTER (WHERE length(country_code) <> 3) AS failures FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation', 'code_pattern', count(*) FILTER (WHERE NOT regexp_full_match(country_code, '[A-Z]{3}')) FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'code_length_3' AS "check", count(*) FILTER (WHERE length(country_code) <> 3) AS failures FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity', 'code_pattern', count(*) FILTER (WHERE NOT regexp_full_match(country_code, '[A-Z]{3}')) FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'code_length_3' AS "check", count(*) FILTER (WHERE length(country_code) <> 3) AS failures FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand', 'code_pattern', count(*) FILTER (WHERE NOT regexp_full_match(country_code, '[A-Z]{3}')) FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'code_length_3' AS "check", count(*) FILTER (WHERE length(country_code) <> 3) AS failures FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions', 'code_pattern', count(*) FILTER (WHERE NOT regexp_full_match(country_code, '[A-Z]{3}')) FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'code_length_3' AS "check", count(*) FILTER (WHERE length(country_code) <> 3) AS failures FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity', 'code_pattern', count(*) FILTER (WHERE NOT regexp_full_match(country_code, '[A-Z]{3}')) FROM raw_monthly_carbon_intensity
)
SELECT dataset, "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
