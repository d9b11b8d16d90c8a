WITH c AS (
SELECT 'raw_monthly_generation' AS dataset, 'value_at_least_0' AS "check", count(*) FILTER (WHERE value < 0) AS failures FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation', 'period_from', count(*) FILTER (WHERE year < 2000 OR (year = 2000 AND month < 1)) FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'value_at_least_0' AS "check", count(*) FILTER (WHERE value < 0) AS failures FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity', 'period_from', count(*) FILTER (WHERE year < 2016 OR (year = 2016 AND month < 1)) FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'value_at_least_0' AS "check", count(*) FILTER (WHERE value < 0) AS failures FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand', 'period_from', count(*) FILTER (WHERE year < 2000 OR (year = 2000 AND month < 1)) FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'value_at_least_0' AS "check", count(*) FILTER (WHERE value < 0) AS failures FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions', 'period_from', count(*) FILTER (WHERE year < 2000 OR (year = 2000 AND month < 1)) FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'value_at_least_0' AS "check", count(*) FILTER (WHERE value < 0) AS failures FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity', 'period_from', count(*) FILTER (WHERE year < 2000 OR (year = 2000 AND month < 1)) FROM raw_monthly_carbon_intensity
)
SELECT dataset, "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
