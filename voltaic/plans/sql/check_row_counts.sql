SELECT 'raw_monthly_generation' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'countries' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM countries
UNION ALL
SELECT 'energy_sources' AS dataset, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM energy_sources
