SELECT 'raw_monthly_generation' AS dataset, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE month IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'series_name' AS column_name, count(*) FILTER (WHERE series_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE series_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'is_aggregate_series' AS column_name, count(*) FILTER (WHERE is_aggregate_series IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE is_aggregate_series IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_generation' AS dataset, 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE fetched_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_generation
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE month IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'series_name' AS column_name, count(*) FILTER (WHERE series_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE series_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'is_aggregate_series' AS column_name, count(*) FILTER (WHERE is_aggregate_series IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE is_aggregate_series IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE fetched_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_capacity
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE month IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'series_name' AS column_name, count(*) FILTER (WHERE series_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE series_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'is_aggregate_series' AS column_name, count(*) FILTER (WHERE is_aggregate_series IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE is_aggregate_series IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE fetched_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_demand
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE month IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'series_name' AS column_name, count(*) FILTER (WHERE series_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE series_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'is_aggregate_series' AS column_name, count(*) FILTER (WHERE is_aggregate_series IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE is_aggregate_series IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE fetched_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_emissions
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE country_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE month IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'series_name' AS column_name, count(*) FILTER (WHERE series_name IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE series_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'is_aggregate_series' AS column_name, count(*) FILTER (WHERE is_aggregate_series IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE is_aggregate_series IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE fetched_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_monthly_carbon_intensity
