SELECT 'raw_monthly_generation' AS dataset, 'country_code' AS column_name, country_code AS orphan_value, count(*) AS n_rows FROM raw_monthly_generation WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM countries) GROUP BY country_code
UNION ALL
SELECT 'raw_monthly_generation', 'series_name', series_name, count(*) FROM raw_monthly_generation WHERE series_name IS NOT NULL AND series_name NOT IN (SELECT code FROM energy_sources) GROUP BY series_name
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, 'country_code' AS column_name, country_code AS orphan_value, count(*) AS n_rows FROM raw_monthly_capacity WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM countries) GROUP BY country_code
UNION ALL
SELECT 'raw_monthly_capacity', 'series_name', series_name, count(*) FROM raw_monthly_capacity WHERE series_name IS NOT NULL AND series_name NOT IN (SELECT code FROM energy_sources) GROUP BY series_name
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, 'country_code' AS column_name, country_code AS orphan_value, count(*) AS n_rows FROM raw_monthly_demand WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM countries) GROUP BY country_code
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, 'country_code' AS column_name, country_code AS orphan_value, count(*) AS n_rows FROM raw_monthly_emissions WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM countries) GROUP BY country_code
UNION ALL
SELECT 'raw_monthly_emissions', 'series_name', series_name, count(*) FROM raw_monthly_emissions WHERE series_name IS NOT NULL AND series_name NOT IN (SELECT code FROM energy_sources) GROUP BY series_name
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, 'country_code' AS column_name, country_code AS orphan_value, count(*) AS n_rows FROM raw_monthly_carbon_intensity WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM countries) GROUP BY country_code
