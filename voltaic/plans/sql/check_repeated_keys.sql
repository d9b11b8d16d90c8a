SELECT 'raw_monthly_generation' AS dataset, country_code, series_name AS series_name, year, month, count(*) AS n_rows,
       count(DISTINCT value) AS n_distinct_values,
       count(*) - count(DISTINCT (country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at)) AS exact_copies
FROM raw_monthly_generation GROUP BY country_code, series_name, year, month HAVING count(*) > 1
UNION ALL
SELECT 'raw_monthly_capacity' AS dataset, country_code, series_name AS series_name, year, month, count(*) AS n_rows,
       count(DISTINCT value) AS n_distinct_values,
       count(*) - count(DISTINCT (country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at)) AS exact_copies
FROM raw_monthly_capacity GROUP BY country_code, series_name, year, month HAVING count(*) > 1
UNION ALL
SELECT 'raw_monthly_demand' AS dataset, country_code, CAST(NULL AS VARCHAR) AS series_name, year, month, count(*) AS n_rows,
       count(DISTINCT value) AS n_distinct_values,
       count(*) - count(DISTINCT (country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at)) AS exact_copies
FROM raw_monthly_demand GROUP BY country_code, year, month HAVING count(*) > 1
UNION ALL
SELECT 'raw_monthly_emissions' AS dataset, country_code, series_name AS series_name, year, month, count(*) AS n_rows,
       count(DISTINCT value) AS n_distinct_values,
       count(*) - count(DISTINCT (country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at)) AS exact_copies
FROM raw_monthly_emissions GROUP BY country_code, series_name, year, month HAVING count(*) > 1
UNION ALL
SELECT 'raw_monthly_carbon_intensity' AS dataset, country_code, CAST(NULL AS VARCHAR) AS series_name, year, month, count(*) AS n_rows,
       count(DISTINCT value) AS n_distinct_values,
       count(*) - count(DISTINCT (country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at)) AS exact_copies
FROM raw_monthly_carbon_intensity GROUP BY country_code, year, month HAVING count(*) > 1
