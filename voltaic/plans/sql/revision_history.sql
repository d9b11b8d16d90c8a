WITH g AS (
    SELECT country_code, series_name, year, month, count(*) AS n_rows, count(DISTINCT value) AS n_values,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           arg_min(value, (fetched_at, -value)) FILTER (WHERE value IS NOT NULL) AS first_value,
           arg_max(value, (fetched_at, value)) FILTER (WHERE value IS NOT NULL) AS last_value,
           max(value) - min(value) AS max_abs_change
    FROM raw_monthly_generation GROUP BY country_code, series_name, year, month
)
SELECT * FROM g WHERE n_values >= 2
