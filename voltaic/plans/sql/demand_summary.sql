WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_demand r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
)
SELECT country_code, country_name, region, make_date(year, month, 1) AS year_month,
       CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS total_demand_gwh,
       round(CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / (1e6 * count(*))) / 1000 AS avg_monthly_demand_gwh
FROM kept GROUP BY country_code, country_name, region, year, month
