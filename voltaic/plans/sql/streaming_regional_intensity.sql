WITH latest AS (
    SELECT * FROM raw_monthly_carbon_intensity
    QUALIFY row_number() OVER (PARTITION BY country_code, year, month ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
)
SELECT c.region, make_date(year, month, 1) AS year_month, count(*) AS n_countries, avg(value) AS mean_gco2_per_kwh, min(value) AS lowest_gco2_per_kwh,
       first(country_code ORDER BY value, country_code) AS lowest_country, max(value) AS highest_gco2_per_kwh,
       first(country_code ORDER BY value DESC, country_code) AS highest_country
FROM latest JOIN countries c ON c.code = country_code WHERE value IS NOT NULL GROUP BY c.region, year, month
