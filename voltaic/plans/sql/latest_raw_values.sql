WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country_code, series_name, year, month
                                 ORDER BY fetched_at DESC, value DESC NULLS LAST, country_name DESC NULLS LAST,
                                          is_aggregate_series DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY country_code, series_name, year, month) AS n_rows
    FROM raw_monthly_generation
), nv AS (
    SELECT country_code, series_name, year, month, count(DISTINCT value) AS n_values
    FROM raw_monthly_generation GROUP BY country_code, series_name, year, month
)
SELECT r.country_code, r.country_name, r.year, r.month, r.series_name, r.value, r.is_aggregate_series,
       r.fetched_at, r.n_rows, nv.n_values
FROM ranked r JOIN nv USING (country_code, series_name, year, month)
WHERE r.rn = 1
