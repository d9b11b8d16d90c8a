WITH gen AS (
    SELECT country_code, series_name, make_date(year, month, 1) AS period, value FROM (
        SELECT * FROM raw_monthly_generation QUALIFY row_number() OVER (
            PARTITION BY country_code, series_name, year, month ORDER BY fetched_at DESC, value DESC NULLS LAST, country_name DESC NULLS LAST,
                                                                         is_aggregate_series DESC NULLS LAST) = 1)
    WHERE is_aggregate_series = false AND value IS NOT NULL AND series_name IN (SELECT code FROM energy_sources) AND country_code IN (SELECT code FROM countries)
),
emi AS (
    SELECT country_code, series_name, make_date(year, month, 1) AS period, value FROM (
        SELECT * FROM raw_monthly_emissions QUALIFY row_number() OVER (
            PARTITION BY country_code, series_name, year, month ORDER BY fetched_at DESC, value DESC NULLS LAST, country_name DESC NULLS LAST,
                                                                         is_aggregate_series DESC NULLS LAST) = 1)
    WHERE is_aggregate_series = false AND value IS NOT NULL AND series_name IN (SELECT code FROM energy_sources) AND country_code IN (SELECT code FROM countries)
),
months AS (
    SELECT * FROM (SELECT country_code, period, sum(value) AS g FROM gen GROUP BY ALL)
    JOIN (SELECT country_code, period, sum(value) AS e FROM emi GROUP BY ALL) USING (country_code, period) WHERE round(g, 9) > 0
),
pairs AS (
    SELECT a.country_code, a.period, a.g AS g1, b.g AS g0, a.e - b.e AS change
    FROM months a JOIN months b ON a.country_code = b.country_code AND a.period = b.period + INTERVAL 12 MONTH
),
sources AS (SELECT country_code, series_name, period, gen.value AS g, emi.value AS e FROM gen JOIN emi USING (country_code, series_name, period)
            WHERE gen.value > 0 AND emi.value > 0),
effects AS (
    SELECT p.country_code, p.period, ln(p.g1 / p.g0) AS v, ln((a.g / p.g1) / (b.g / p.g0)) AS m, ln((a.e / a.g) / (b.e / b.g)) AS i,
           CASE WHEN a.e = b.e THEN a.e ELSE (a.e - b.e) / ln(a.e / b.e) END AS w
    FROM pairs p JOIN sources a ON a.country_code = p.country_code AND a.period = p.period
    JOIN sources b ON b.country_code = p.country_code AND b.series_name = a.series_name AND a.period = b.period + INTERVAL 12 MONTH
),
sums AS (SELECT country_code, period, sum(w * v) AS v, sum(w * m) AS m, sum(w * i) AS i FROM effects GROUP BY ALL)
SELECT country_code, period, round(change, 6) AS change_mtco2, round(coalesce(v, 0), 6) AS volume_effect, round(coalesce(m, 0), 6) AS mix_effect,
       round(coalesce(i, 0), 6) AS intensity_effect, round(change - coalesce(v, 0) - coalesce(m, 0) - coalesce(i, 0), 6) AS other_effect
FROM pairs LEFT JOIN sums USING (country_code, period)
