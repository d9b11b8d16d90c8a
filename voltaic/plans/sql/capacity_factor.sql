WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
gsum AS (
    SELECT country_code, series_name, category, year, month, make_date(year, month, 1) AS period,
           CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS value
    FROM kept GROUP BY country_code, series_name, category, year, month
),
kept_cap AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_capacity r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
csum AS (
    SELECT country_code, series_name, make_date(year, month, 1) AS period,
           CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS capacity_gw
    FROM kept_cap GROUP BY country_code, series_name, year, month
)
SELECT g.country_code, g.series_name AS source_series, g.period, g.value AS generation_twh, c.capacity_gw,
       CAST(24 * day(last_day(g.period)) AS INTEGER) AS hours,
       CASE WHEN c.capacity_gw > 0 THEN g.value * 1e6 / (c.capacity_gw * 1e3 * (24 * day(last_day(g.period)))) * 100 END
           AS capacity_factor_pct
FROM gsum g JOIN csum c ON g.country_code = c.country_code AND g.series_name = c.series_name AND g.period = c.period
