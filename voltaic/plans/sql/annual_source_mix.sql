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
y AS (SELECT country_code, year, category, CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS generation_twh,
             count(DISTINCT month) AS months_reported
      FROM gsum GROUP BY ALL),
t AS (SELECT *, CAST(sum(CAST(round(generation_twh * 1e9) AS BIGINT)) OVER (PARTITION BY country_code, year) AS DOUBLE) / 1e9 AS tot FROM y)
SELECT country_code, CAST(year AS INTEGER) AS year, category, generation_twh, months_reported,
       CASE WHEN tot > 0 THEN generation_twh / tot * 100 END AS share_pct
FROM t
