WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
tot AS (SELECT *, CAST(sum(CAST(round(value * 1e9) AS BIGINT)) OVER (PARTITION BY country_code, year, month) AS DOUBLE) / 1e9 AS s FROM kept)
SELECT regexp_replace(md5(country_code || series_name || CAST(year AS VARCHAR) || CAST(month AS VARCHAR)), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id,
       country_code, country_name, region, series_name AS source_series, source_name, category,
       make_date(year, month, 1) AS period, value AS emissions_mtco2,
       CASE WHEN s > 0 THEN round(value / s * 100 * 100) / 100 ELSE 0.0 END AS share_of_emissions_pct,
       is_aggregate_series, fetched_at
FROM tot
