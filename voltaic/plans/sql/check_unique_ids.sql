WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
ids AS (SELECT regexp_replace(md5(country_code || series_name || CAST(year AS VARCHAR) || CAST(month AS VARCHAR)), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id FROM kept)
SELECT id, count(*) AS n_rows FROM ids WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
