WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_carbon_intensity r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
)
SELECT regexp_replace(md5(country_code || CAST(year AS VARCHAR) || CAST(month AS VARCHAR)), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id, country_code, country_name, region,
       make_date(year, month, 1) AS period, value AS emissions_intensity_gco2_per_kwh, fetched_at
FROM kept
