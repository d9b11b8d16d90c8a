SELECT regexp_replace(md5(country_code || series_name || CAST(year AS VARCHAR) || CAST(month AS VARCHAR)), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id,
       country_code, series_name, year, month
FROM raw_monthly_generation
