WITH kept AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
sums AS (
    SELECT country_code, country_name, region, year, month,
           sum(CASE WHEN category = 'renewable' THEN CAST(round(value * 1e9) AS BIGINT) END) AS rn,
           sum(CASE WHEN category = 'fossil' THEN CAST(round(value * 1e9) AS BIGINT) END) AS fn,
           sum(CASE WHEN category = 'nuclear' THEN CAST(round(value * 1e9) AS BIGINT) END) AS nn,
           sum(CAST(round(value * 1e9) AS BIGINT)) AS tn
    FROM kept GROUP BY country_code, country_name, region, year, month
),
share AS (
    SELECT country_code, country_name, region, make_date(year, month, 1) AS period,
           CAST(rn AS DOUBLE) / 1e9 AS renewable_twh, CAST(fn AS DOUBLE) / 1e9 AS fossil_twh,
           CAST(nn AS DOUBLE) / 1e9 AS nuclear_twh, CAST(tn AS DOUBLE) / 1e9 AS total_twh,
           CASE WHEN tn > 0 THEN
                CASE WHEN rn IS NULL OR round(CAST(tn AS DOUBLE) / 1e6) / 1000 = 0 THEN NULL
                     ELSE round((round(CAST(rn AS DOUBLE) / 1e6) / 1000) / (round(CAST(tn AS DOUBLE) / 1e6) / 1000) * 100 * 100) / 100
                END
                ELSE 0.0 END AS renewable_share_pct
    FROM sums
),
kept_e AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
kept_i AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_carbon_intensity r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
),
e AS (SELECT country_code, make_date(year, month, 1) AS year_month,
             CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS total_emissions FROM kept_e GROUP BY country_code, year, month),
i AS (SELECT country_code, make_date(year, month, 1) AS year_month,
             round(CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / (1e6 * count(*))) / 1000 AS reported
      FROM kept_i GROUP BY country_code, year, month),
j AS (
    SELECT e.country_code, e.year_month,
           CASE WHEN s.total_twh > 0 THEN e.total_emissions / s.total_twh * 1000 END AS implied_gco2_per_kwh,
           i.reported AS reported_gco2_per_kwh
    FROM e JOIN share s ON e.country_code = s.country_code AND e.year_month = s.period
    JOIN i ON e.country_code = i.country_code AND e.year_month = i.year_month
)
SELECT *, CASE WHEN reported_gco2_per_kwh <> 0 AND implied_gco2_per_kwh IS NOT NULL
               THEN (implied_gco2_per_kwh - reported_gco2_per_kwh) / reported_gco2_per_kwh * 100 END AS gap_pct
FROM j
