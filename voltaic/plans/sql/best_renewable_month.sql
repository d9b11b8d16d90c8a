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
prod AS (
    SELECT country_code, country_name, region, period AS year_month,
           renewable_twh AS total_renewable_gwh, fossil_twh AS total_fossil_gwh,
           nuclear_twh AS total_nuclear_gwh, total_twh AS total_production_gwh,
           round(round(renewable_twh * 1e9) / 1e6) / 1000 AS avg_monthly_renewable_twh,
           round(round(fossil_twh * 1e9) / 1e6) / 1000 AS avg_monthly_fossil_twh,
           round(round(total_twh * 1e9) / 1e6) / 1000 AS avg_monthly_total_twh,
           CAST(round(CAST(round(round(renewable_share_pct * 1e9) / 1e6) / 1000 AS DECIMAL(18,3)), 2) AS DOUBLE) AS renewable_share_pct
    FROM share
),
b AS (SELECT country_code, max(renewable_share_pct) AS best FROM prod WHERE renewable_share_pct IS NOT NULL GROUP BY ALL)
SELECT p.country_code, min(p.year_month) AS best_month, b.best AS best_share_pct, count(*) AS months_at_best
FROM prod p JOIN b ON p.country_code = b.country_code AND p.renewable_share_pct = b.best
GROUP BY p.country_code, b.best
