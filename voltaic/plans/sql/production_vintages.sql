WITH touched AS (
    SELECT DISTINCT country_code, year, month, CAST(date_trunc('month', fetched_at) AS DATE) AS known_from FROM raw_monthly_generation
),
state AS (
    SELECT t.known_from, r.* FROM touched t JOIN raw_monthly_generation r USING (country_code, year, month)
    WHERE r.fetched_at < t.known_from + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY t.known_from, country_code, series_name, year, month
                               ORDER BY r.fetched_at DESC, r.value DESC NULLS LAST, r.is_aggregate_series ASC NULLS LAST) = 1
),
sums AS (
    SELECT country_code, year, month, known_from,
           sum(CASE WHEN s.category = 'renewable' THEN CAST(round(value * 1e9) AS BIGINT) END) AS rn,
           sum(CAST(round(value * 1e9) AS BIGINT)) AS tn
    FROM state JOIN energy_sources s ON series_name = s.code JOIN countries c ON country_code = c.code
    WHERE is_aggregate_series = false AND value IS NOT NULL GROUP BY ALL
)
SELECT country_code, make_date(year, month, 1) AS period, known_from, CAST(rn AS DOUBLE) / 1e9 AS renewable_twh,
       CAST(tn AS DOUBLE) / 1e9 AS total_twh,
       CASE WHEN tn > 0 THEN
                CASE WHEN rn IS NULL OR round(CAST(tn AS DOUBLE) / 1e6) / 1000 = 0 THEN NULL
                     ELSE round((round(CAST(rn AS DOUBLE) / 1e6) / 1000) / (round(CAST(tn AS DOUBLE) / 1e6) / 1000) * 100 * 100) / 100 END
                ELSE 0.0 END AS renewable_share_pct
FROM sums
