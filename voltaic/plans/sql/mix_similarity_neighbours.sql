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
v AS (SELECT country_code, series_name, CAST(sum(CAST(round(value * 1e9) AS BIGINT)) AS DOUBLE) / 1e9 AS v FROM gsum GROUP BY ALL),
nrm AS (SELECT country_code, sqrt(sum(v * v)) AS n FROM v GROUP BY ALL HAVING sqrt(sum(v * v)) > 0),
u AS (SELECT v.country_code, v.series_name, v.v / nrm.n AS u FROM v JOIN nrm USING (country_code)),
pairs AS (
    SELECT a.country_code, b.country_code AS neighbour_code, sum(a.u * b.u) AS similarity
    FROM u a JOIN u b ON a.series_name = b.series_name AND a.country_code <> b.country_code
    GROUP BY a.country_code, b.country_code
),
allp AS (
    SELECT x.country_code, y.country_code AS neighbour_code, coalesce(p.similarity, 0.0) AS similarity
    FROM nrm x JOIN nrm y ON x.country_code <> y.country_code
    LEFT JOIN pairs p ON p.country_code = x.country_code AND p.neighbour_code = y.country_code
),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY similarity DESC, neighbour_code) AS position FROM allp)
SELECT country_code, CAST(position AS INTEGER) AS position, neighbour_code, similarity FROM r WHERE position <= 3
