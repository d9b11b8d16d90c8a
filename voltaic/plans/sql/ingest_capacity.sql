WITH arr AS (
    SELECT payload_id, feed, fetched_at, status, CAST(json_extract(body, '$.data') AS JSON[]) AS a
    FROM feed_payloads WHERE status = 200 AND feed IN ('capacity')
),
recs AS (SELECT payload_id, feed, fetched_at, status, unnest(a) AS rec, generate_subscripts(a, 1) - 1 AS position FROM arr),
kept AS (SELECT * FROM recs WHERE json_extract_string(rec, '$.entity_code') <> ''),
norm AS (
    SELECT feed, payload_id, position, json_extract_string(rec, '$.entity_code') AS country_code,
           CASE WHEN json_exists(rec, '$.entity') THEN json_extract_string(rec, '$.entity') ELSE '' END AS country_name,
           TRY_CAST(split_part(json_extract_string(rec, '$.date'), '-', 1) AS INTEGER) AS year,
           TRY_CAST(split_part(json_extract_string(rec, '$.date'), '-', 2) AS INTEGER) AS month,
           CASE WHEN feed = 'demand' THEN 'Demand' WHEN feed = 'carbon_intensity' THEN 'Carbon Intensity' ELSE coalesce(json_extract_string(rec, '$.series'), '') END AS series_name,
           TRY_CAST(CASE feed WHEN 'generation' THEN json_extract_string(rec, '$.generation_twh') WHEN 'capacity' THEN json_extract_string(rec, '$.capacity_gw') WHEN 'demand' THEN json_extract_string(rec, '$.demand_twh') WHEN 'emissions' THEN json_extract_string(rec, '$.emissions_mtco2') WHEN 'carbon_intensity' THEN json_extract_string(rec, '$.emissions_intensity_gco2_per_kwh') END AS DOUBLE) AS value,
           CASE WHEN json_exists(rec, '$.is_aggregate_series')
                THEN TRY_CAST(json_extract_string(rec, '$.is_aggregate_series') AS BOOLEAN) ELSE false END AS is_aggregate_series,
           fetched_at
    FROM kept
),
ranked AS (
    SELECT country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at, row_number() OVER (PARTITION BY country_code, series_name, year, month
        ORDER BY fetched_at DESC, value DESC NULLS LAST, country_name DESC NULLS LAST, is_aggregate_series DESC NULLS LAST) AS rn
    FROM norm
),
latest AS (SELECT country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at FROM ranked WHERE rn = 1)
SELECT country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at FROM raw_monthly_capacity s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.country_code = s.country_code AND l.series_name = s.series_name AND l.year = s.year AND l.month = s.month)
UNION ALL
SELECT country_code, country_name, year, month, series_name, value, is_aggregate_series, fetched_at FROM latest
