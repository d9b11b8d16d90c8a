WITH arr AS (
    SELECT payload_id, feed, fetched_at, status, CAST(json_extract(body, '$.data') AS JSON[]) AS a
    FROM feed_payloads WHERE status = 200 AND feed IN ('generation', 'capacity', 'demand', 'emissions', 'carbon_intensity')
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
c AS (SELECT payload_id, count(*) AS n_records, count(*) FILTER (WHERE len(list_filter([
        CASE WHEN country_code IS NULL OR length(country_code) NOT BETWEEN 2 AND 3 THEN 'code_length' END,
        CASE WHEN country_name IS NULL OR country_name = '' THEN 'name_empty' END,
        CASE WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2100 THEN 'year_range' END,
        CASE WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month_range' END,
        CASE WHEN series_name IS NULL OR series_name = '' THEN 'series_empty' END], lambda x: x IS NOT NULL)) > 0) AS n_invalid
      FROM norm GROUP BY payload_id)
SELECT p.payload_id, p.feed, coalesce(c.n_records, 0) AS n_records, coalesce(c.n_invalid, 0) AS n_invalid,
       coalesce(p.feed <> '', false) AND coalesce(c.n_invalid, 0) = 0 AS is_valid
FROM feed_payloads p LEFT JOIN c ON p.payload_id = c.payload_id
