WITH arr AS (
    SELECT payload_id, feed, fetched_at, status, CAST(json_extract(body, '$.data') AS JSON[]) AS a
    FROM feed_payloads 
),
recs AS (SELECT payload_id, feed, fetched_at, status, unnest(a) AS rec, generate_subscripts(a, 1) - 1 AS position FROM arr)
SELECT payload_id, feed, fetched_at, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$.entity') AS entity, json_exists(rec, '$.entity') AS has_entity, json_extract_string(rec, '$.entity_code') AS entity_code, json_exists(rec, '$.entity_code') AS has_entity_code, json_extract_string(rec, '$.date') AS date, json_exists(rec, '$.date') AS has_date, json_extract_string(rec, '$.series') AS series, json_exists(rec, '$.series') AS has_series, json_extract_string(rec, '$.is_aggregate_series') AS is_aggregate_series, json_exists(rec, '$.is_aggregate_series') AS has_is_aggregate_series,
       CASE feed WHEN 'generation' THEN json_extract_string(rec, '$.generation_twh') WHEN 'capacity' THEN json_extract_string(rec, '$.capacity_gw') WHEN 'demand' THEN json_extract_string(rec, '$.demand_twh') WHEN 'emissions' THEN json_extract_string(rec, '$.emissions_mtco2') WHEN 'carbon_intensity' THEN json_extract_string(rec, '$.emissions_intensity_gco2_per_kwh') END AS measure,
       coalesce(CASE feed WHEN 'generation' THEN json_exists(rec, '$.generation_twh') WHEN 'capacity' THEN json_exists(rec, '$.capacity_gw') WHEN 'demand' THEN json_exists(rec, '$.demand_twh') WHEN 'emissions' THEN json_exists(rec, '$.emissions_mtco2') WHEN 'carbon_intensity' THEN json_exists(rec, '$.emissions_intensity_gco2_per_kwh') END, false) AS has_measure
FROM recs
