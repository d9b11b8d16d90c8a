WITH recs AS (
    SELECT feed, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec FROM feed_payloads WHERE status = 200
),
reports AS (
    SELECT DISTINCT feed, json_extract_string(rec, '$.entity_code') AS country_code, fetched_at AS silent_since
    FROM recs WHERE json_extract_string(rec, '$.entity_code') <> ''
),
spans AS (
    SELECT *, silent_since + (CASE WHEN feed IN ('generation', 'demand') THEN INTERVAL 3 MONTH ELSE INTERVAL 12 MONTH END) AS alarm_at,
           lead(silent_since) OVER (PARTITION BY feed, country_code ORDER BY silent_since) AS resumed_at
    FROM reports
)
SELECT feed, country_code, silent_since, alarm_at, resumed_at FROM spans
WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM feed_payloads)) > alarm_at
