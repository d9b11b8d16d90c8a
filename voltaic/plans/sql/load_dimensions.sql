WITH listing AS (
    SELECT 'countries' AS dimension, code, name, region AS attribute FROM countries
    UNION ALL
    SELECT 'energy_sources' AS dimension, code, name, category AS attribute FROM energy_sources
)
SELECT dimension, code, name, attribute, count(*) OVER (PARTITION BY dimension, code) > 1 AS duplicate_code
FROM listing
