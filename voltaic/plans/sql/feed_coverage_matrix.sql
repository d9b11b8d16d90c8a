WITH kg AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_generation r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
kc AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_capacity r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
ke AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.series_name, s.name AS source_name,
           s.category, r.year, r.month, r.value, r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_emissions r
    JOIN energy_sources s ON r.series_name = s.code
    JOIN countries c ON r.country_code = c.code
    WHERE r.is_aggregate_series = false AND r.value IS NOT NULL
),
kd AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_demand r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
),
ki AS (
    SELECT r.country_code, c.name AS country_name, c.region, r.year, r.month, r.value,
           r.is_aggregate_series, r.fetched_at
    FROM raw_monthly_carbon_intensity r
    JOIN countries c ON r.country_code = c.code
    WHERE r.value IS NOT NULL
),
u AS (
    SELECT country_code, make_date(year, month, 1) AS period, 'g' AS f FROM kg
    UNION ALL SELECT country_code, make_date(year, month, 1), 'c' FROM kc
    UNION ALL SELECT country_code, make_date(year, month, 1), 'd' FROM kd
    UNION ALL SELECT country_code, make_date(year, month, 1), 'e' FROM ke
    UNION ALL SELECT country_code, make_date(year, month, 1), 'i' FROM ki
),
g AS (
    SELECT country_code, period, bool_or(f = 'g') AS has_generation, bool_or(f = 'c') AS has_capacity,
           bool_or(f = 'd') AS has_demand, bool_or(f = 'e') AS has_emissions, bool_or(f = 'i') AS has_intensity
    FROM u GROUP BY country_code, period
)
SELECT *, CAST(has_generation::INT + has_capacity::INT + has_demand::INT + has_emissions::INT + has_intensity::INT AS INTEGER) AS n_feeds
FROM g
