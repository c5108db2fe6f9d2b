-- Fact values that a dimension lacks.
WITH orphans AS (
    SELECT 'location' AS dimension_name, location_id, validdate
    FROM weather_fact ANTI JOIN location_dim USING (location_id)
    WHERE location_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'condition' AS dimension_name, weather_symbol_1h_idx AS symbol_code, validdate
    FROM weather_fact ANTI JOIN weather_symbols s ON weather_symbol_1h_idx = s.symbol_code
    WHERE weather_symbol_1h_idx IS NOT NULL
    UNION ALL BY NAME
    SELECT 'calendar' AS dimension_name, validdate::DATE AS observation_date, validdate
    FROM weather_fact
    WHERE year(validdate) <> 2025
)
SELECT dimension_name, location_id, symbol_code, observation_date,
       count(*) AS row_count, min(validdate) AS first_hour, max(validdate) AS last_hour
FROM orphans
GROUP BY ALL
