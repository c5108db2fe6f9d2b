-- Null and repeated keys of the two dimensions and the fact.
WITH keys AS (
    SELECT 'location_dim' AS table_name, location_id, location_id IS NULL AS has_null,
           count(*) AS row_count, count(DISTINCT t) AS versions
    FROM location_dim t GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weather_symbols' AS table_name, symbol_code, symbol_code IS NULL AS has_null,
           count(*) AS row_count, count(DISTINCT t) AS versions
    FROM weather_symbols t GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weather_fact' AS table_name, location_id, validdate,
           location_id IS NULL OR validdate IS NULL AS has_null,
           count(*) AS row_count, count(DISTINCT t) AS versions
    FROM weather_fact t GROUP BY ALL
)
SELECT table_name, location_id, symbol_code, validdate,
       if(has_null, 'null_key', 'repeated_key') AS problem, row_count, versions
FROM keys
WHERE has_null OR row_count > 1
