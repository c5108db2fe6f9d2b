-- The condition with the most hours per location and day.
WITH hourly AS (
    SELECT location_id, validdate,
           max(weather_symbol_1h_idx) AS weather_symbol_1h_idx
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND weather_symbol_1h_idx IS NOT NULL
    GROUP BY ALL
), conditions AS (
    SELECT symbol_code, min(main_condition) AS main_condition FROM weather_symbols GROUP BY ALL
), tallies AS (
    SELECT location_id, validdate::DATE AS observation_date, main_condition,
           count(main_condition) AS known, count(*) AS total
    FROM hourly LEFT JOIN conditions ON symbol_code = weather_symbol_1h_idx
    GROUP BY ALL
)
SELECT location_id, observation_date,
       first(main_condition ORDER BY known DESC, main_condition) AS main_condition,
       max(known) AS condition_hours, sum(known)::BIGINT AS known_hours,
       sum(total - known)::BIGINT AS unknown_hours
FROM tallies
GROUP BY location_id, observation_date
