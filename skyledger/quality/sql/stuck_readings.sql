-- Ten or more consecutive hours with one value.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(msl_pressure_hpa) AS msl_pressure_hpa,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT *, validdate - to_hours(row_number() OVER (
        PARTITION BY location_id, measure_name, reading ORDER BY validdate)) AS stretch
    FROM (
        UNPIVOT hourly ON t_2m_c, msl_pressure_hpa, wind_speed_10m_ms
        INTO NAME measure_name VALUE reading)
)
SELECT location_id, measure_name, min(validdate) AS first_hour, max(validdate) AS last_hour,
       count(*) AS hour_count, reading
FROM readings
GROUP BY location_id, measure_name, reading, stretch
HAVING count(*) >= 10
