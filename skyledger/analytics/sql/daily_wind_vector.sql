-- The mean wind vector per location and day.
WITH wind AS (
    SELECT location_id, validdate, wind_speed_10m_ms AS speed, wind_dir_10m_d AS direction
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND direction IS NOT NULL AND speed >= 0
    QUALIFY row_number() OVER (
        PARTITION BY location_id, validdate ORDER BY speed DESC, direction DESC) = 1
), days AS (
    SELECT location_id, validdate::DATE AS observation_date, count(*) AS hour_count,
           avg(speed) AS mean_speed_ms,
           avg(speed * sin(radians(direction))) AS east,
           avg(speed * cos(radians(direction))) AS north
    FROM wind
    GROUP BY ALL
), polar AS (
    SELECT *, sqrt(east * east + north * north) AS size,
           (degrees(atan2(east, north)) + 360) % 360 AS bearing
    FROM days
)
SELECT location_id, observation_date, hour_count, mean_speed_ms,
       if(size < 1e-9, 0, size) AS vector_speed_ms,
       CASE WHEN size < 1e-9 THEN NULL WHEN least(bearing, 360 - bearing) <= 1e-7 THEN 0
            ELSE bearing END AS direction_d
FROM polar
