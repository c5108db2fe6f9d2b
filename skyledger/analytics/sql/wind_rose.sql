-- Hours per location, compass sector and speed class.
WITH wind AS (
    SELECT location_id, validdate, wind_speed_10m_ms AS speed, wind_dir_10m_d AS direction
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND direction IS NOT NULL AND speed >= 0
    QUALIFY row_number() OVER (
        PARTITION BY location_id, validdate ORDER BY speed DESC, direction DESC) = 1
), tallies AS (
    SELECT location_id,
           if(speed < 0.5, -1, floor((direction % 360 + 371.25) % 360 / 22.5))::INTEGER AS sector,
           CASE WHEN speed < 0.5 THEN 'calm' WHEN speed < 4 THEN 'light'
                WHEN speed < 8 THEN 'moderate' ELSE 'strong' END AS speed_class,
           count(*) AS hour_count
    FROM wind
    GROUP BY ALL
)
SELECT *, hour_count / sum(hour_count) OVER (PARTITION BY location_id) AS share FROM tallies
