-- The age of each location's newest hour with any measure.
SELECT location_id, latest_hour,
       date_diff('hour', latest_hour, TIMESTAMP '2026-01-05 10:00:00') AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'fresh' WHEN age_hours > 24 THEN 'stale' ELSE 'never' END
           AS status
FROM (SELECT DISTINCT location_id FROM location_dim)
LEFT JOIN (
    SELECT location_id, max(validdate) AS latest_hour
    FROM weather_fact
    WHERE coalesce(t_2m_c, msl_pressure_hpa, precip_1h_mm, wind_speed_10m_ms, wind_dir_10m_d)
        IS NOT NULL
    GROUP BY ALL
) USING (location_id)
