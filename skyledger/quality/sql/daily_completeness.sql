-- Hours present and complete on every date of each location's history.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(msl_pressure_hpa) AS msl_pressure_hpa,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms,
           max(wind_dir_10m_d) AS wind_dir_10m_d
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT location_id, unnest(generate_series(
        min(validdate)::DATE, max(validdate)::DATE, INTERVAL 1 DAY))::DATE AS observation_date
    FROM hourly
    GROUP BY location_id
)
SELECT span.*, count(validdate) AS hours_present,
       count(t_2m_c + msl_pressure_hpa + precip_1h_mm + wind_speed_10m_ms + wind_dir_10m_d)
           AS hours_complete,
       CASE WHEN hours_complete = 24 THEN 'complete' WHEN hours_present = 0 THEN 'empty'
            ELSE 'partial' END AS status
FROM span
LEFT JOIN hourly h ON h.location_id = span.location_id AND validdate::DATE = observation_date
GROUP BY span.location_id, observation_date
