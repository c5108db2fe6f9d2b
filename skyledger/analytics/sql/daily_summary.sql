-- Lows, highs and totals per location and day.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, validdate::DATE AS observation_date, count(*) AS hour_count,
       min(t_2m_c) AS min_t_c, max(t_2m_c) AS max_t_c, avg(t_2m_c) AS avg_t_c,
       first(validdate ORDER BY t_2m_c DESC, validdate) FILTER (t_2m_c IS NOT NULL) AS warmest_hour,
       sum(precip_1h_mm) AS total_precip_mm, count(*) FILTER (precip_1h_mm >= 0.1) AS wet_hours,
       max(wind_speed_10m_ms) AS max_wind_ms
FROM hourly
GROUP BY ALL
