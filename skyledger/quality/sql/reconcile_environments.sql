-- Staging against production, hour by hour.
WITH staging AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(msl_pressure_hpa) AS msl_pressure_hpa,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms,
           max(wind_dir_10m_d) AS wind_dir_10m_d
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), production AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(msl_pressure_hpa) AS msl_pressure_hpa,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms,
           max(wind_dir_10m_d) AS wind_dir_10m_d
    FROM prod_weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT location_id, validdate, abs(s.t_2m_c - p.t_2m_c) AS gap,
           CASE WHEN p.validdate IS NULL THEN 'staging'
                WHEN s.validdate IS NULL THEN 'production'
                WHEN s.t_2m_c IS NOT DISTINCT FROM p.t_2m_c
                 AND s.msl_pressure_hpa IS NOT DISTINCT FROM p.msl_pressure_hpa
                 AND s.precip_1h_mm IS NOT DISTINCT FROM p.precip_1h_mm
                 AND s.wind_speed_10m_ms IS NOT DISTINCT FROM p.wind_speed_10m_ms
                 AND s.wind_dir_10m_d IS NOT DISTINCT FROM p.wind_dir_10m_d THEN 'equal'
                ELSE 'differing' END AS verdict
    FROM staging s FULL JOIN production p USING (location_id, validdate)
)
SELECT location_id, validdate::DATE AS observation_date,
       count(*) FILTER (verdict = 'staging') AS only_staging,
       count(*) FILTER (verdict = 'production') AS only_prod,
       count(*) FILTER (verdict = 'equal') AS equal_hours,
       count(*) FILTER (verdict = 'differing') AS differing_hours,
       max(gap) AS max_t_gap_c
FROM compared
GROUP BY ALL
