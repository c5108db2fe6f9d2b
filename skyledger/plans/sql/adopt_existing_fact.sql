-- Every earlier fact row, and the landed rows that have a time and a position.
SELECT * FROM weather_fact
UNION ALL BY NAME
SELECT * EXCLUDE (landing_id, fetched_at) REPLACE (
    if(isnan(t_2m_c), NULL, t_2m_c) AS t_2m_c,
    if(isnan(msl_pressure_hpa), NULL, msl_pressure_hpa) AS msl_pressure_hpa,
    if(isnan(precip_1h_mm), NULL, precip_1h_mm) AS precip_1h_mm,
    if(isnan(wind_speed_10m_ms), NULL, wind_speed_10m_ms) AS wind_speed_10m_ms,
    if(isnan(wind_dir_10m_d), NULL, wind_dir_10m_d) AS wind_dir_10m_d)
FROM weather_landing
WHERE validdate IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
