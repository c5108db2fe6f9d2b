-- A full rebuild of the daily table over the fact and the valid landed rows.
WITH landed AS (
    SELECT * REPLACE (
        if(isnan(t_2m_c), NULL, t_2m_c) AS t_2m_c,
        if(isnan(msl_pressure_hpa), NULL, msl_pressure_hpa) AS msl_pressure_hpa,
        if(isnan(precip_1h_mm), NULL, precip_1h_mm) AS precip_1h_mm,
        if(isnan(wind_speed_10m_ms), NULL, wind_speed_10m_ms) AS wind_speed_10m_ms,
        if(isnan(wind_dir_10m_d), NULL, wind_dir_10m_d) AS wind_dir_10m_d)
    FROM weather_landing
), added AS (
    SELECT * FROM landed WHERE validdate IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), days AS (
    SELECT location_id, validdate::DATE AS observation_date,
           avg(t_2m_c) AS avg_t_2m_c,
           avg(msl_pressure_hpa) AS avg_msl_pressure_hpa,
           sum(precip_1h_mm) AS total_precip_1h_mm,
           avg(wind_speed_10m_ms) AS avg_wind_speed_10m_ms,
           avg(wind_dir_10m_d) AS avg_wind_dir_10m_d
    FROM (SELECT * FROM weather_fact UNION ALL BY NAME SELECT * FROM added)
    GROUP BY ALL
)
SELECT *, coalesce(observation_date IN (SELECT validdate::DATE FROM added), false) AS refreshed
FROM days
