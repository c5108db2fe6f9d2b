-- The fact with each landed location-hour replaced by its latest version.
WITH landed AS (
    SELECT * REPLACE (
        if(isnan(t_2m_c), NULL, t_2m_c) AS t_2m_c,
        if(isnan(msl_pressure_hpa), NULL, msl_pressure_hpa) AS msl_pressure_hpa,
        if(isnan(precip_1h_mm), NULL, precip_1h_mm) AS precip_1h_mm,
        if(isnan(wind_speed_10m_ms), NULL, wind_speed_10m_ms) AS wind_speed_10m_ms,
        if(isnan(wind_dir_10m_d), NULL, wind_dir_10m_d) AS wind_dir_10m_d)
    FROM weather_landing
), winners AS (
    SELECT * EXCLUDE (landing_id, fetched_at)
    FROM landed
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, validdate ORDER BY fetched_at DESC, landing_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM weather_fact ANTI JOIN winners USING (location_id, validdate)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN weather_fact USING (location_id, validdate)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN weather_fact USING (location_id, validdate)
