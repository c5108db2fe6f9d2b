-- Daily weather from the latest landed version of every hour.
WITH landed AS (
    SELECT * REPLACE (
        if(isnan(t_2m_c), NULL, t_2m_c) AS t_2m_c,
        if(isnan(msl_pressure_hpa), NULL, msl_pressure_hpa) AS msl_pressure_hpa,
        if(isnan(precip_1h_mm), NULL, precip_1h_mm) AS precip_1h_mm,
        if(isnan(wind_speed_10m_ms), NULL, wind_speed_10m_ms) AS wind_speed_10m_ms,
        if(isnan(wind_dir_10m_d), NULL, wind_dir_10m_d) AS wind_dir_10m_d)
    FROM weather_landing
), latest AS (
    SELECT *
    FROM landed
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, validdate ORDER BY fetched_at DESC, landing_id DESC) = 1
), labels AS (
    SELECT location_id, city, country
    FROM location_dim
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY country NULLS LAST, city NULLS LAST) = 1
)
SELECT location_id, city, country, validdate::DATE AS observation_date, count(*) AS hour_count,
       avg(t_2m_c) AS avg_t_2m_c,
       avg(msl_pressure_hpa) AS avg_msl_pressure_hpa,
       sum(precip_1h_mm) AS total_precip_1h_mm,
       avg(wind_speed_10m_ms) AS avg_wind_speed_10m_ms,
       avg(wind_dir_10m_d) AS avg_wind_dir_10m_d
FROM latest LEFT JOIN labels USING (location_id)
GROUP BY ALL
