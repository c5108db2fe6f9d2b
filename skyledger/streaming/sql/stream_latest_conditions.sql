-- Each location's newest landed row.
WITH landed AS (
    SELECT * REPLACE (
        if(isnan(t_2m_c), NULL, t_2m_c) AS t_2m_c,
        if(isnan(msl_pressure_hpa), NULL, msl_pressure_hpa) AS msl_pressure_hpa,
        if(isnan(precip_1h_mm), NULL, precip_1h_mm) AS precip_1h_mm,
        if(isnan(wind_speed_10m_ms), NULL, wind_speed_10m_ms) AS wind_speed_10m_ms,
        if(isnan(wind_dir_10m_d), NULL, wind_dir_10m_d) AS wind_dir_10m_d)
    FROM weather_landing
)
SELECT * EXCLUDE (landing_id, fetched_at), fetched_at, landing_id,
       count(*) OVER (PARTITION BY location_id) AS rows_seen
FROM landed
WHERE location_id IS NOT NULL AND validdate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY validdate DESC, fetched_at DESC, landing_id DESC) = 1
