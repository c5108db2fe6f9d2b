-- Each landed row, and the not-null rules that it breaks.
WITH landed AS (
    SELECT * REPLACE (
        if(isnan(t_2m_c), NULL, t_2m_c) AS t_2m_c,
        if(isnan(msl_pressure_hpa), NULL, msl_pressure_hpa) AS msl_pressure_hpa,
        if(isnan(precip_1h_mm), NULL, precip_1h_mm) AS precip_1h_mm,
        if(isnan(wind_speed_10m_ms), NULL, wind_speed_10m_ms) AS wind_speed_10m_ms,
        if(isnan(wind_dir_10m_d), NULL, wind_dir_10m_d) AS wind_dir_10m_d)
    FROM weather_landing
), checked AS (
    SELECT * EXCLUDE (fetched_at),
           concat_ws(',', if(validdate IS NULL, 'validdate', NULL), if(lat IS NULL, 'lat', NULL),
                     if(lon IS NULL, 'lon', NULL)) AS missing
    FROM landed
)
SELECT * EXCLUDE (missing), if(missing = '', 'loaded', 'rejected') AS outcome,
       nullif(missing, '') AS missing_columns
FROM checked
