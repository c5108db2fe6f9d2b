-- Landed values outside what is physically possible.
WITH ranges (measure_name, low, high) AS (
    VALUES ('t_2m_c', -90, 60), ('msl_pressure_hpa', 850, 1100), ('precip_1h_mm', 0, 400),
           ('wind_speed_10m_ms', 0, 120), ('wind_dir_10m_d', 0, 360)
), readings AS (
    UNPIVOT weather_landing
    ON t_2m_c, msl_pressure_hpa, precip_1h_mm, wind_speed_10m_ms, wind_dir_10m_d
    INTO NAME measure_name VALUE reading
)
SELECT landing_id, measure_name, location_id, validdate, reading,
       if(reading < low, 'too_low', 'too_high') AS problem
FROM readings JOIN ranges USING (measure_name)
WHERE NOT isnan(reading) AND reading NOT BETWEEN low AND high
