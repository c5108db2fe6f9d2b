-- The daily model: all fact rows by location and date, with city and country.
SELECT location_id, city, country, days.* EXCLUDE (location_id)
FROM (
    SELECT location_id, validdate::DATE AS observation_date,
           avg(t_2m_c) AS avg_t_2m_c,
           avg(msl_pressure_hpa) AS avg_msl_pressure_hpa,
           sum(precip_1h_mm) AS total_precip_1h_mm,
           avg(wind_speed_10m_ms) AS avg_wind_speed_10m_ms,
           avg(wind_dir_10m_d) AS avg_wind_dir_10m_d
    FROM weather_fact
    GROUP BY ALL
) days
LEFT JOIN location_dim USING (location_id)
