-- One row per location-hour, from the greatest values of its copies.
WITH merged AS (
    SELECT location_id, validdate,
           max({'lat': lat, 'lon': lon}) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS pair,
           max(t_2m_c) AS t_2m_c,
           max(msl_pressure_hpa) AS msl_pressure_hpa,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms,
           max(wind_dir_10m_d) AS wind_dir_10m_d,
           max(weather_symbol_1h_idx) AS weather_symbol_1h_idx,
           count(*) AS copies
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, validdate, pair.lat, pair.lon, * EXCLUDE (location_id, validdate, pair)
FROM merged
