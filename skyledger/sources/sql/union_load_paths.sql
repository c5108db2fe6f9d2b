-- The rows of both load paths, matched by column name.
SELECT 'locations' AS load_path, * FROM weather_fact
UNION ALL BY NAME
SELECT 'points' AS load_path, r.validdate, r.lat, r.lon,
       if(isnan(r.t_2m_c), NULL, r.t_2m_c) AS t_2m_c,
       if(isnan(r.precip_1h_mm), NULL, r.precip_1h_mm) AS precip_1h_mm,
       if(isnan(r.wind_speed_10m_ms), NULL, r.wind_speed_10m_ms) AS wind_speed_10m_ms
FROM (SELECT unnest(readings) AS r FROM point_fetches WHERE http_status = 200)
WHERE r IS NOT NULL
