-- Daily weather per quarter-degree cell, as the mean of its locations.
WITH hourly AS (
    SELECT floor(lat * 4) / 4 AS cell_lat, floor(lon * 4) / 4 AS cell_lon, location_id, validdate,
           max(t_2m_c) AS t, max(precip_1h_mm) AS mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
), days AS (
    SELECT cell_lat, cell_lon, location_id, validdate::DATE AS observation_date,
           avg(t) AS t, sum(mm) AS mm
    FROM hourly
    GROUP BY ALL
)
SELECT cell_lat, cell_lon, observation_date, count(DISTINCT location_id) AS locations,
       avg(t) AS avg_t_c, avg(mm) AS avg_precip_mm, max(mm) AS max_precip_mm
FROM days
GROUP BY ALL
