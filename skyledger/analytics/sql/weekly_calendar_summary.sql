-- Weekday and weekend weather per location and ISO week.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(precip_1h_mm) AS precip_1h_mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT location_id, date_trunc('week', validdate) AS monday,
           isoyear(validdate)::INTEGER AS iso_year, weekofyear(validdate)::INTEGER AS week_of_year,
           isodow(validdate) > 5 AS is_weekend, count(*) AS hour_count, avg(t_2m_c) AS avg_t_c,
           sum(precip_1h_mm) AS total_precip_mm
    FROM hourly
    GROUP BY ALL
)
SELECT w.* EXCLUDE (monday), w.avg_t_c - p.avg_t_c AS t_change_c
FROM weeks w
LEFT JOIN weeks p ON p.location_id = w.location_id AND p.is_weekend = w.is_weekend
    AND p.monday = w.monday - INTERVAL 7 DAY
