-- Sliding six-hour periods with at least 5 mm.
WITH hourly AS (
    SELECT location_id, validdate, max(precip_1h_mm) AS mm
    FROM weather_landing
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
      AND NOT isnan(precip_1h_mm) AND precip_1h_mm BETWEEN 0 AND 400
    GROUP BY ALL
)
SELECT location_id, validdate - to_hours(back) AS window_start,
       validdate + to_hours(6 - back) AS window_end,
       round(sum(mm), 6) AS total_mm, count(*) AS hour_count
FROM hourly, range(6) hours(back)
GROUP BY ALL
HAVING total_mm >= 5
