-- Trailing 24-hour and 72-hour precipitation.
WITH hourly AS (
    SELECT location_id, validdate,
           max(precip_1h_mm) AS precip_1h_mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, validdate,
       sum(precip_1h_mm) OVER one_day AS precip_24h_mm,
       count(precip_1h_mm) OVER one_day AS hours_24h,
       sum(precip_1h_mm) OVER three_days AS precip_72h_mm,
       count(precip_1h_mm) OVER three_days AS hours_72h
FROM hourly
WINDOW one_day AS (PARTITION BY location_id ORDER BY validdate RANGE INTERVAL 23 HOUR PRECEDING),
       three_days AS (PARTITION BY location_id ORDER BY validdate RANGE INTERVAL 71 HOUR PRECEDING)
