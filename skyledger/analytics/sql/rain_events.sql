-- Runs of wet hours that lie at most six hours apart.
WITH hourly AS (
    SELECT location_id, validdate,
           max(precip_1h_mm) AS precip_1h_mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND precip_1h_mm IS NOT NULL
    GROUP BY ALL
), wet AS (
    SELECT *, lag(validdate) OVER (PARTITION BY location_id ORDER BY validdate) AS previous
    FROM hourly
    WHERE precip_1h_mm >= 0.1
), numbered AS (
    SELECT *, count(*) FILTER (date_diff('hour', previous, validdate) > 6) OVER (
        PARTITION BY location_id ORDER BY validdate) AS event_no
    FROM wet
)
SELECT location_id, min(validdate) AS first_hour, max(validdate) AS last_hour, count(*) AS wet_hours,
       sum(precip_1h_mm) AS total_mm, max(precip_1h_mm) AS peak_mm,
       first(validdate ORDER BY precip_1h_mm DESC, validdate) AS peak_hour
FROM numbered
GROUP BY location_id, event_no
