-- Daily precipitation with and without the repeated hours.
WITH hours AS (
    SELECT location_id, validdate, count(*) AS copies, count(DISTINCT precip_1h_mm) AS versions,
           sum(precip_1h_mm) AS loaded, max(precip_1h_mm) AS clean
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, validdate::DATE AS observation_date, sum(copies)::BIGINT AS row_count,
       count(*) AS hour_count, count(*) FILTER (versions > 1) AS conflicting_hours,
       sum(loaded) AS loaded_precip_mm, sum(clean) AS clean_precip_mm,
       sum(loaded) - sum(clean) AS excess_mm
FROM hours
GROUP BY ALL
HAVING max(copies) > 1
