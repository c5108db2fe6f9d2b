-- The age of each source's newest hour.
SELECT *, date_diff('hour', latest_hour, TIMESTAMP '2026-01-05 10:00:00') AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT 'staging' AS source_name, max(validdate) AS latest_hour FROM weather_fact
    UNION ALL
    SELECT 'prod', max(validdate) FROM prod_weather_fact
)
