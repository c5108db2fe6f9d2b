-- Three not-null tests per model; the daily model lacks the tested columns.
WITH nulls (column_name, failures) AS (
    SELECT 'validdate', count(*) - count(validdate) FROM weather_fact
    UNION ALL SELECT 'lat', count(*) - count(lat) FROM weather_fact
    UNION ALL SELECT 'lon', count(*) - count(lon) FROM weather_fact
)
SELECT unnest(['staging_weather_fact_base', 'base_prod_weather_fact']) AS model, column_name,
       if(failures = 0, 'pass', 'fail') AS status, failures
FROM nulls
UNION ALL
SELECT 'ops_staging_weather_daily', column_name, 'error', NULL FROM nulls
