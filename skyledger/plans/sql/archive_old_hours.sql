-- The fact's rows per month, on either side of the cutoff.
SELECT if(validdate < TIMESTAMP '2025-01-05', 'archive', 'live') AS tier,
       date_trunc('month', validdate)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT location_id) AS locations,
       min(validdate) AS first_hour, max(validdate) AS last_hour
FROM weather_fact
GROUP BY ALL
