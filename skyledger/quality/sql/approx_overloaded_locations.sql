-- Locations with at least two percent of a month's rows.
SELECT date_trunc('month', validdate)::DATE AS month_start, location_id, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM weather_fact
WHERE location_id IS NOT NULL AND validdate IS NOT NULL
GROUP BY month_start, location_id
QUALIFY estimated_rows * 50 >= month_rows
