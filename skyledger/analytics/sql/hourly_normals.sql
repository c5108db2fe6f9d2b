-- Mean and percentiles per location, calendar month and hour of day.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, month(validdate)::INTEGER AS month_no, hour(validdate)::INTEGER AS hour_of_day,
       count(*) AS value_count, avg(t_2m_c) AS mean_c, quantile_cont(t_2m_c, 0.1) AS p10_c,
       quantile_cont(t_2m_c, 0.5) AS p50_c, quantile_cont(t_2m_c, 0.9) AS p90_c
FROM hourly
GROUP BY ALL
