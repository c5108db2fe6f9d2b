-- Heating and cooling degree days per location and month.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT location_id, validdate::DATE AS observation_date, (min(t_2m_c) + max(t_2m_c)) / 2 AS t
    FROM hourly
    GROUP BY ALL
    HAVING count(*) >= 18
), months AS (
    SELECT location_id, date_trunc('month', observation_date)::DATE AS month_start,
           count(*) AS day_count,
           sum(greatest(18 - t, 0)) AS heating_dd, sum(greatest(t - 18, 0)) AS cooling_dd
    FROM days
    GROUP BY ALL
)
SELECT *, sum(heating_dd) OVER so_far AS heating_ytd, sum(cooling_dd) OVER so_far AS cooling_ytd
FROM months
WINDOW so_far AS (PARTITION BY location_id, year(month_start) ORDER BY month_start)
