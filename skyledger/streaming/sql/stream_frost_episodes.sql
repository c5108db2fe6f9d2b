-- Runs of consecutive hours that have a reading below zero.
WITH frost AS (
    SELECT location_id, validdate, min(t_2m_c) AS t, validdate - to_hours(row_number() OVER (
        PARTITION BY location_id ORDER BY validdate)) AS episode
    FROM weather_landing
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c >= -90 AND t_2m_c < 0
    GROUP BY location_id, validdate
)
SELECT location_id, min(validdate) AS first_hour, max(validdate) AS last_hour,
       count(*) AS hour_count, min(t) AS min_t_c
FROM frost
GROUP BY location_id, episode
