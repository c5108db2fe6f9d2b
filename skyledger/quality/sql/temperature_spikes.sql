-- Hours more than eight degrees away from both neighbouring hours.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c IS NOT NULL
    GROUP BY ALL
)
SELECT h.*, b.t_2m_c AS before_c, a.t_2m_c AS after_c,
       if(h.t_2m_c > b.t_2m_c, 'up', 'down') AS direction
FROM hourly h
JOIN hourly b ON b.location_id = h.location_id AND b.validdate = h.validdate - INTERVAL 1 HOUR
JOIN hourly a ON a.location_id = h.location_id AND a.validdate = h.validdate + INTERVAL 1 HOUR
WHERE (h.t_2m_c - b.t_2m_c > 8 AND h.t_2m_c - a.t_2m_c > 8)
   OR (b.t_2m_c - h.t_2m_c > 8 AND a.t_2m_c - h.t_2m_c > 8)
