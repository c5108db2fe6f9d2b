-- Every hour of each location, with gaps of up to six hours interpolated.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT location_id,
           unnest(generate_series(min(validdate), max(validdate), INTERVAL 1 HOUR)) AS validdate
    FROM hourly
    GROUP BY location_id
), bracketed AS (
    SELECT s.*, b.t_2m_c AS before_c, a.t_2m_c AS after_c,
           date_diff('hour', b.validdate, s.validdate) AS elapsed,
           date_diff('hour', b.validdate, a.validdate) AS width
    FROM span s
    ASOF JOIN hourly b ON b.location_id = s.location_id AND b.validdate <= s.validdate
    ASOF JOIN hourly a ON a.location_id = s.location_id AND a.validdate >= s.validdate
)
SELECT location_id, validdate,
       CASE WHEN width = 0 THEN before_c
            WHEN width <= 7 THEN before_c + (after_c - before_c) * elapsed / width END AS t_2m_c,
       CASE WHEN width = 0 THEN 'observed' WHEN width <= 7 THEN 'filled' ELSE 'missing' END AS origin
FROM bracketed
