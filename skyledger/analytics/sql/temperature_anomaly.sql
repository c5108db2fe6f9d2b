-- Each day's high against the 30 days before it.
WITH highs AS (
    SELECT location_id, validdate::DATE AS observation_date, max(t_2m_c) AS max_t_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT d.*, e.max_t_c AS earlier,
           if(d.observation_date - e.observation_date <= 30, e.max_t_c, NULL) AS recent
    FROM highs d
    LEFT JOIN highs e ON e.location_id = d.location_id AND e.observation_date < d.observation_date
)
SELECT location_id, observation_date, max_t_c, count(recent) AS baseline_days,
       if(baseline_days >= 7, max_t_c - avg(recent), NULL) AS anomaly_c,
       if(count(DISTINCT recent) > 1, anomaly_c / stddev_samp(recent), NULL) AS z_score,
       coalesce(max_t_c > max(earlier), false) AS is_record
FROM history
GROUP BY location_id, observation_date, max_t_c
