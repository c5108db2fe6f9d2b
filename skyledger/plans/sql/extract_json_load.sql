-- The readings of each run's first successful attempt, of two at most.
WITH successes AS (
    SELECT readings
    FROM point_fetches
    WHERE attempt IN (1, 2) AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt, fetch_id) = 1
)
SELECT r.lat, r.lon, epoch_ms(r.validdate) AS validdate,
       if(isnan(r.t_2m_c), NULL, r.t_2m_c) AS t_2m_c,
       if(isnan(r.precip_1h_mm), NULL, r.precip_1h_mm) AS precip_1h_mm,
       if(isnan(r.wind_speed_10m_ms), NULL, r.wind_speed_10m_ms) AS wind_speed_10m_ms
FROM (SELECT unnest(readings) AS r FROM successes)
WHERE r IS NOT NULL
