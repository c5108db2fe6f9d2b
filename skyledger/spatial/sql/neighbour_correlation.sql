-- Correlation of the pairs within 5 km, found by measuring every pair.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND t_2m_c IS NOT NULL
    GROUP BY ALL
), positions AS (
    SELECT location_id, latitude, longitude
    FROM location_dim
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1
), pairs AS MATERIALIZED (
    SELECT a.location_id AS location_a, b.location_id AS location_b,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM positions a JOIN positions b ON a.location_id < b.location_id
    WHERE distance_km <= 5
)
SELECT pairs.*, count(*) AS shared_hours,
       if(count(DISTINCT a.t_2m_c) > 1 AND count(DISTINCT b.t_2m_c) > 1,
          corr(a.t_2m_c, b.t_2m_c), NULL) AS correlation,
       avg(abs(a.t_2m_c - b.t_2m_c)) AS mean_abs_gap_c
FROM pairs
JOIN hourly a ON a.location_id = location_a
JOIN hourly b ON b.location_id = location_b AND b.validdate = a.validdate
GROUP BY ALL
HAVING count(*) >= 48
