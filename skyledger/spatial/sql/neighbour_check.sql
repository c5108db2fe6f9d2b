-- Departures from the neighbours' median, the neighbours found by measuring every pair.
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
), neighbours AS (
    SELECT a.location_id, b.location_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM positions a JOIN positions b ON a.location_id <> b.location_id
    WHERE km <= 25
    QUALIFY row_number() OVER (PARTITION BY a.location_id ORDER BY km, b.location_id) <= 5
), checked AS (
    SELECT own.location_id, own.validdate, own.t_2m_c - median(other.t_2m_c) AS departure
    FROM hourly own
    JOIN neighbours USING (location_id)
    JOIN hourly other ON other.location_id = neighbour_id AND other.validdate = own.validdate
    GROUP BY own.location_id, own.validdate, own.t_2m_c
    HAVING count(*) >= 2
)
SELECT location_id, validdate::DATE AS observation_date, count(*) AS checked_hours,
       count(*) FILTER (abs(departure) > 6) AS suspect_hours, avg(departure) AS mean_departure_c
FROM checked
GROUP BY ALL
