-- Daily weather at each shop position, its locations found by measuring every pair.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(precip_1h_mm) AS precip_1h_mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT location_id, validdate::DATE AS observation_date, avg(t_2m_c) AS t, sum(precip_1h_mm) AS mm
    FROM hourly
    GROUP BY ALL
), positions AS (
    SELECT location_id, latitude, longitude
    FROM location_dim
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1
), shop_positions AS (
    SELECT DISTINCT latitude, longitude
    FROM stores
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), nearest AS (
    SELECT a.*, location_id,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km,
           1 / pow(greatest(km, 0.1), 2) AS weight
    FROM shop_positions a, positions b
    WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude ORDER BY km, location_id) <= 3
)
SELECT latitude, longitude, observation_date, count(*) AS locations,
       sum(t * weight) / sum(weight) FILTER (t IS NOT NULL) AS avg_t_c,
       sum(mm * weight) / sum(weight) FILTER (mm IS NOT NULL) AS total_precip_mm
FROM nearest JOIN days USING (location_id)
GROUP BY ALL
