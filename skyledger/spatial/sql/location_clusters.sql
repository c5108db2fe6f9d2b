-- The transitive closure of links of at most 5 km.
WITH RECURSIVE positions AS (
    SELECT location_id, latitude, longitude
    FROM location_dim
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1
), links AS MATERIALIZED (
    SELECT a.location_id AS source, b.location_id AS target,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM positions a, positions b
    WHERE km <= 5
), reach AS (
    SELECT location_id, location_id AS reached FROM positions
    UNION
    SELECT location_id, target FROM reach JOIN links ON source = reached
)
SELECT location_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
