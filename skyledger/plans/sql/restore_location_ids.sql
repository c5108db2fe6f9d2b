-- The fact rows without an id, each with the one id that its coordinates point to, if there is one.
WITH listed AS (
    SELECT latitude AS lat, longitude AS lon, list(DISTINCT location_id) AS ids
    FROM location_dim
    GROUP BY ALL
), seen AS (
    SELECT lat, lon, list(DISTINCT location_id) AS ids
    FROM weather_fact
    WHERE location_id IS NOT NULL
    GROUP BY ALL
), lacking AS (
    SELECT fact.*, coalesce(listed.ids, seen.ids, []) AS ids
    FROM weather_fact fact
    LEFT JOIN listed ON listed.lat = fact.lat AND listed.lon = fact.lon
    LEFT JOIN seen ON seen.lat = fact.lat AND seen.lon = fact.lon
    WHERE fact.location_id IS NULL
)
SELECT * EXCLUDE (ids) REPLACE (if(len(ids) = 1, ids[1], NULL) AS location_id),
       len(ids) AS candidates,
       CASE len(ids) WHEN 0 THEN 'unknown' WHEN 1 THEN 'restored' ELSE 'ambiguous' END AS outcome
FROM lacking
