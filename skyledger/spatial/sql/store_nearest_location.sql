-- Each shop's nearest location, found by measuring every pair.
WITH positions AS (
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
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM shop_positions a, positions b
    QUALIFY row_number() OVER (
        PARTITION BY a.latitude, a.longitude ORDER BY distance_km, location_id) = 1
)
SELECT stores.*, location_id, distance_km FROM stores LEFT JOIN nearest USING (latitude, longitude)
