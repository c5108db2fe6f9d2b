-- The ids that share an address or a position with a lesser id, directly or through others.
WITH RECURSIVE links AS (
    SELECT a.location_id AS source, b.location_id AS target
    FROM location_dim a JOIN location_dim b USING (latitude, longitude)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    UNION
    SELECT a.location_id, b.location_id
    FROM location_dim a JOIN location_dim b
      ON lower(trim(a.city, ' ')) = lower(trim(b.city, ' '))
     AND lower(trim(a.address, ' ')) = lower(trim(b.address, ' '))
     AND lower(trim(a.country, ' ')) = lower(trim(b.country, ' '))
), reached AS (
    SELECT source, target FROM links
    UNION
    SELECT reached.source, links.target FROM reached JOIN links ON links.source = reached.target
)
SELECT source AS location_id, min(target) AS original_id, count(*) AS id_count
FROM reached
GROUP BY source
HAVING min(target) < source
