-- Touching wet cell-hours, flooded from each one that touches no earlier one.
WITH RECURSIVE wet AS MATERIALIZED (
    SELECT validdate, floor(lat * 4) / 4 AS y, if(lon = 180, -180, floor(lon * 4) / 4) AS x,
           max(precip_1h_mm) AS mm, row_number() OVER (ORDER BY validdate, y, x) AS node
    FROM weather_fact
    WHERE validdate IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND precip_1h_mm >= 1
    GROUP BY validdate, y, x
), touches AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target
    FROM (SELECT *, validdate + to_hours(unnest([-1, 0, 1])) AS nearby FROM wet) a
    JOIN wet b ON b.validdate = a.nearby
    WHERE abs(a.y - b.y) <= 0.25 AND abs(a.x - b.x) NOT BETWEEN 0.5 AND 359.5
), reach AS (
    SELECT source AS origin, source AS node FROM touches GROUP BY source HAVING min(target) = source
    UNION
    SELECT origin, target FROM reach JOIN touches ON source = node
)
SELECT min(validdate) AS first_hour, arg_min(y, node) AS cell_lat, arg_min(x, node) AS cell_lon,
       max(validdate) AS last_hour, count(*) AS cell_hours, count(DISTINCT (y, x)) AS cell_count,
       max(mm) AS peak_mm
FROM wet JOIN (SELECT node, min(origin) AS origin FROM reach GROUP BY ALL) USING (node)
GROUP BY origin
