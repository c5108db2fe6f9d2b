-- Every missing hour, grouped into gaps and cut into requests of 25 hours.
WITH hourly AS (
    SELECT location_id, validdate
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT location_id, unnest(generate_series(
        min(validdate), (SELECT max(validdate) FROM hourly), INTERVAL 1 HOUR)) AS validdate
    FROM hourly SEMI JOIN location_dim USING (location_id)
    GROUP BY location_id
), missing AS (
    SELECT *, validdate - to_hours(row_number() OVER (
        PARTITION BY location_id ORDER BY validdate)) AS gap
    FROM expected ANTI JOIN hourly USING (location_id, validdate)
), cut AS (
    SELECT *, count(*) OVER (PARTITION BY location_id, gap) AS gap_hours,
           (row_number() OVER (PARTITION BY location_id, gap ORDER BY validdate) - 1) // 25 AS part
    FROM missing
)
SELECT location_id, min(validdate) AS window_start, max(validdate) AS window_end,
       count(*) AS request_hours, gap_hours
FROM cut
GROUP BY location_id, gap, gap_hours, part
