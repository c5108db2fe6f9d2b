-- Each location's successive positions and when they held.
WITH hourly AS (
    SELECT location_id, validdate, max({'lat': lat, 'lon': lon}) AS pair
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, row_number() OVER series AS nth, count(*) OVER (PARTITION BY location_id) AS total
    FROM hourly
    WINDOW series AS (PARTITION BY location_id ORDER BY validdate)
    QUALIFY pair IS DISTINCT FROM lag(pair) OVER series
)
SELECT location_id, (row_number() OVER series)::INTEGER AS version_no, pair.lat, pair.lon,
       validdate AS valid_from, lead(validdate) OVER series AS valid_to,
       coalesce(lead(nth) OVER series, total + 1) - nth AS hour_count
FROM changes
WINDOW series AS (PARTITION BY location_id ORDER BY validdate)
