-- Runs of five or more dry days.
WITH hourly AS (
    SELECT location_id, validdate,
           max(precip_1h_mm) AS precip_1h_mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND precip_1h_mm IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT location_id, validdate::DATE AS observation_date, round(sum(precip_1h_mm), 6) AS total
    FROM hourly
    GROUP BY ALL
    HAVING count(*) >= 18
), dry AS (
    SELECT *, observation_date - (row_number() OVER (
        PARTITION BY location_id ORDER BY observation_date))::INTEGER AS spell
    FROM known
    WHERE total < 1
), spells AS (
    SELECT location_id, min(observation_date) AS first_day, max(observation_date) AS last_day,
           count(*) AS day_count
    FROM dry
    GROUP BY location_id, spell
    HAVING count(*) >= 5
)
SELECT s.*, k.total IS NOT NULL AS ended_by_rain
FROM spells s
LEFT JOIN known k ON k.location_id = s.location_id AND k.observation_date = s.last_day + 1
