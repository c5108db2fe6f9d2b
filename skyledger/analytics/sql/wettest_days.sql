-- The ten wettest location-days per country and month.
WITH hourly AS (
    SELECT location_id, validdate,
           max(precip_1h_mm) AS precip_1h_mm
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL AND precip_1h_mm IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT location_id, validdate::DATE AS observation_date,
           round(sum(precip_1h_mm), 6) AS total_precip_mm
    FROM hourly
    GROUP BY ALL
), countries AS (
    SELECT location_id, min(country) AS country FROM location_dim GROUP BY ALL
)
SELECT country, date_trunc('month', observation_date)::DATE AS month_start,
       (row_number() OVER (PARTITION BY country, month_start
           ORDER BY total_precip_mm DESC, observation_date, location_id))::INTEGER AS rank_no,
       days.*
FROM days LEFT JOIN countries USING (location_id)
WHERE total_precip_mm > 0
QUALIFY rank_no <= 10
