-- The bounded water balance, carried from day to day.
WITH RECURSIVE hourly AS (
    SELECT location_id, validdate,
           max(precip_1h_mm) AS precip_1h_mm,
           max(t_2m_c) AS t_2m_c
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT location_id, unnest(generate_series(
        min(validdate)::DATE, max(validdate)::DATE, INTERVAL 1 DAY))::DATE AS observation_date
    FROM hourly
    GROUP BY location_id
), days AS MATERIALIZED (
    SELECT span.*, coalesce(sum(precip_1h_mm), 0) AS gain_mm, greatest(max(t_2m_c), 0) / 4 AS loss_mm
    FROM span
    LEFT JOIN hourly h ON h.location_id = span.location_id AND validdate::DATE = observation_date
    GROUP BY ALL
), balance AS (
    SELECT *, 50 + gain_mm - loss_mm AS water
    FROM days
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY observation_date) = 1
    UNION ALL
    SELECT d.*, least(greatest(b.water, 0), 100) + d.gain_mm - d.loss_mm
    FROM balance b
    JOIN days d ON d.location_id = b.location_id AND d.observation_date = b.observation_date + 1
)
SELECT * EXCLUDE (water), least(greatest(water, 0), 100) AS level_mm,
       greatest(water - 100, 0) AS runoff_mm
FROM balance
