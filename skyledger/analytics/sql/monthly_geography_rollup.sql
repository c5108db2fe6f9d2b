-- Monthly weather by city, by country and overall.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), labels AS (
    SELECT location_id, city, country
    FROM location_dim
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY country NULLS LAST, city NULLS LAST) = 1
)
SELECT ['city', 'country', NULL, 'all'][grouping(country, city) + 1] AS area_level, country, city,
       date_trunc('month', validdate)::DATE AS month_start,
       count(DISTINCT location_id) AS locations, count(*) AS hour_count, avg(t_2m_c) AS avg_t_c,
       avg(precip_1h_mm) AS avg_hourly_precip_mm, max(wind_speed_10m_ms) AS max_wind_ms
FROM hourly LEFT JOIN labels USING (location_id)
GROUP BY month_start, ROLLUP (country, city)
