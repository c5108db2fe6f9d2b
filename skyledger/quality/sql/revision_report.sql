-- The latest landed value of each hour against the fact's.
WITH hourly AS (
    SELECT location_id, validdate,
           max(t_2m_c) AS t_2m_c,
           max(msl_pressure_hpa) AS msl_pressure_hpa,
           max(precip_1h_mm) AS precip_1h_mm,
           max(wind_speed_10m_ms) AS wind_speed_10m_ms
    FROM weather_fact
    WHERE location_id IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT location_id, validdate, t_2m_c, msl_pressure_hpa, precip_1h_mm, wind_speed_10m_ms
    FROM weather_landing
    QUALIFY row_number() OVER (
        PARTITION BY location_id, validdate ORDER BY fetched_at DESC, landing_id DESC) = 1
), earlier AS (
    UNPIVOT hourly ON COLUMNS(* EXCLUDE (location_id, validdate)) INTO NAME measure_name VALUE was
), later AS (
    UNPIVOT latest ON COLUMNS(* EXCLUDE (location_id, validdate)) INTO NAME measure_name VALUE now
)
SELECT location_id, measure_name, count(*) AS compared_hours,
       count(*) FILTER (now <> was) AS changed_hours,
       avg(now - was) AS mean_change, max(abs(now - was)) AS max_abs_change
FROM earlier JOIN later USING (location_id, validdate, measure_name)
WHERE NOT isnan(now)
GROUP BY ALL
