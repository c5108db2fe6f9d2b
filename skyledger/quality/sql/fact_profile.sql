-- Each measure's statistics per month.
SELECT date_trunc('month', validdate)::DATE AS month_start, measure_name, count(*) AS row_count,
       count(*) - count(reading) AS null_count, count(DISTINCT reading) AS distinct_count,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value,
       stddev_samp(reading) AS stddev_value
FROM weather_fact UNPIVOT INCLUDE NULLS (reading FOR measure_name IN (
    t_2m_c, msl_pressure_hpa, precip_1h_mm, wind_speed_10m_ms, wind_dir_10m_d))
GROUP BY ALL
