-- The daily model over the fact and the rows of the recorded runs.
WITH answers AS (
    SELECT *
    FROM api_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, latitude, longitude ORDER BY response_id DESC) = 1
), calls AS (
    SELECT run_ts, date_trunc('hour', run_ts) AS window_end, location_id, response_id, http_status,
           string_split(body, chr(10)) AS body_lines
    FROM (SELECT * FROM location_dim, (SELECT DISTINCT run_ts FROM api_responses))
    LEFT JOIN answers USING (run_ts, latitude, longitude)
), split AS (
    SELECT run_ts, window_end, location_id,
           string_split(replace(lower(body_lines[1]), ':', '_'), ',') AS header,
           string_split(unnest(body_lines[2:]), ',') AS fields
    FROM calls
    WHERE http_status = 200
), typed AS (
    SELECT run_ts, window_end, location_id,
           try_cast(fields[list_position(header, 'validdate')] AS TIMESTAMP) AS validdate,
           try_cast(fields[list_position(header, 'lat')] AS DOUBLE) AS lat,
           try_cast(fields[list_position(header, 'lon')] AS DOUBLE) AS lon,
           try_cast(fields[list_position(header, 't_2m_c')] AS DOUBLE) AS t_2m_c,
           try_cast(fields[list_position(header, 'msl_pressure_hpa')] AS DOUBLE) AS msl_pressure_hpa,
           try_cast(fields[list_position(header, 'precip_1h_mm')] AS DOUBLE) AS precip_1h_mm,
           try_cast(fields[list_position(header, 'wind_speed_10m_ms')] AS DOUBLE) AS wind_speed_10m_ms,
           try_cast(fields[list_position(header, 'wind_dir_10m_d')] AS DOUBLE) AS wind_dir_10m_d,
           try_cast(fields[list_position(header, 'weather_symbol_1h_idx')] AS INTEGER)
               AS weather_symbol_1h_idx
    FROM split
    WHERE len(fields) = len(header)
), fetched AS (
    SELECT run_ts, location_id, validdate, lat, lon,
           if(isfinite(t_2m_c), t_2m_c, NULL) AS t_2m_c,
           if(isfinite(msl_pressure_hpa), msl_pressure_hpa, NULL) AS msl_pressure_hpa,
           if(isfinite(precip_1h_mm), precip_1h_mm, NULL) AS precip_1h_mm,
           if(isfinite(wind_speed_10m_ms), wind_speed_10m_ms, NULL) AS wind_speed_10m_ms,
           if(isfinite(wind_dir_10m_d), wind_dir_10m_d, NULL) AS wind_dir_10m_d,
           weather_symbol_1h_idx
    FROM typed
    WHERE isfinite(lat) AND isfinite(lon)
      AND validdate BETWEEN window_end - INTERVAL 24 HOUR AND window_end
), days AS (
    SELECT location_id, validdate::DATE AS observation_date,
           avg(t_2m_c) AS avg_t_2m_c,
           avg(msl_pressure_hpa) AS avg_msl_pressure_hpa,
           sum(precip_1h_mm) AS total_precip_1h_mm,
           avg(wind_speed_10m_ms) AS avg_wind_speed_10m_ms,
           avg(wind_dir_10m_d) AS avg_wind_dir_10m_d
    FROM (SELECT * FROM weather_fact UNION ALL BY NAME SELECT * FROM fetched)
    GROUP BY ALL
)
SELECT location_id, city, country, days.* EXCLUDE (location_id)
FROM days LEFT JOIN location_dim USING (location_id)
