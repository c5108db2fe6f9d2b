-- The lines of each run's successful answers, by what the extract makes of them.
WITH bodies AS (
    SELECT response_id, run_ts, string_split(body, chr(10)) AS body_lines
    FROM api_responses
    WHERE http_status = 200
), split AS (
    SELECT response_id, run_ts, date_trunc('hour', run_ts) AS window_end,
           string_split(lower(body_lines[1]), ',') AS header,
           string_split(unnest(body_lines[2:]), ',') AS fields
    FROM bodies
), typed AS (
    SELECT *,
           try_cast(fields[list_position(header, 'validdate')] AS TIMESTAMP) AS validdate,
           try_cast(fields[list_position(header, 'lat')] AS DOUBLE) AS lat,
           try_cast(fields[list_position(header, 'lon')] AS DOUBLE) AS lon
    FROM split
    WHERE fields <> ['']
)
SELECT run_ts,
       CASE WHEN len(fields) <> len(header) THEN 'wrong_field_count'
            WHEN (isfinite(lat) AND isfinite(lon)) IS NOT TRUE THEN 'no_position'
            WHEN validdate IS NULL THEN 'unreadable_time'
            WHEN validdate BETWEEN window_end - INTERVAL 24 HOUR AND window_end THEN 'usable'
            ELSE 'outside_window' END AS verdict,
       count(*) AS line_count,
       count(DISTINCT response_id) AS answers,
       min(response_id) AS first_response_id
FROM typed
GROUP BY ALL
