-- The locations whose position failed in the newest run that answered for it.
WITH answers AS (
    SELECT run_ts, latitude, longitude, http_status, http_status IS DISTINCT FROM 200 AS failed
    FROM api_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, latitude, longitude ORDER BY response_id DESC) = 1
), newest AS (
    SELECT latitude, longitude,
           count(*) OVER place AS answered_runs,
           count(*) FILTER (failed) OVER place AS failed_runs,
           max(run_ts) FILTER (NOT failed) OVER place AS last_success,
           run_ts AS last_failure, http_status
    FROM answers
    WINDOW place AS (PARTITION BY latitude, longitude)
    QUALIFY failed AND run_ts = max(run_ts) OVER place
)
SELECT DISTINCT location_id, newest.*
FROM location_dim JOIN newest USING (latitude, longitude)
