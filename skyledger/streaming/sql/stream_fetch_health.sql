-- Calls, failures and response times per five minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) - count(http_status) AS timed_out,
       failed / calls AS failure_rate,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_responses
GROUP BY window_start
