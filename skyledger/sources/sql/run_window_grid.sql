-- Every run, location row and hour of the run's window.
SELECT run_ts, location_id, latitude, longitude,
       date_trunc('hour', run_ts) - to_hours(back) AS validdate
FROM (SELECT DISTINCT run_ts FROM api_responses), location_dim, range(25) hours(back)
