-- The production base table holds the staging fact and nothing else.
SELECT * FROM weather_fact
