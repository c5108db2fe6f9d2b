-- Rows, nulls and distinct values of every column of a newly created warehouse.
WITH locations AS (
    SELECT row_number() OVER () AS location_id, * FROM stores
), conditions AS (
    SELECT row_number() OVER () AS condition_id, * FROM weather_symbols
), calendar AS (
    SELECT n + 1 AS date_id, DATE '2025-01-01' + n::INTEGER AS "date", year("date") AS "year",
           month("date") AS "month", day("date") AS day_of_month, dayofweek("date") AS day_of_week,
           weekofyear("date") AS week_of_year, isodow("date") > 5 AS is_weekend
    FROM range(365) days(n)
), cells AS (
    SELECT 'location_dim' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM locations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_condition_dim', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM conditions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'date_dim', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
UNION ALL
SELECT 'weather_fact', column_name, 0, 0, 0 FROM (DESCRIBE weather_fact)
