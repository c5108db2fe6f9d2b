-- Every fact row with its place, condition and calendar attributes.
WITH labels AS (
    SELECT location_id, city, country
    FROM location_dim
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY country NULLS LAST, city NULLS LAST) = 1
), conditions AS (
    SELECT symbol_code, min(main_condition) AS main_condition FROM weather_symbols GROUP BY ALL
)
SELECT f.*, city, country, main_condition,
       if(year(validdate) = 2025, dayofweek(validdate), NULL)::INTEGER AS day_of_week,
       if(year(validdate) = 2025, weekofyear(validdate), NULL)::INTEGER AS week_of_year,
       if(year(validdate) = 2025, isodow(validdate) > 5, NULL) AS is_weekend
FROM weather_fact f
LEFT JOIN labels USING (location_id)
LEFT JOIN conditions ON symbol_code = weather_symbol_1h_idx
