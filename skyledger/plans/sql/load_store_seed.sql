-- The CSV lines that hold five well-formed fields and readable coordinates.
WITH matched AS (
    SELECT line_text,
           '^' || array_to_string(repeat(['("(?:[^"]|"")*"|[^",][^,]*|)'], 5), ',') || '$' AS shape
    FROM store_csv_lines
    WHERE line_no <> 1 AND regexp_matches(line_text, shape)
), fields AS (
    SELECT list_transform(
        list_transform(
            [regexp_extract(line_text, shape, 1), regexp_extract(line_text, shape, 2),
             regexp_extract(line_text, shape, 3), regexp_extract(line_text, shape, 4),
             regexp_extract(line_text, shape, 5)],
            lambda raw: if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)),
        lambda text: nullif(text, '')) AS f
    FROM matched
)
SELECT f[1] AS city, f[2] AS address, try_cast(f[3] AS DOUBLE) AS latitude,
       try_cast(f[4] AS DOUBLE) AS longitude, f[5] AS country
FROM fields
WHERE (f[3] IS NULL OR isfinite(latitude)) AND (f[4] IS NULL OR isfinite(longitude))
