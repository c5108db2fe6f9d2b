-- Per loaded message and key: the type of the key's column, its values and their sum.
WITH arrays AS (
    SELECT min(message_id) AS message_id,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS elements
    FROM json_messages
    GROUP BY run_ts, payload
), records AS (
    SELECT message_id, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS record
    FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
), entries AS (
    SELECT message_id, entry.key AS field_name, entry.type AS kind, entry.value
    FROM records, json_each(record) entry
    QUALIFY row_number() OVER (PARTITION BY message_id, record_no, entry.key ORDER BY entry.id DESC) = 1
), present AS (
    SELECT * FROM entries WHERE kind != 'NULL'
), types AS (
    SELECT field_name,
           CASE WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL)
                     THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                ELSE 'string' END AS stored_type
    FROM present
    GROUP BY field_name
)
SELECT message_id, field_name, stored_type, count(*) AS value_count,
       sum(try_cast(value AS DOUBLE)) FILTER (stored_type IN ('bigint', 'double')) AS number_sum
FROM present
JOIN types USING (field_name)
GROUP BY ALL
