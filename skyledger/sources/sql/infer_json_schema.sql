-- Each key of the JSON records: its type, its presence, and when it was seen.
WITH arrays AS (
    SELECT message_id, run_ts,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS elements
    FROM json_messages
), records AS (
    SELECT message_id, run_ts, generate_subscripts(elements, 1) AS record_no,
           unnest(elements) AS record
    FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
), entries AS (
    SELECT run_ts, entry.key AS field_name, nullif(entry.type, 'NULL') AS kind,
           try_cast(entry.value AS BIGINT) IS NOT NULL AS fits
    FROM records, json_each(record) entry
)
SELECT field_name,
       CASE WHEN count(kind) = 0 THEN 'string'
            WHEN count(*) FILTER (kind LIKE '%BIGINT' AND fits) = count(kind) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count,
       count(*) - count(kind) AS null_count,
       (SELECT count(*) FROM records) - count(*) AS absent_count,
       min(run_ts) AS first_seen,
       max(run_ts) AS last_seen
FROM entries
GROUP BY field_name
