-- One typed row per object of each message that is an array of objects.
WITH arrays AS (
    SELECT message_id, run_ts,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS elements
    FROM json_messages
), records AS (
    SELECT message_id, run_ts, generate_subscripts(elements, 1) AS record_no,
           unnest(elements) AS record
    FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
)
SELECT message_id, record_no::INTEGER AS record_no,
       if(json_type(record, '$."lat"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$."lat"', NULL)::DOUBLE AS lat,
       if(json_type(record, '$."lon"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$."lon"', NULL)::DOUBLE AS lon,
       epoch_ms(if(json_type(record, '$."validdate"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$."validdate"', NULL)::DOUBLE::BIGINT) AS validdate,
       if(json_type(record, '$."t_2m:C"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$."t_2m:C"', NULL)::DOUBLE AS t_2m_c,
       if(json_type(record, '$."precip_1h:mm"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$."precip_1h:mm"', NULL)::DOUBLE AS precip_1h_mm,
       if(json_type(record, '$."wind_speed_10m:ms"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$."wind_speed_10m:ms"', NULL)::DOUBLE AS wind_speed_10m_ms
FROM records
