-- Shared definitions for the DuckDB cross-checks: typed app logs of the landed
-- topics, following the same validity rules as the Spark jobs.
log_obj AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_time,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM log_messages
),
log_typed AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_time, obj,
        CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN obj->>'$.type' END AS typ,
        CASE WHEN json_type(obj, '$.mid') = 'VARCHAR' THEN obj->>'$.mid' END AS mid,
        CASE WHEN json_type(obj, '$.uid') = 'VARCHAR' THEN obj->>'$.uid' END AS uid,
        CASE WHEN json_type(obj, '$.os') = 'VARCHAR' THEN obj->>'$.os' END AS os,
        CASE WHEN json_type(obj, '$.appid') = 'VARCHAR' THEN obj->>'$.appid' END AS appid,
        CASE WHEN json_type(obj, '$.area') = 'VARCHAR' THEN obj->>'$.area' END AS area,
        CASE WHEN json_type(obj, '$.ch') = 'VARCHAR' THEN obj->>'$.ch' END AS ch,
        CASE WHEN json_type(obj, '$.vs') = 'VARCHAR' THEN obj->>'$.vs' END AS vs,
        CASE WHEN json_type(obj, '$.evid') = 'VARCHAR' THEN obj->>'$.evid' END AS evid,
        CASE WHEN json_type(obj, '$.pgid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(obj->>'$.pgid' AS INTEGER)
             WHEN json_type(obj, '$.pgid') = 'VARCHAR' AND regexp_full_match(obj->>'$.pgid', '[0-9]+') THEN TRY_CAST(obj->>'$.pgid' AS INTEGER) END AS pgid,
        CASE WHEN json_type(obj, '$.npgid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(obj->>'$.npgid' AS INTEGER)
             WHEN json_type(obj, '$.npgid') = 'VARCHAR' AND regexp_full_match(obj->>'$.npgid', '[0-9]+') THEN TRY_CAST(obj->>'$.npgid' AS INTEGER) END AS npgid,
        CASE WHEN json_type(obj, '$.itemid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(obj->>'$.itemid' AS INTEGER)
             WHEN json_type(obj, '$.itemid') = 'VARCHAR' AND regexp_full_match(obj->>'$.itemid', '[0-9]+') THEN TRY_CAST(obj->>'$.itemid' AS INTEGER) END AS itemid,
        CASE WHEN json_type(obj, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(obj->>'$.ts' AS BIGINT)
             WHEN json_type(obj, '$.ts') = 'VARCHAR' AND regexp_full_match(obj->>'$.ts', '[0-9]+') THEN TRY_CAST(obj->>'$.ts' AS BIGINT) END AS ts
    FROM log_obj
),
log_valid AS (
    SELECT *, epoch_ms(ts) AS event_time, CAST(epoch_ms(ts) AS DATE) AS date,
           strftime(epoch_ms(ts), '%H') AS hour, strftime(epoch_ms(ts), '%M') AS minute
    FROM log_typed
    WHERE obj IS NOT NULL AND mid IS NOT NULL AND mid <> '' AND ts IS NOT NULL
),
startups AS (
    SELECT * FROM log_valid WHERE topic = 'app_startup' AND typ = 'startup'
),
events AS (
    SELECT * FROM log_valid WHERE topic = 'app_event' AND typ = 'event'
),
events_once AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY kafka_time) = 1
),
startups_once AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY kafka_time) = 1
),
device_days AS (
    SELECT DISTINCT date, mid FROM startups
),
first_startup AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY date, mid ORDER BY ts, kafka_partition, kafka_offset) = 1
)
,
order_typed AS (
    SELECT kafka_partition, kafka_offset, kafka_time, obj,
        CASE WHEN json_type(obj, '$.id') = 'VARCHAR' THEN obj->>'$.id' END AS order_id,
        CASE WHEN json_type(obj, '$.userId') = 'VARCHAR' THEN obj->>'$.userId' END AS user_id,
        CASE WHEN json_type(obj, '$.createTime') = 'VARCHAR'
              AND regexp_full_match(obj->>'$.createTime', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_CAST(obj->>'$.createTime' AS TIMESTAMP) END AS create_time,
        json_type(obj, '$.totalAmount') AS amount_kind,
        CASE WHEN json_type(obj, '$.totalAmount') = 'VARCHAR' THEN obj->>'$.totalAmount' END AS amount_text
    FROM (SELECT kafka_partition, kafka_offset, kafka_time,
                 CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
          FROM order_messages)
),
order_checked AS (
    SELECT *,
        CASE WHEN obj IS NULL THEN 'bad_json'
             WHEN order_id IS NULL OR order_id = '' THEN 'no_id'
             WHEN create_time IS NULL THEN 'bad_time'
             WHEN NOT (amount_kind IS NULL OR amount_kind = 'NULL' OR amount_text = '')
                  AND NOT coalesce(regexp_full_match(trim(amount_text), '[0-9]+(\.[0-9]{1,2})?'), false) THEN 'bad_amount'
        END AS reason,
        CASE WHEN amount_text <> '' AND regexp_full_match(trim(amount_text), '[0-9]+(\.[0-9]{1,2})?')
             THEN TRY_CAST(trim(amount_text) AS DECIMAL(18, 2)) END AS total_amount
    FROM order_typed
),
valid_orders AS (
    SELECT order_id, user_id, total_amount, create_time, CAST(create_time AS DATE) AS create_date,
           strftime(create_time, '%H') AS create_hour
    FROM order_checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_time, kafka_partition, kafka_offset) = 1
)
,
daily_measures AS (
    SELECT coalesce(a.date, b.date, c.date) AS date, a.dau, b.new_mid, c.order_amount FROM
        (SELECT date, count(DISTINCT mid) AS dau FROM startups GROUP BY date) a
        FULL JOIN (SELECT first_date AS date, count(*) AS new_mid
                   FROM (SELECT mid, min(date) AS first_date FROM startups GROUP BY mid) GROUP BY first_date) b
            ON a.date = b.date
        FULL JOIN (SELECT create_date AS date, coalesce(sum(total_amount), 0) AS order_amount
                   FROM valid_orders GROUP BY create_date) c
            ON coalesce(a.date, b.date) = c.date
),
summary_rows AS (
    SELECT * FROM (VALUES (1, 'dau', 'daily actives'), (2, 'new_mid', 'new devices'), (3, 'order_amount', 'revenue'))
        AS t(position, id, name)
)
,
request_fields AS (
    SELECT seq, received_ms, body,
        list_filter(string_split(body, '&'), lambda f: split_part(f, '=', 1) = 'log')[1] AS log_field
    FROM (SELECT DISTINCT seq, body, received_ms FROM log_requests)
),
request_decoded AS (
    SELECT seq, received_ms,
        CASE WHEN body IS NULL OR body = '' THEN 'no_body'
             WHEN log_field IS NULL THEN 'no_log_field'
             WHEN strpos(regexp_replace(raw, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0 THEN 'bad_encoding'
             WHEN NOT coalesce(json_valid(url_decode(replace(raw, '+', ' '))), false)
                  OR json_type(url_decode(replace(raw, '+', ' '))) <> 'OBJECT'
                  OR len(json_keys(url_decode(replace(raw, '+', ' '))))
                     <> len(list_distinct(json_keys(url_decode(replace(raw, '+', ' '))))) THEN 'not_json_object'
        END AS reason,
        url_decode(replace(raw, '+', ' ')) AS text
    FROM (SELECT *, CASE WHEN strpos(log_field, '=') > 0 THEN substr(log_field, strpos(log_field, '=') + 1)
                         WHEN log_field IS NOT NULL THEN '' END AS raw
          FROM request_fields)
),
request_routed AS (
    SELECT seq, received_ms, reason,
        CASE WHEN reason IS NOT NULL THEN 'quarantine'
             WHEN json_type(text, '$.type') = 'VARCHAR' AND text->>'$.type' = 'startup' THEN 'startup'
             ELSE 'event' END AS route,
        CASE WHEN reason IS NULL THEN received_ms END AS ts,
        CASE WHEN reason IS NULL AND json_type(text, '$.type') = 'VARCHAR' THEN text->>'$.type' END AS log_type,
        CASE WHEN reason IS NULL AND json_type(text, '$.mid') = 'VARCHAR' THEN text->>'$.mid' END AS mid,
        CASE WHEN reason IS NULL THEN text END AS log
    FROM request_decoded
)
