SELECT old_status, new_status, count(*) AS changes, count(DISTINCT order_id) AS orders FROM (
    SELECT
        (SELECT CASE WHEN NOT c.is_null THEN c.value END FROM (SELECT unnest(r.before) AS c) WHERE c.name = 'order_status' LIMIT 1) AS old_status,
        (SELECT CASE WHEN NOT c.is_null THEN c.value END FROM (SELECT unnest(r.after) AS c) WHERE c.name = 'order_status' LIMIT 1) AS new_status,
        (SELECT CASE WHEN NOT c.is_null THEN c.value END FROM (SELECT unnest(r.after) AS c) WHERE c.name = 'id' LIMIT 1) AS order_id
    FROM (SELECT unnest(rows) AS r FROM (
        SELECT * FROM change_entries
        WHERE database_name = 'shop' AND table_name = 'order_info' AND event_type = 'UPDATE'
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY log_pos) = 1))
) GROUP BY old_status, new_status
