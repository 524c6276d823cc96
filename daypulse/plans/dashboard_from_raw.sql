SELECT date, hour, sum(dau)::BIGINT AS dau, sum(new_mid)::BIGINT AS new_mid, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount
FROM (
    WITH ups AS (
        SELECT mid, CAST(epoch_ms(min(received_ms)) AS DATE) AS date, strftime(epoch_ms(min(received_ms)), '%H') AS hour
        FROM request_routed WHERE route = 'startup' AND mid <> '' GROUP BY mid, received_ms // 86400000
    ),
    images AS (
        SELECT seq, i, list_filter(r.after, lambda c: c.is_null IS NOT TRUE) AS c FROM (
            SELECT seq, unnest(rows) AS r, generate_subscripts(rows, 1) AS i FROM change_entries
            WHERE database_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT')
    ),
    made AS (
        SELECT seq, i, list_filter(c, lambda x: x.name = 'id')[1].value AS id, list_filter(c, lambda x: x.name = 'create_time')[1].value AS created,
               trim(coalesce(list_filter(c, lambda x: x.name = 'total_amount')[1].value, '')) AS paid
        FROM images
    ),
    sold AS (
        SELECT TRY_CAST(created AS TIMESTAMP) AS created, TRY_CAST(paid AS DECIMAL(18, 2)) AS amount FROM made
        WHERE id <> '' AND regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND TRY_CAST(created AS TIMESTAMP) IS NOT NULL AND (paid = '' OR regexp_full_match(paid, '-?[0-9]+(\.[0-9]{1,2})?'))
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, i) = 1
    )
    SELECT date, hour, 1 AS dau, CAST(row_number() OVER (PARTITION BY mid ORDER BY date) = 1 AS INT) AS new_mid, 0 AS amount FROM ups
    UNION ALL
    SELECT CAST(created AS DATE), strftime(created, '%H'), 0, 0, coalesce(amount, 0) FROM sold
)
GROUP BY date, hour
