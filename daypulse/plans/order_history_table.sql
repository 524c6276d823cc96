SELECT image[1] AS id, version, valid_from, valid_to, image[2] AS user_id, image[3] AS consignee, image[4] AS consignee_tel,
       image[5] AS total_amount, image[6] AS order_status, image[7] AS payment_way, image[8] AS delivery_address,
       image[9] AS order_comment, image[10] AS out_trade_no, image[11] AS create_time, image[12] AS operate_time
FROM (
    SELECT image, step, execute_time AS valid_from,
           lead(execute_time) OVER (PARTITION BY image[1] ORDER BY seq, i, step) AS valid_to,
           sum(step) OVER (PARTITION BY image[1] ORDER BY seq, i, step)::BIGINT AS version
    FROM (
        SELECT seq, i, step, execute_time, list_transform(
            ['id', 'user_id', 'consignee', 'consignee_tel', 'total_amount', 'order_status', 'payment_way', 'delivery_address',
             'order_comment', 'out_trade_no', 'create_time', 'operate_time'],
            lambda n: list_transform(list_filter(columns, lambda c: c.name = n), lambda c: CASE WHEN c.is_null IS NOT TRUE THEN c.value END)[-1]
        ) AS image
        FROM (
            SELECT seq, i, execute_time, unnest([0, 1]) AS step, unnest([r.before, r.after]) AS columns, event_type FROM (
                SELECT seq, execute_time, event_type, unnest(rows) AS r, generate_subscripts(rows, 1) AS i
                FROM (SELECT * FROM change_entries QUALIFY row_number() OVER (PARTITION BY seq) = 1)
                WHERE database_name = 'shop' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
        )
        WHERE (step = 0 AND event_type <> 'INSERT') OR (step = 1 AND event_type <> 'DELETE')
    )
    WHERE image[1] <> ''
)
WHERE step = 1
