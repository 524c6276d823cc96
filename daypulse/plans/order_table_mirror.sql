SELECT image[1] AS id, image[2] AS user_id, image[3] AS consignee, image[4] AS consignee_tel, image[5] AS total_amount,
       image[6] AS order_status, image[7] AS payment_way, image[8] AS delivery_address, image[9] AS order_comment,
       image[10] AS out_trade_no, image[11] AS create_time, image[12] AS operate_time
FROM (
    SELECT seq, i, step, list_transform(
        ['id', 'user_id', 'consignee', 'consignee_tel', 'total_amount', 'order_status', 'payment_way', 'delivery_address',
         'order_comment', 'out_trade_no', 'create_time', 'operate_time'],
        lambda n: list_transform(list_filter(columns, lambda c: c.name = n), lambda c: CASE WHEN c.is_null IS NOT TRUE THEN c.value END)[-1]
    ) AS image
    FROM (
        SELECT seq, i, 0 AS step, r.before AS columns FROM (
            SELECT seq, event_type, unnest(rows) AS r, generate_subscripts(rows, 1) AS i FROM change_entries
            WHERE database_name = 'shop' AND table_name = 'order_info' AND event_type IN ('UPDATE', 'DELETE'))
        UNION ALL
        SELECT seq, i, 1, r.after FROM (
            SELECT seq, event_type, unnest(rows) AS r, generate_subscripts(rows, 1) AS i FROM change_entries
            WHERE database_name = 'shop' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE'))
    )
)
WHERE image[1] <> ''
QUALIFY step = 1 AND row_number() OVER (PARTITION BY image[1] ORDER BY seq DESC, i DESC, step DESC) = 1
