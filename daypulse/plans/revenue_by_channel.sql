SELECT o.create_date, s.ch, count(*) AS orders, CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(18, 2)) AS amount
FROM (SELECT *, epoch_ms(create_time) AS ms FROM valid_orders) o
ASOF LEFT JOIN (
    SELECT uid, ts, ch FROM startups WHERE uid <> ''
    QUALIFY row_number() OVER (PARTITION BY uid, ts ORDER BY kafka_partition DESC, kafka_offset DESC) = 1
) s ON o.user_id = s.uid AND o.ms >= s.ts
GROUP BY o.create_date, s.ch
