SELECT create_date, count(*) AS orders, count(*) FILTER (WHERE delay_ms > 3600000) AS late_1h,
       max(delay_ms) AS max_delay_ms
FROM (
    SELECT CAST(create_time AS DATE) AS create_date,
           epoch_ms(kafka_time) - epoch_ms(create_time) AS delay_ms
    FROM order_typed
    WHERE obj IS NOT NULL AND order_id <> '' AND create_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_time, kafka_partition, kafka_offset) = 1
) GROUP BY create_date
