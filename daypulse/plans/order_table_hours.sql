SELECT create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS amount,
       CAST(coalesce(sum(total_amount) FILTER (WHERE load_day > create_date), 0) AS DECIMAL(18, 2)) AS late_amount
FROM valid_orders
JOIN (SELECT order_id, CAST(min(kafka_time) AS DATE) AS load_day FROM order_checked WHERE reason IS NULL GROUP BY order_id) USING (order_id)
GROUP BY create_date, create_hour
