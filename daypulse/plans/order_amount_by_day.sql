SELECT create_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS amount, count(*) AS orders
FROM valid_orders GROUP BY create_date
