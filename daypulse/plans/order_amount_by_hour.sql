SELECT create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS amount
FROM valid_orders GROUP BY create_date, create_hour
