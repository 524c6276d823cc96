SELECT order_id, user_id, total_amount, create_time, create_date, create_hour FROM valid_orders
