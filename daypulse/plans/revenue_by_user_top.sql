SELECT CAST(rank AS INTEGER) AS rank, user_id, amount, orders FROM (
    SELECT user_id, amount, orders, row_number() OVER (ORDER BY amount DESC, user_id) AS rank FROM (
        SELECT user_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS amount, count(*) AS orders
        FROM valid_orders WHERE user_id IS NOT NULL GROUP BY user_id)
) WHERE rank <= 10
