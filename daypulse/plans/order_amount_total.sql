SELECT DATE '2026-03-10' AS create_date,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS amount
FROM valid_orders WHERE create_date = DATE '2026-03-10'
