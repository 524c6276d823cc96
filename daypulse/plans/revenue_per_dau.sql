SELECT date, coalesce(dau, 0) AS dau, CAST(coalesce(order_amount, 0) AS DECIMAL(18, 2)) AS amount,
       CASE WHEN coalesce(dau, 0) > 0 THEN CAST(coalesce(order_amount, 0) AS DOUBLE) / dau END AS arpdau
FROM daily_measures WHERE dau IS NOT NULL OR order_amount IS NOT NULL
