SELECT coalesce(a.date, b.date) AS date, coalesce(a.hour, b.hour) AS hour, coalesce(a.dau, 0) AS dau,
       CAST(coalesce(b.amount, 0) AS DECIMAL(18, 2)) AS amount
FROM (SELECT date, hour, count(*) AS dau FROM first_startup GROUP BY date, hour) a
FULL JOIN (SELECT create_date AS date, create_hour AS hour, coalesce(sum(total_amount), 0) AS amount
           FROM valid_orders GROUP BY create_date, create_hour) b
    ON a.date = b.date AND a.hour = b.hour
