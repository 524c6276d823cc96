SELECT first_date AS date, count(*) AS new_buyers, CAST(sum(spent) AS DECIMAL(18, 2)) AS first_amount FROM (
    SELECT user_id, create_date AS first_date, coalesce(sum(total_amount), 0) AS spent,
           row_number() OVER (PARTITION BY user_id ORDER BY create_date) AS k
    FROM valid_orders WHERE user_id IS NOT NULL GROUP BY user_id, create_date
) WHERE k = 1 GROUP BY first_date
