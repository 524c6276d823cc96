SELECT first_date AS date, count(*) AS new_mid
FROM (SELECT mid, min(date) AS first_date FROM startups GROUP BY mid)
GROUP BY first_date
