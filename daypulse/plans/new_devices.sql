SELECT DATE '2026-03-10' AS date, count(*) FILTER (WHERE first_date = DATE '2026-03-10') AS new_mid
FROM (SELECT mid, min(date) AS first_date FROM startups GROUP BY mid)
