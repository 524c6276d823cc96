SELECT date, vs, count(*) AS devices FROM first_startup GROUP BY date, vs
