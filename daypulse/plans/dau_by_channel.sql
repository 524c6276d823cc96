SELECT date, ch, count(*) AS devices FROM first_startup GROUP BY date, ch
