SELECT date, hour, count(*) AS dau FROM first_startup GROUP BY date, hour
