SELECT date, area, count(*) AS devices FROM first_startup GROUP BY date, area
