SELECT date, appid, count(*) AS devices FROM first_startup GROUP BY date, appid
