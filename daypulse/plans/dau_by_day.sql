SELECT date, count(DISTINCT mid) AS dau FROM startups GROUP BY date
