SELECT DATE '2026-03-10' AS date, count(DISTINCT mid) AS dau FROM startups WHERE date = DATE '2026-03-10'
