SELECT date, count(DISTINCT uid) AS users, count(DISTINCT mid) AS devices
FROM startups WHERE uid IS NOT NULL AND uid <> '' GROUP BY date
