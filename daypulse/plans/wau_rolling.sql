SELECT a.date, count(DISTINCT d.mid) AS wau
FROM (SELECT DISTINCT date FROM device_days) a
JOIN device_days d ON d.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date
