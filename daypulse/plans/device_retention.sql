SELECT c.first_date AS cohort_date, CAST(n.day_n AS INTEGER) AS day_n, c.cohort,
       count(DISTINCT d.mid) AS retained
FROM (SELECT first_date, count(*) AS cohort FROM (SELECT mid, min(date) AS first_date FROM startups GROUP BY mid)
      GROUP BY first_date) c
CROSS JOIN range(1, 8) n(day_n)
LEFT JOIN (SELECT f.first_date, dd.mid, dd.date FROM device_days dd
           JOIN (SELECT mid, min(date) AS first_date FROM startups GROUP BY mid) f ON dd.mid = f.mid) d
    ON d.first_date = c.first_date AND d.date = c.first_date + CAST(n.day_n AS INTEGER)
GROUP BY c.first_date, n.day_n, c.cohort
