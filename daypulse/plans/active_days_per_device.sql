SELECT mid, count(*) AS active_days, min(date) AS first_date, max(date) AS last_date FROM device_days GROUP BY mid
