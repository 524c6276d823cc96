SELECT e.date, count(*) AS events,
       count(*) FILTER (WHERE d.mid IS NULL) AS orphan_events,
       count(DISTINCT e.mid) FILTER (WHERE d.mid IS NULL) AS orphan_devices
FROM events_once e LEFT JOIN device_days d ON e.date = d.date AND e.mid = d.mid
GROUP BY e.date
