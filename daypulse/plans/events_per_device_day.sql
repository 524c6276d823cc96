SELECT date, mid, count(*) AS events, count(DISTINCT evid) AS actions, min(ts) AS first_ts, max(ts) AS last_ts
FROM events_once GROUP BY date, mid
