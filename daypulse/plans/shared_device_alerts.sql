SELECT date, mid, min(ts) AS alert_ts, max(users) AS max_users
FROM (
    SELECT a.date, a.mid, a.ts, count(DISTINCT b.uid) AS users
    FROM (SELECT DISTINCT date, mid, ts FROM (SELECT * FROM startups UNION ALL SELECT * FROM events) WHERE uid <> '') a
    JOIN (SELECT DISTINCT mid, uid, ts FROM (SELECT * FROM startups UNION ALL SELECT * FROM events) WHERE uid <> '') b
        ON a.mid = b.mid AND b.ts BETWEEN a.ts - 300000 AND a.ts
    GROUP BY a.date, a.mid, a.ts
)
WHERE users >= 3
GROUP BY date, mid
