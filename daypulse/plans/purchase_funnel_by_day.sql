SELECT s.date, count(*) AS started, count(clicked) AS clicked, count(carted) AS carted, count(ordered) AS ordered
FROM (SELECT date, uid, min(ts) AS ts FROM startups WHERE uid <> '' GROUP BY date, uid) s
LEFT JOIN (
    SELECT date, uid, 1 AS clicked, max(CASE WHEN k IS NOT NULL THEN 1 END) AS carted, max(CASE WHEN o IS NOT NULL THEN 1 END) AS ordered
    FROM (
        SELECT u.date, u.uid, k.ts AS k, o.create_time AS o
        FROM (SELECT date, uid, min(ts) AS ts FROM startups WHERE uid <> '' GROUP BY date, uid) u
        JOIN (SELECT DISTINCT date, uid, ts FROM events WHERE evid = 'clickItem') c ON c.date = u.date AND c.uid = u.uid AND c.ts >= u.ts
        LEFT JOIN (SELECT DISTINCT date, uid, ts FROM events WHERE evid = 'addCart') k ON k.date = u.date AND k.uid = u.uid AND k.ts >= c.ts
        LEFT JOIN valid_orders o ON o.create_date = u.date AND o.user_id = u.uid AND epoch_ms(o.create_time) >= k.ts
    ) GROUP BY date, uid
) f ON f.date = s.date AND f.uid = s.uid
GROUP BY s.date
