SELECT c.itemid, count(DISTINCT c.mid) AS clicked, count(DISTINCT CASE WHEN k.ts >= c.ts THEN c.mid END) AS carted
FROM (SELECT itemid, mid, min(ts) AS ts FROM events WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY itemid, mid) c
LEFT JOIN (SELECT itemid, mid, ts FROM events WHERE evid = 'addCart') k ON k.itemid = c.itemid AND k.mid = c.mid
GROUP BY c.itemid
